"""Vectorized BPE tokenization using the merge list of a ``tokenizer.json`` file.

The symbols of a batch's distinct words are stored in one flat array. The rank of each adjacent pair
is found by binary search over the sorted pair keys. In each round, every word merges its
lowest-ranked pairs, and words with no mergeable pair are removed. No shuffle is required.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.documents import texts
from touchline.llm.steps import sizes_to_offsets, flatten_bytes, split_batches
from touchline.llm.word_splitter import WordSplitter
from touchline.sources.filesystem import Directory

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE)
}

_NONE = np.iinfo(np.int32).max
_ROW_BATCH_SIZE = 256


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to bytes, using UTF-8 if any character is outside the byte alphabet."""
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


class MergeTable:
    """Lookup table of BPE merges, built from ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        # Duplicate pairs take their last rank. A sentinel key keeps binary searches in bounds.
        ranks = {key: rank for rank, key in enumerate((left << 32 | right).tolist())}
        self._keys, self._ranks = np.array(
            [*sorted(ranks.items()), (2**63 - 1, _NONE)]
        ).T.copy()
        first_use: dict[int, int] = {}
        for rank, (left_id, right_id, _) in enumerate(merges):
            first_use.setdefault(left_id, rank)
            first_use.setdefault(right_id, rank)
        # Apply these merges one at a time: each can create a lower-ranked pair that takes priority.
        self._one_by_one = np.array(
            [
                first_use.get(merged, rank) < rank
                for rank, (*_, merged) in enumerate(merges)
            ],
            bool,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, looking up each distinct pair once."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self._keys, keys)
        ranks = np.where(self._keys[key_idx] == keys, self._ranks[key_idx], _NONE)
        return ranks.take(pairs.indices.to_numpy())

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of non-empty words, given as flat ``symbols`` and ``offsets``."""
        symbols = symbols.astype(np.int32)
        tokens = np.full_like(symbols, _NONE)
        positions = np.arange(len(symbols), dtype=np.int32)
        word_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        sizes, ranks, stale_idx = (
            np.diff(offsets),
            np.empty_like(symbols),
            np.arange(len(symbols)),
        )
        while len(symbols):
            ends = np.cumsum(sizes)
            ranks[stale_idx] = self.rank(
                symbols.take(stale_idx), symbols.take(stale_idx + 1, mode="clip")
            )
            # Pairs must not cross word boundaries.
            ranks[ends - 1] = _NONE
            min_ranks = np.minimum.reduceat(ranks, ends - sizes)
            has_merges = min_ranks != _NONE
            is_active = np.repeat(has_merges, sizes)
            finished_idx = np.flatnonzero(~is_active)
            tokens[positions.take(finished_idx)] = symbols.take(finished_idx)

            merge_idx = np.flatnonzero(
                is_active & (ranks == np.repeat(min_ranks, sizes))
            )
            merge_idx = self._without_clashes(merge_idx, ranks, word_ids)
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols, word_ids, positions, ranks = (
                a.take(active_idx) for a in (symbols, word_ids, positions, ranks)
            )
            active_cumsum = np.cumsum(is_active, dtype=np.int32)
            sizes = np.diff(active_cumsum[ends[has_merges] - 1], prepend=0)
            # Only the pairs on either side of a merged symbol have changed.
            stale_idx = np.concatenate(
                [active_cumsum[merge_idx] - 1, active_cumsum[merge_idx] - 2]
            )
        is_token = tokens != _NONE
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets], tokens[is_token]
        )

    def _without_clashes(
        self, merge_idx: np.ndarray, ranks: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Select the merges for this round, skipping every other overlapping pair, as in "aaa"."""
        indices = np.arange(len(merge_idx))
        run_starts = np.maximum.accumulate(
            np.where(np.diff(merge_idx, prepend=-2) > 1, indices, 0)
        )
        is_leftmost = np.diff(word_ids[merge_idx], prepend=-1) > 0
        return merge_idx[
            ((indices - run_starts) % 2 == 0)
            & (is_leftmost | ~self._one_by_one[ranks[merge_idx]])
        ]


class Tokenizer:
    """Byte-level BPE tokenizer with optional added tokens that are never split."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        added_tokens: Mapping[str, int] | None = None,
    ):
        if not vocabulary.keys() >= CHAR_TO_BYTE.keys():
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        added_tokens = added_tokens or {}
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        self._merges = MergeTable(merge_ids)
        self._byte_ids = np.array(
            [vocabulary[c] for c in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)]
        )
        self._splitter = WordSplitter(added_tokens)
        self._added = pa.array(added_tokens, pa.string())
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        tokens = chain(vocabulary.items(), added_tokens.items())
        id_to_bytes = {token_id: _token_to_bytes(token) for token, token_id in tokens}
        self._ids = pa.array(id_to_bytes, pa.int32())
        self._spellings = pa.array(id_to_bytes.values(), pa.binary())

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into added tokens (leftmost-longest) and the words between them."""
        return self._pieces(pa.array([text])).values.to_pylist()

    def _pieces(self, batch: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(batch)
        piece_offsets = self._splitter.edges(data, text_offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, *map(pa.py_buffer, (piece_offsets, data))
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_offsets, text_offsets), pieces.cast(pa.string())
        )

    def encode(self, batch: pa.Array) -> pa.ListArray:
        """Encode one or more non-null texts as token ids, running BPE once per distinct word."""
        pretokenized = self._pieces(batch)
        pieces = pretokenized.values.dictionary_encode()
        data, offsets = flatten_bytes(pieces.dictionary)
        merged_ids = self._merges.apply(self._byte_ids[data], offsets)
        added_ids = self._added_ids.take(pc.index_in(pieces.dictionary, self._added))
        encoded = pc.coalesce(added_ids, merged_ids).take(pieces.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(pretokenized.offsets), encoded.values
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        decoded = []
        for start in range(0, len(token_ids), _ROW_BATCH_SIZE):
            batch = token_ids.slice(start, _ROW_BATCH_SIZE)
            tokens = self._spellings.take(
                pc.index_in(batch.flatten(), self._ids)
            ).fill_null(b"")
            offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            tokens_by_row = pa.ListArray.from_arrays(
                offsets, tokens, mask=batch.is_null()
            )
            decoded += [
                None if data is None else data.decode(errors="replace")
                for data in pc.binary_join(tokens_by_row, b"").to_pylist()
            ]
        return pa.array(decoded, pa.string())


def _find_unsupported_settings(config: dict) -> list[str]:
    """Return the tokenizer settings for which this module would produce incorrect ids."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    token_options = ["single_word", "lstrip", "rstrip"]
    added_tokens = config.get("added_tokens") or []
    unsupported = {
        "model": model.get("type", "BPE") != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "normalized": len({token.get("normalized") for token in added_tokens}) > 1,
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in added_tokens)
            for option in token_options
        },
    }
    return [name for name, is_set in unsupported.items() if is_set]


def read_tokenizer(
    spark: SparkSession, path: str, special_tokens: bool = True
) -> Tokenizer:
    """Load a byte-level BPE ``tokenizer.json``, ignoring its truncation and padding settings.

    With ``special_tokens=False``, special tokens are encoded as ordinary text, which is suitable
    for untrusted input. Raises ``ValueError`` for unsupported tokenizer types or settings.
    """
    directory, _, filename = path.rpartition("/")
    config = json.loads(Directory(spark, directory or ".").read_text(filename))
    if unsupported := _find_unsupported_settings(config):
        raise ValueError(
            f"{path} is no plain byte-level BPE; see {', '.join(unsupported)}"
        )
    model = config["model"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    added_tokens = {
        token["content"]: token["id"]
        for token in config.get("added_tokens") or []
        if special_tokens or not token["special"]
    }
    return Tokenizer(model["vocab"], merges, added_tokens)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and optionally the ``decoded`` text.

    Null text is treated as empty and produces no tokens. Texts and words are never truncated, and
    identical pairs merge left to right. Rows are encoded independently, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids = tokenizer.encode(batch["text"])
            decoded_column = {"decoded": tokenizer.decode(token_ids)} if decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids} | decoded_column
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decoded else ""
    )
    return texts(docs).select("doc_id", "text").mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, including special tokens, returning ``doc_id`` and ``text`` per row.

    A null array decodes to null. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = tokenizer.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    tokens_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "token_ids::array<int> AS token_ids"
    )
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")
