"""Byte-level BPE tokenization with a given vocabulary, using segment trees to select merges.

A *piece* is one match of the split pattern. Its tree has one leaf per byte position, which stores
the rank of the pair starting there in the high bits and the position in the low bits. The root is
therefore the leftmost pair with the lowest rank. A merge updates three leaves, and each update
propagates along one path to the root. Merging is vectorized with NumPy across the distinct pieces
of a batch.
"""

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.documents import texts
from touchline.llm.steps import (
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    split_batches,
)
from touchline.sources.filesystem import Directory

# Pre-tokenization pattern used to train the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
_NO_PAIR = _NO_RANK << 32
_LEAF_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 256
_SPLIT_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank (which is also the token id) and the pre-tokenization pattern."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")


def read_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    folder, _, name = path.rpartition("/")
    fields = Directory(spark, folder or ".").read_text(name).split()
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    return Vocabulary(
        tuple(tokens.get(rank, b"") for rank in range(max(tokens) + 1)), pattern
    )


class SegmentTrees:
    """Min segment trees of the same power-of-two width, stored in a single array."""

    def __init__(self, leaves: np.ndarray):
        self._width = width = leaves.shape[1]
        nodes = np.concatenate([leaves, leaves], axis=1)
        while width > 1:
            level = nodes[:, width : 2 * width]
            nodes[:, width // 2 : width] = np.minimum(level[:, ::2], level[:, 1::2])
            width //= 2
        self._nodes = nodes.ravel()
        self._levels = np.arange(self._width.bit_length())[:, None]

    def least(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return the minimum (root) value of each given tree."""
        return self._nodes[tree_ids * (2 * self._width) + 1]

    def update(
        self, tree_ids: np.ndarray, leaves: np.ndarray, values: np.ndarray
    ) -> None:
        """Set one leaf per tree and recompute its ancestors as a running minimum over siblings."""
        path = tree_ids * (2 * self._width) + ((leaves + self._width) >> self._levels)
        leaf_and_siblings = np.concatenate([values[None], self._nodes[path[:-1] ^ 1]])
        self._nodes[path] = np.minimum.accumulate(leaf_and_siblings)


class Encoder:
    """Encodes pieces as BPE token ids."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        pairs = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self.pattern = vocabulary.pattern
        self.tokens = pa.array(vocabulary.tokens, pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_RANK])

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        data, offsets = flatten_bytes(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens)
            .fill_null(_NO_RANK)
            .to_numpy()
        )
        ids = np.full(len(data), _NO_RANK, np.int32)
        ids[starts] = vocab_ids
        # A padding leaf after each piece acts as the sentinel neighbour for both of its ends.
        widths = np.where(
            vocab_ids == _NO_RANK, 1 << np.frexp(sizes)[1].astype(np.int64), 0
        )
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, _LEAF_BATCH_SIZE // width)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                positions = concat_ranges(starts[batch], sizes[batch])
                mask = np.arange(width) < sizes[batch, None]
                padded_ids = np.full(mask.shape, _NO_RANK)
                padded_ids[mask] = self._byte_ids[data[positions]]
                ids[positions] = self._merge(padded_ids)[mask]
        is_token = ids != _NO_RANK
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets], ids[is_token]
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            self._pair_ranks[self._pairs.get_indexer(left << 32 | right)] << 32
            | positions
        )

    def _merge(self, padded_ids: np.ndarray) -> np.ndarray:
        """Merge each row until no ranked pair remains, storing tokens at their first byte position."""
        count, width = padded_ids.shape
        ids = padded_ids.ravel()
        positions = np.tile(np.arange(width), count)
        next_pos = (positions + 1) % width
        prev_pos = (positions - 1) % width
        trees = SegmentTrees(
            self._leaves(ids, np.roll(ids, -1), positions).reshape(count, width)
        )
        tree_ids = np.arange(count)
        while len(tree_ids := tree_ids[trees.least(tree_ids) < _NO_PAIR]):
            best_pair = trees.least(tree_ids)
            row_offset = tree_ids * width
            pos = best_pair & 0xFFFFFFFF
            left = prev_pos[row_offset + pos]
            removed = next_pos[row_offset + pos]
            right = next_pos[row_offset + removed]
            merged_id = best_pair >> 32
            ids[row_offset + pos], ids[row_offset + removed] = merged_id, _NO_RANK
            next_pos[row_offset + pos], prev_pos[row_offset + right] = right, pos
            trees.update(tree_ids, removed, np.full(len(tree_ids), _NO_PAIR))
            trees.update(
                tree_ids, pos, self._leaves(merged_id, ids[row_offset + right], pos)
            )
            trees.update(
                tree_ids, left, self._leaves(ids[row_offset + left], merged_id, left)
            )
        return padded_ids


def _encode(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pretokenize = regex.compile(encoder.pattern).findall
    for batch in split_batches(batches):
        counts, chunks = [], []
        for sub_batch in split_batches([batch], size=_SPLIT_BATCH_BYTES):
            matches = [
                pretokenize(text, concurrent=False)
                for text in sub_batch["text"].to_pylist()
            ]
            counts += map(len, matches)
            chunks.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
        pieces = pa.concat_arrays(chunks).dictionary_encode()
        encoded = encoder.encode(pieces.dictionary).take(pieces.indices)
        ids = pa.ListArray.from_arrays(
            encoded.offsets.take(sizes_to_offsets(counts)), encoded.values
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})
    # Python workers are reused and would otherwise retain this memory during later jobs.
    pa.default_memory_pool().release_unused()


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``token_ids`` for every input row.

    Special token names are treated as ordinary text. Null text is treated as empty and yields no
    tokens. Texts and pieces are never truncated, and pairs of equal rank merge leftmost first.
    Each row is encoded independently, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces an empty result.
    """
    encoder = Encoder(vocabulary)
    text_df = texts(docs_df).select("doc_id", "text")
    return text_df.mapInArrow(
        partial(_encode, encoder), "doc_id long, token_ids array<int>"
    )


def _decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    chunks = []
    for start in range(0, len(id_lists), _ROW_BATCH_SIZE):
        batch = id_lists.slice(start, _ROW_BATCH_SIZE)
        offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        token_bytes = pa.ListArray.from_arrays(
            offsets, tokens.take(batch.flatten()), mask=batch.is_null()
        )
        chunks.append(pc.binary_join(token_bytes, b""))
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to bytes. Nulls are preserved and unknown ids raise an error."""
    tokens = pa.array(vocabulary.tokens, pa.binary())

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(tokens, id_lists)

    return decode(token_ids)


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize as in ``encode``, then decode in the same pass to avoid a second Python worker.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers, the format
    used for training. ``decoded_sha256`` is the digest of the decoded bytes.
    """
    encoder = Encoder(vocabulary)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _encode(encoder, batches):
            hash_inputs = {
                "ids_sha256": (
                    np.asarray(ids.values, "<u4") for ids in batch["token_ids"]
                ),
                "decoded_sha256": _decode(
                    encoder.tokens, batch["token_ids"]
                ).to_pylist(),
            }
            for name, values in hash_inputs.items():
                digests = [hashlib.sha256(value).hexdigest() for value in values]
                batch = batch.append_column(name, pa.array(digests))
            yield batch

    schema = (
        "doc_id long, token_ids array<int>, ids_sha256 string, decoded_sha256 string"
    )
    return texts(docs_df).select("doc_id", "text").mapInArrow(encode_and_decode, schema)
