"""Build fill-in-the-middle (FIM) examples: split a text in three and move the middle to the end.

Texts are processed as UTF-8 bytes throughout. Word splits use byte offsets and character splits
use code point offsets; a sparse index of multibyte characters converts between the two. All
randomness derives from the seed and document id, so task retries produce the same examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import texts
from touchline.llm.steps import sizes_to_offsets, flatten_bytes, split_batches

_EXAMPLE_SCHEMA = (
    "doc_id long, form string, n long, prefix_chars long, middle_chars long,"
    " prefix_bytes long, middle_bytes long, output string"
)


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: ``rate`` percent of texts are split, and ``spm_rate`` percent of those use SPM.

    A ``word`` is a run of non-whitespace characters plus its leading ASCII whitespace, or a text's
    trailing whitespace. A ``char`` is a code point.
    """

    seed: int = 42
    rate: int = 50
    spm_rate: int = 80
    unit: Literal["word", "char"] = "word"
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if self.unit not in ("word", "char"):
            raise ValueError(f"the unit is word or char, not {self.unit!r}")
        tokens = self.sentinels
        has_nested = sum(token in other for token in tokens for other in tokens) > len(
            tokens
        )
        suffixes = tuple(
            token[start:] for token in tokens for start in range(1, len(token))
        )
        if has_nested or any(token.startswith(suffixes) for token in tokens):
            raise ValueError(
                "sentinels must not overlap, or a text could not be restored"
            )


class MultibyteIndex:
    """Converts between byte and code point offsets in valid UTF-8.

    Stores only the start of each multibyte character and the number of continuation bytes before
    it. Between two such characters the offsets differ by a constant, so ASCII needs no entries.
    """

    def __init__(self, data: np.ndarray):
        self._byte_starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self._byte_starts]
        self._excess = sizes_to_offsets(
            1 + (lead_bytes >= 0xE0).astype(np.int8) + (lead_bytes >= 0xF0)
        )
        self._char_starts = self._byte_starts - self._excess[:-1]

    def __len__(self) -> int:
        return len(self._byte_starts)

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return offsets - self._excess[np.searchsorted(self._byte_starts, offsets)]

    def to_bytes(self, offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return offsets + self._excess[np.searchsorted(self._char_starts, offsets)]


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in concatenated texts, including both ends."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _rearrange(batch: pa.RecordBatch, recipe: FimConfig) -> pa.RecordBatch:
    data, text_offsets = flatten_bytes(batch["text"])
    index = MultibyteIndex(data)
    if recipe.unit == "word":
        boundaries = _word_boundaries(data, text_offsets)
        unit_offsets = np.searchsorted(boundaries, text_offsets)
        to_bytes = boundaries.take
    else:
        unit_offsets = index.to_chars(text_offsets)
        to_bytes = index.to_bytes
    unit_counts = np.diff(unit_offsets)
    draws = np.column_stack(
        [np.zeros_like(unit_counts), batch["first_draw"], batch["second_draw"]]
    )
    # Start offsets of each text's prefix, middle and suffix.
    starts = to_bytes(
        unit_offsets[:-1, None] + np.sort(draws % (unit_counts[:, None] + 1))
    )

    offsets = pa.py_buffer(np.append(starts, len(data)))
    parts = pa.LargeStringArray.from_buffers(starts.size, offsets, pa.py_buffer(data))
    prefix, middle, suffix = (parts[i::3].cast(pa.string()) for i in range(3))
    tokens = recipe.sentinels
    prefix_pair = (tokens.prefix, prefix)
    suffix_pair = (tokens.suffix, suffix)
    middle_pair = (tokens.middle, middle)
    outputs = {
        "plain": batch["text"].cast(pa.string()),
        "psm": pc.binary_join_element_wise(
            *prefix_pair, *suffix_pair, *middle_pair, ""
        ),
        "spm": pc.binary_join_element_wise(
            *suffix_pair, *prefix_pair, *middle_pair, ""
        ),
    }
    form_idx = pc.index_in(batch["form"], pa.array(outputs))
    sizes = np.hstack([np.diff(index.to_chars(starts)), np.diff(starts)]).T
    size_cols = ["prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes"]
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "form": batch["form"], "n": unit_counts}
        | {
            name: pa.array(size, mask=form_idx.to_numpy() == 0)
            for name, size in zip(size_cols, sizes)
        }
        | {"output": pc.choose(form_idx, *outputs.values())}
    )


def _rearrange_batches(
    recipe: FimConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_rearrange(batch, recipe) for batch in split_batches(batches))


def transform(docs: DataFrame, recipe: FimConfig = FimConfig()) -> DataFrame:
    """Build one example per row, with ``doc_id``, unit count ``n``, ``form`` and ``output``.

    Form ``psm`` is prefix-suffix-middle and ``spm`` is suffix-prefix-middle, with each part
    preceded by its sentinel. A ``plain`` text is unchanged. ``prefix_chars``, ``middle_chars``,
    ``prefix_bytes`` and ``middle_bytes`` hold the part lengths and are null for plain texts.

    Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. Texts are
    never truncated, and equal split points give an empty middle. A null id is hashed as an empty
    string, and duplicate rows produce identical examples. Other columns are ignored, and empty
    input produces empty output.
    """
    digest = F.sha2(F.concat_ws("", F.lit(f"{recipe.seed}:"), "doc_id"), 256)
    first_draw, second_draw, fim_draw, spm_draw = (
        F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    text = F.col("text")
    is_ineligible = reduce(or_, map(text.contains, recipe.sentinels), text == "")
    form = (
        F.when(is_ineligible | (fim_draw % 100 >= recipe.rate), "plain")
        .when(spm_draw % 100 < recipe.spm_rate, "spm")
        .otherwise("psm")
    )
    docs_with_draws = texts(docs).select(
        "doc_id",
        "text",
        form.alias("form"),
        first_draw.alias("first_draw"),
        second_draw.alias("second_draw"),
    )
    return docs_with_draws.mapInArrow(
        partial(_rearrange_batches, recipe), _EXAMPLE_SCHEMA
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from an example's ``output`` and ``form``."""

    def extract_part(sentinel: str) -> Column:
        part = F.substring_index(output, sentinel, -1)
        for other in sentinels:
            part = part if other == sentinel else F.substring_index(part, other, 1)
        return part

    restored = F.concat(
        *map(extract_part, (sentinels.prefix, sentinels.middle, sentinels.suffix))
    )
    return F.when(form == "plain", output).otherwise(restored)
