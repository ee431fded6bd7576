"""Paragraph-level deduplication of document text using MinHash LSH."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.collisions import (
    SKETCH_SCHEMA,
    SimilarityMeasure,
    HashedText,
    find_similar_parts,
    sketch,
)
from touchline.llm.documents import merge_spans, texts, drop_null_ids
from touchline.llm.passages import find_repeated_ngrams, segment_keys
from touchline.llm.shingles import hash_multipliers, mix64
from touchline.llm.steps import (
    sizes_to_offsets,
    broadcast_if_small,
    prefiltered_join,
    materialize_shared,
    scratch,
    split_batches,
)
from touchline.runtime import materialize

_COUNT_COLUMNS = ("n_removed_chars", "n_removed_paragraphs", "n_removed_passages")
_COLUMN_BATCH_SIZE = 4096


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH band count and rows per band that achieve ``recall`` at ``threshold``.

    Prefers the most rows per band within ``max_hashes``, which minimizes false positives.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - math.pow(1 - threshold**rows, bands) >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def pairwise_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes between different sets as a product of incidence matrices."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), [*map(len, sets)])[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    num_columns = int(columns[-1]) + 1 if len(columns) else 0
    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        low, high = np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[set_ids[low:high], columns[low:high] - start] = 1
        counts += incidence @ incidence.T
    return counts


def _distinct(shingles: np.ndarray) -> np.ndarray:
    sorted_shingles = np.sort(shingles)
    return sorted_shingles[
        np.concatenate(([True], sorted_shingles[1:] != sorted_shingles[:-1]))
    ]


@dataclass(frozen=True)
class ParagraphMinHash(SimilarityMeasure):
    """Match lines containing words when their shingle sets meet the Jaccard threshold.

    ``recall`` applies to pairs exactly at the threshold and is much higher for more similar pairs.
    Lines shorter than ``min_words`` require an exact match. Unrelated texts can share such lines by
    chance, so they count as boilerplate only with at least ``short_copies`` occurrences.
    """

    min_words: int = 5
    short_copies: int = 10
    recall: float = 0.99
    hashes: int = 64

    def parts(self, text: str) -> list[str]:
        return text.split("\n")

    def takes(self, words: list[bytes]) -> bool:
        return bool(words)

    def candidates(self, tile: Sequence[HashedText]) -> np.ndarray:
        sets = [_distinct(text.shingles) for text in tile]
        sizes = np.array([*map(len, sets)])
        overlaps = pairwise_overlaps(sets)
        return overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold

    def prefix(self, text: HashedText, ranks: np.ndarray) -> tuple[int, int]:
        """Return the short and long prefix lengths for prefix filtering.

        Matching a larger set requires more overlap than matching a smaller one.
        """
        size = int(ranks.max()) + 1
        overlap_ratios = 2 * self.threshold / (1 + self.threshold), self.threshold
        short_length, long_length = (
            size - math.ceil(ratio * size - 1e-9) + 1 for ratio in overlap_ratios
        )
        return short_length, long_length

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        bands, rows = tune_bands(self.threshold, self.recall, self.hashes)
        shingles32 = shingles.astype(np.uint32)
        keys = np.zeros((bands, len(offsets) - 1), np.uint64)
        for key, multipliers in zip(
            keys, hash_multipliers(bands * rows).reshape(bands, rows)
        ):
            for multiplier in multipliers:
                key[:] = mix64(
                    key ^ np.minimum.reduceat(shingles32 * multiplier, offsets[:-1])
                )
        return keys.T


def _sketch_lines_and_passages(
    measure: SimilarityMeasure, passage_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute line and passage sketches in one pass. Passage sketches have a null ``part``."""
    for batch in split_batches(batches):
        line_sketches, words, offsets = sketch(measure, batch)
        yield line_sketches
        nulls = [
            pa.nulls(len(batch), line_sketches[name].type) for name in ("part", "node")
        ]
        passage_columns = [
            batch["doc"],
            *nulls,
            segment_keys(words, offsets, passage_words),
        ]
        yield pa.record_batch(passage_columns, schema=line_sketches.schema)


def _line_spans(text: bytes, line_numbers: np.ndarray) -> list[tuple[int, int]]:
    """Return the lines' byte spans, with the trailing newline (the leading one at end of text)."""
    offsets = sizes_to_offsets([len(line) + 1 for line in text.split(b"\n")])
    spans = merge_spans(offsets[line_numbers], offsets[line_numbers + 1])
    if spans[-1][1] > len(text):
        spans[-1] = (max(spans[-1][0] - 1, 0), len(text))
    return spans


def _remaining_text(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove the spans from the text, preserving the newline if only a line's suffix is removed."""
    pieces, position = [], 0
    for start, end in merge_spans(*np.array(spans).T):
        pieces.append(text[position:start])
        is_mid_line = start > 0 and end < len(text) and not pieces[-1].endswith(b"\n")
        position = end - 1 if is_mid_line and text.endswith(b"\n", 0, end) else end
    return b"".join([*pieces, text[position:]]).decode()


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        results = []
        for text, dropped_lines, ngram_spans in zip(
            batch["text"].to_pylist(), batch["dropped"], batch["runs"]
        ):
            data, line_numbers, line_spans, passage_spans = text.encode(), [], [], []
            if dropped_lines.is_valid:
                line_numbers = dropped_lines.values.to_numpy()
                line_spans = _line_spans(data, line_numbers)
            if ngram_spans.is_valid:
                passage_spans = merge_spans(
                    *(field.to_numpy() for field in ngram_spans.values.flatten())
                )
            if line_spans and passage_spans:
                starts, ends = np.array([(0, 0), *line_spans]).T.copy()
                passage_spans = [
                    (a, b)
                    for a, b in passage_spans
                    if b > ends[starts.searchsorted(a + 1) - 1]
                ]
            cleaned = _remaining_text(data, line_spans + passage_spans)
            results.append(
                (
                    cleaned,
                    len(text) - len(cleaned),
                    len(line_numbers),
                    len(passage_spans),
                )
            )
        columns = [batch["doc_id"], *map(pa.array, zip(*results))]
        yield pa.record_batch(columns, names=["doc_id", "text", *_COUNT_COLUMNS])


def remove_repeated_paragraphs(
    docs: DataFrame,
    measure: ParagraphMinHash = ParagraphMinHash(),
    passage_words: int = 50,
) -> DataFrame:
    """Deduplicate paragraphs, returning ``doc_id``, cleaned ``text`` and removal counts per row.

    Paragraphs that collide in an LSH band and pass the exact Jaccard test are clustered by connected
    components. Each cluster keeps its first paragraph, ordered by ``doc_id`` and line number. A
    passage embedded in a paragraph barely affects that paragraph's similarity, so any n-gram of
    ``passage_words`` words that also occurs in a lower ``doc_id`` is removed too. Both searches use
    the original texts, since a passage would no longer match once some of its lines were removed.

    The counts are ``n_removed_chars``, ``n_removed_paragraphs`` and ``n_removed_passages``; the
    last excludes passages fully contained in removed paragraphs. Null text is treated as empty, and
    texts of any length are searched in full. Duplicate rows get identical results and are not
    deduplicated against each other. Rows with a null id pass through unchanged. Other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = texts(docs)
    spark = texts_df.sparkSession
    valid_df = drop_null_ids(texts_df)
    with scratch(spark):
        sketch_batches = partial(_sketch_lines_and_passages, measure, passage_words)
        sketches = materialize(valid_df.mapInArrow(sketch_batches, SKETCH_SCHEMA))
        with scratch(spark):
            matches = find_similar_parts(
                valid_df, sketches.filter(F.isnotnull("part")), measure
            )
            is_eligible = F.col("sketched") | (
                F.col("class_size") >= measure.short_copies
            )
            duplicates = matches.filter(
                is_eligible & (F.struct("doc", "part") != F.col("first"))
            )
            dropped_lines = materialize_shared(
                duplicates.groupBy("doc").agg(F.collect_set("part").alias("dropped"))
            )
        ngram_spans = find_repeated_ngrams(
            valid_df, sketches.filter(F.isnull("part")), passage_words
        ).groupBy("doc")
        ngram_spans = ngram_spans.agg(
            F.collect_list(F.struct("start", "end")).alias("runs")
        )
        removals = materialize_shared(
            ngram_spans.join(dropped_lines.hint("merge"), "doc", "full")
        )
    unchanged_df = texts_df.join(
        broadcast_if_small(removals.select("doc")), "doc", "left_anti"
    ).drop("doc")
    unchanged_df = unchanged_df.withColumns(
        dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("long"))
    )
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} long" for name in _COUNT_COLUMNS)]
    )
    return unchanged_df.union(
        prefiltered_join(texts_df, removals, "doc")
        .drop("doc")
        .mapInArrow(_remove_duplicate_spans, schema)
    )
