"""Near-duplicate detection with Order MinHash (Marçais et al., 2019) and banded alignment.

Sketches sample five-word shingles. Two texts match at an edit similarity of at least 0.8: a word
alignment must match that fraction of the longer text, and shared shingles must cover as many words
in each text. An edit therefore costs one word rather than five shingles. The alignment check
rejects reordered content, and the coverage check rejects coincidental matches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.alignment import meets_lcs_similarity
from touchline.llm.collisions import (
    SKETCH_SCHEMA,
    SimilarityMeasure,
    HashedText,
    find_similar_parts,
    sketch,
)
from touchline.llm.documents import nest_rows, texts, drop_null_ids
from touchline.llm.shingles import hash_multipliers, mix64, sliding_minimum
from touchline.llm.steps import (
    sizes_to_offsets,
    broadcast_if_small,
    materialize_shared,
    scratch,
    split_batches,
)
from touchline.runtime import materialize

_SHINGLE_BATCH_SIZE = 1 << 20
_WORD_BATCH_SIZE = 1 << 14


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by mixing the occurrence index into each hash."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_idx = np.empty(len(shingles), np.uint64)
    order = np.argsort(shingles, kind="stable")
    occurrence_idx[order] = np.arange(len(sorted_shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return shingles ^ mix64(occurrence_idx)


@dataclass(frozen=True)
class OrderMinHash(SimilarityMeasure):
    """Order-sensitive MinHash with ``sketches`` LSH keys per text.

    Each key combines, in text order, the ``sampled`` labelled shingles with the smallest hashes.
    Texts with shingle Jaccard similarity j share a key with probability of about j ** sampled. The
    default false negative rate is 1 in 30,000 with 6% of the words changed, and 1 in 40 with 10%.
    Texts that share 10% of their shingles become a candidate pair 1 time in 140.

    A sample covering most of a text is likely to include the shingles that differ. Texts with at
    most ``short_shingles`` shingles therefore get a second set of keys, sampling ``short_sampled``.
    """

    sampled: int = 3
    sketches: int = 48
    short_shingles: int = 8
    short_sampled: int = 1

    def parts(self, text: str) -> list[str]:
        return [text]

    def candidates(self, tile: Sequence[HashedText]) -> np.ndarray:
        """Return a pairwise mask of texts whose shared shingles cover enough words.

        Each shingle has a bitset of the texts containing it, and each word gets the union of the
        bitsets of the shingles covering it.
        """
        counts = [len(text.shingles) for text in tile]
        _, shingle_ids = np.unique(
            np.concatenate([t.shingles for t in tile]), return_inverse=True
        )
        shingle_ids = np.split(shingle_ids, sizes_to_offsets(counts)[1:-1])
        shingle_bits = np.zeros((sum(counts), -(-len(tile) // 8)), np.uint8)
        for text_idx, ids in enumerate(shingle_ids):
            shingle_bits[ids, text_idx // 8] |= 0x80 >> text_idx % 8
        coverage = np.zeros((len(tile), len(tile)), np.int64)
        for text, ids, coverage_row in zip(tile, shingle_ids, coverage):
            word_bits = np.zeros((len(text.words), shingle_bits.shape[1]), np.uint8)
            for shift in range(len(text.words) - len(ids) + 1):
                word_bits[shift : shift + len(ids)] |= shingle_bits[ids]
            for batch in np.split(
                word_bits, range(_WORD_BATCH_SIZE, len(word_bits), _WORD_BATCH_SIZE)
            ):
                coverage_row += np.unpackbits(batch, axis=1, count=len(tile)).sum(
                    0, np.uint16
                )
        word_counts = np.array([len(text.words) for text in tile])
        min_coverage = (
            self.threshold * np.maximum.outer(word_counts, word_counts) - 1e-9
        )
        return np.minimum(coverage, coverage.T) >= min_coverage

    def confirms(self, left: HashedText, right: HashedText) -> bool:
        return meets_lcs_similarity(left.words, right.words, self.threshold)

    def prefix(self, text: HashedText, ranks: np.ndarray) -> tuple[int, int]:
        """Return the prefix lengths for prefix filtering.

        Both are the fewest shingles, rarest first, whose removal leaves too many words uncovered.
        """
        shingle_width = len(text.words) - len(ranks) + 1
        max_covering_ranks = -sliding_minimum(
            -np.pad(ranks, shingle_width - 1), shingle_width
        )
        max_uncovered = len(text.words) - math.ceil(
            self.threshold * len(text.words) - 1e-9
        )
        prefix_length = (
            int(np.partition(max_covering_ranks, max_uncovered)[max_uncovered]) + 1
        )
        return prefix_length, prefix_length

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = np.column_stack([offsets[:-1], offsets[1:]])
        keys = np.tile(self._keys(shingles, spans, self.sampled), 2)
        is_short = np.diff(offsets) <= self.short_shingles
        keys[is_short, self.sketches :] = self._keys(
            shingles, spans[is_short], self.short_sampled
        )
        return keys

    def _keys(
        self, shingles: np.ndarray, spans: np.ndarray, sample_size: int
    ) -> np.ndarray:
        multipliers = hash_multipliers(self.sketches)[:, None]
        samples = np.zeros((len(spans), self.sketches, sample_size), np.uint64)
        for sample, (start, end) in zip(samples, spans.tolist()):
            labelled = label_occurrences(shingles[start:end])
            batch_size = max(1, _SHINGLE_BATCH_SIZE // len(labelled))
            for offset in range(0, self.sketches, batch_size):
                hashes = multipliers[offset : offset + batch_size] * labelled.astype(
                    np.uint32
                )
                indices = self._least(hashes, sample_size)
                sample[offset : offset + batch_size, : indices.shape[1]] = labelled[
                    indices
                ]
        keys = np.broadcast_to(
            np.arange(self.sketches, dtype=np.uint64), samples.shape[:2]
        )
        for position in range(sample_size):
            keys = mix64(keys ^ samples[:, :, position])
        return keys

    def _least(self, hashes: np.ndarray, sample_size: int) -> np.ndarray:
        """Return sorted indices of each row's smallest values. Modifies ``hashes`` in place."""
        rows = np.arange(len(hashes))
        indices = np.empty((len(hashes), min(sample_size, hashes.shape[1])), np.int64)
        for column in indices.T:
            column[:] = hashes.argmin(axis=1)
            hashes[rows, column] = 0xFFFFFFFF
        indices.sort(axis=1)
        return indices


def _find_duplicate_groups(docs: DataFrame, measure: OrderMinHash) -> DataFrame:
    """Return one row per ``doc`` in a multi-row cluster, with its input row count as ``n``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (sketch(measure, batch)[0] for batch in split_batches(batches))

    valid_df = drop_null_ids(texts(docs))
    with scratch(docs.sparkSession):
        matches = find_similar_parts(
            valid_df,
            materialize(valid_df.mapInArrow(sketch_batches, SKETCH_SCHEMA)),
            measure,
        )
        canonical_doc = F.col("first.doc").alias("first")
        return materialize_shared(
            matches.groupBy("doc", canonical_doc, "class_size").agg(
                F.count("*").alias("n")
            )
        )


def near_duplicate_classes(
    docs: DataFrame, measure: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near-duplicates; return ``doc_id``, ``class_id``, ``class_size``, ``kept`` per row.

    A cluster is a connected component of matching documents. Its id is its smallest ``doc_id``, and
    that document is kept. Texts under five words form a single shingle. Texts with no words match
    only exact duplicates; null text is treated as empty. Texts are never truncated. Duplicate rows
    get identical results, and rows with a null id are kept but not clustered. Other columns are
    ignored, and empty input produces empty output.
    """
    joined = texts(docs).join(
        broadcast_if_small(_find_duplicate_groups(docs, measure)), "doc", "left"
    )
    canonical_doc = F.coalesce("first", "doc")
    return joined.select(
        "doc_id",
        canonical_doc["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (canonical_doc == F.col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, measure: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``near_duplicate_classes``.

    If the canonical document has several rows, keep the one whose JSON representation sorts first.
    """
    clusters = _find_duplicate_groups(docs, measure)
    nested_df = nest_rows(docs)
    is_canonical = F.col("doc") == F.col("first")
    has_duplicates = F.col("n") > 1
    excluded_docs = clusters.filter(~is_canonical | has_duplicates).select("doc")
    deduplicated = nested_df.join(broadcast_if_small(excluded_docs), "doc", "left_anti")
    duplicated_canonicals = clusters.filter(is_canonical & has_duplicates).select("doc")
    if not duplicated_canonicals.isEmpty():
        duplicates = nested_df.join(
            broadcast_if_small(duplicated_canonicals), "doc", "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicates.groupBy("doc").agg(F.min_by("row", F.to_json("row")))
        )
    return deduplicated.select("row.*")
