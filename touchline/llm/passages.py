"""Detect passages duplicated across documents, even when the surrounding paragraphs differ.

Each n-gram of ``length`` words is treated as a paragraph with a single LSH band: the minimum hash
of its half-length shingles. Adjacent n-grams usually share this key, so a text has few distinct
keys (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical n-grams always collide, and only
colliding n-grams are compared.

Adjacent n-grams with the same key form a *segment*. Segments are compared first, and later
duplicates are removed whole. The first occurrence contains the same n-grams, so only first
occurrences need to be compared at the n-gram level.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from touchline.llm.documents import DOC_KEY_DDL
from touchline.llm.shingles import (
    rolling_hashes,
    sliding_minimum,
    hash_words,
    word_spans,
    words_of,
)
from touchline.llm.steps import (
    sizes_to_offsets,
    prefiltered_join,
    salted_join,
    concat_ranges,
    apply_bloom_filter,
    split_batches,
)
from touchline.runtime import materialize


def _ngram_keys(
    word_hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of each n-gram of ``length`` words and the n-gram count per text."""
    width = (length + 1) // 2
    shingles, shingle_offsets = rolling_hashes(word_hashes, offsets, width)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return (
        sliding_minimum(shingles, length - width + 1)[
            concat_ranges(shingle_offsets[:-1], counts)
        ],
        counts,
    )


def segment_keys(
    word_hashes: np.ndarray, offsets: np.ndarray, length: int
) -> pa.ListArray:
    """Return the segment keys of each text, given the output of ``hash_words``."""
    keys, counts = _ngram_keys(word_hashes, offsets, length)
    ngram_offsets = sizes_to_offsets(counts)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    is_boundary[ngram_offsets] = True
    segment_starts = np.flatnonzero(is_boundary[:-1])
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_starts, ngram_offsets),
        keys[segment_starts].view(np.int64),
    )


def _expand_candidates(
    length: int, by_stretch: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the key, digest and byte range of each n-gram or segment in its text's ``buckets``."""
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        buckets = batch["buckets"]
        words = [*map(words_of, texts)]
        hashes, offsets = hash_words(words)
        keys, counts = _ngram_keys(hashes, offsets, length)
        keys = keys.view(np.int64)
        row_indices = np.repeat(np.arange(len(batch)), counts)
        # Add the row index so that equal keys from different texts do not match.
        row_keys = keys + row_indices
        candidate_keys = pc.add(buckets.flatten(), buckets.value_parent_indices())
        first_ngrams = last_ngrams = np.flatnonzero(
            pc.is_in(pa.array(row_keys), candidate_keys)
        )
        if by_stretch:
            is_boundary = np.concatenate(
                ([True], row_keys[1:] != row_keys[:-1], [True])
            )
            first_ngrams = first_ngrams[is_boundary[first_ngrams]]
            last_ngrams = last_ngrams[is_boundary[last_ngrams + 1]]
        ngram_starts = concat_ranges(offsets[:-1], counts)
        first_words = ngram_starts[first_ngrams]
        last_words = ngram_starts[last_ngrams] + length - 1
        byte_spans = np.concatenate([*map(word_spans, texts)]).astype(np.int32)
        joined = b" ".join(chain([b""], *words, [b""]))
        space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        ranges = zip(
            (space_offsets[first_words] + 1).tolist(),
            space_offsets[last_words + 1].tolist(),
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices[first_ngrams]),
                "bucket": keys[first_ngrams],
                "digest": pa.array(
                    [xxh3_128_digest(joined[start:end]) for start, end in ranges],
                    pa.binary(),
                ),
                "start": byte_spans[first_words, 0],
                "end": byte_spans[last_words, 1],
            }
        )


def find_duplicate_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` of rows whose key also occurs in a lower ``doc_id``.

    ``occurrences`` must already be materialized.
    """
    doc_id = F.col("doc.doc_id")
    aggregations = [
        F.min(doc_id).alias("first"),
        F.max(doc_id).alias("last"),
        F.count("*").alias("n"),
    ]
    duplicate_keys = (
        occurrences.groupBy(key)
        .agg(*aggregations)
        .filter(F.col("first") < F.col("last"))
    )
    joined = salted_join(
        occurrences, materialize(duplicate_keys), key, ["doc", "start"]
    )
    return joined.filter(doc_id > F.col("first")).select("doc", "start", "end")


def _find_collisions(
    docs: DataFrame, postings: DataFrame, length: int, by_stretch: bool
) -> DataFrame:
    """Materialize the n-grams or segments of postings whose bucket has multiple document ids."""
    is_shared = (F.min("doc.doc_id") < F.max("doc.doc_id")).alias("shared")
    buckets = (
        postings.groupBy("bucket")
        .agg(is_shared, F.count("*").alias("n"))
        .filter("shared")
    )
    buckets = materialize(buckets)
    collisions = salted_join(
        apply_bloom_filter(postings, buckets, "bucket"), buckets, "bucket", ["doc"]
    )
    candidates = materialize(
        collisions.groupBy("doc").agg(F.collect_set("bucket").alias("buckets"))
    )
    schema = f"{DOC_KEY_DDL}, bucket long, digest binary, start int, end int"
    expand_batches = partial(_expand_candidates, length, by_stretch)
    return materialize(
        prefiltered_join(docs, candidates, "doc").mapInArrow(expand_batches, schema)
    )


def find_repeated_ngrams(
    docs: DataFrame, doc_buckets: DataFrame, length: int
) -> DataFrame:
    """Return byte ranges covering exactly the ``length``-word n-grams also in a lower ``doc_id``.

    ``doc_buckets`` must be materialized and contain each ``doc`` with its ``segment_keys`` as
    ``buckets``. Call this inside a ``scratch`` context.
    """
    postings = doc_buckets.select("doc", F.explode("buckets").alias("bucket"))
    segments = _find_collisions(docs, postings, length, by_stretch=True)
    duplicates = materialize(find_duplicate_occurrences(segments, "digest"))
    first_occurrences = segments.join(
        duplicates.hint("merge"), ["doc", "start"], "left_anti"
    )
    first_occurrences = materialize(first_occurrences.select("doc", "bucket"))
    ngrams = _find_collisions(docs, first_occurrences, length, by_stretch=False)
    return duplicates.union(find_duplicate_occurrences(ngrams, "digest"))
