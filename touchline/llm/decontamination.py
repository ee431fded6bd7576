"""Detect benchmark contamination in documents using only built-in Spark functions.

The *containment* of an item in a document is the fraction of the item's distinct five-word shingles
that occur in the document. It is also the probability that a MinHash of the item is among the
document's hashes. This holds even for long documents, where Jaccard similarity is close to zero.

Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016). A partition's upper bound
limits how many shingles of a contained item can be missing, and its sketches keep more MinHashes
than that, so there are no false negatives. Its lower bound rules out documents that are too short
to contain an item. A document's sketch consists of its hashes up to the largest MinHash in the
partitions whose minimum length it meets.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from touchline.llm.documents import texts, sanitize_text, without
from touchline.llm.steps import (
    broadcast_if_small,
    count_and_salted_join,
    bloom_filter_join,
    salted_join,
    materialize_shared,
    scratch,
    apply_bloom_filter,
)
from touchline.runtime import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# MinHashes kept beyond the number a contained item may be missing; this many hits make a candidate.
EXTRA_MINHASHES = 2


def _explode_word_positions(df: DataFrame, skip_last: int) -> DataFrame:
    """Return one row per position ``at`` in the lowercased ``words``, minus the last ``skip_last``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), F.lit(0))
    # Explode blocks predicate pushdown; with a plain projection, filters would rerun the regex.
    df = df.withColumn("words", F.explode(F.array(words))).drop("text")
    positions = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1 - skip_last, F.lit(0))
    )
    return df.filter(F.size("words") > 0).withColumn("at", F.explode(positions))


def _ngram_words(width: int) -> list[Column]:
    """Return ``width`` words starting at ``at``. Out-of-range words are null, which hashing skips."""
    return [F.get("words", F.col("at") + offset) for offset in range(width)]


def _shingle(width: int) -> Column:
    ngram = _ngram_words(width)
    return F.struct(
        F.xxhash64(*ngram).alias("hash"), F.concat_ws(" ", *ngram).alias("shingle")
    )


def _min_overlap(size: Column, threshold: float) -> Column:
    return F.ceil(size * threshold - 1e-9)


def _item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct shingles of each ``item``, with its ``size`` and their MinHash ``rank``.

    Shingles shared by several items, such as template text, rank last. That keeps them out of the
    sketches, where they would cause a many-to-many join between documents and items.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    version = F.xxhash64("text").alias("version")
    items = items.select(F.struct("item_id", version).alias("item"), "text")
    item_width = F.least(F.size("words"), F.lit(width)).alias("width")
    ngrams = _explode_word_positions(items, width - 1).select(
        "item", item_width, _shingle(width).alias("run")
    )
    shingles = materialize(ngrams.select("item", "width", "run.*").distinct())
    shared = materialize(
        shingles.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    )
    item_window = Window.partitionBy("item")
    ranked = salted_join(shingles, shared, "hash", ["item"], "left").withColumns(
        {
            "size": F.count("*").over(item_window),
            "rank": F.row_number().over(item_window.orderBy("n", "hash")),
        }
    )
    return materialize(ranked.drop("n"))


def _sketches(shingles: DataFrame, threshold: float) -> tuple[DataFrame, list[Row]]:
    """Return the items' MinHashes with the ``hits`` a candidate needs, and the partition bounds.

    The size bound doubles with each partition, so at most a few dozen rows are collected.
    """
    size = F.col("size")
    upper_bound = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("long")
    num_minhashes = F.least(
        size, upper_bound - _min_overlap(upper_bound, threshold) + EXTRA_MINHASHES
    )
    sketches = shingles.filter(F.col("rank") <= num_minhashes)
    partitions = sketches.groupBy("width", upper_bound).agg(
        F.min(_min_overlap(size, threshold) + F.col("width") - 1).alias("fewest_words"),
        F.max("hash").alias("ceiling"),
    )
    min_hits = (num_minhashes - size + _min_overlap(size, threshold)).alias("hits")
    return sketches.select("hash", "item", min_hits), partitions.collect()


def _candidates(
    docs: DataFrame, sketches: DataFrame, partitions: list[Row]
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs whose sketches share enough of the item's MinHashes."""

    def hash_with_ceiling(width: int) -> Column:
        width_bounds = [bounds for bounds in partitions if bounds.width == width]
        ceilings = [
            F.when(F.size("words") >= b.fewest_words, F.lit(b.ceiling))
            for b in width_bounds
        ]
        ceiling = F.greatest(*ceilings, F.lit(None).cast("long")).alias("ceiling")
        return F.struct(F.xxhash64(*_ngram_words(width)).alias("hash"), ceiling)

    widths = sorted({bounds.width for bounds in partitions})
    hashes = _explode_word_positions(docs, 0).select(
        "doc", F.inline(F.array(*map(hash_with_ceiling, widths)))
    )
    hits = bloom_filter_join(
        hashes.filter(F.col("hash") <= F.col("ceiling")), sketches, "hash", ["doc"]
    )
    hit_counts = hits.groupBy("doc", "item", "hits").agg(
        F.count_distinct("hash").alias("found")
    )
    return hit_counts.filter(F.col("found") >= F.col("hits")).select("doc", "item")


def _compute_containment(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return ``doc``, ``item_id`` and exact ``containment`` for pairs that meet the threshold."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width be positive")
    doc_texts = texts(docs).select("doc", "text")
    with scratch(docs.sparkSession):
        shingles = _item_shingles(benchmark, width)
        sketches, partitions = _sketches(shingles, threshold)
        if not partitions:
            null_item_id = F.lit(None).cast("long").alias("item_id")
            return doc_texts.limit(0).select(
                "doc", null_item_id, F.lit(0.0).alias("containment")
            )
        candidates = materialize(_candidates(doc_texts, sketches, partitions))

        candidate_docs = doc_texts.join(
            broadcast_if_small(candidates.select("doc").distinct()), "doc", "left_semi"
        )
        ngrams = F.array(
            *map(_shingle, sorted({bounds.width for bounds in partitions}))
        )
        doc_ngrams = _explode_word_positions(candidate_docs, 0).select(
            "doc", F.inline(ngrams)
        )
        doc_shingles = (
            apply_bloom_filter(doc_ngrams, shingles, "hash")
            .select("doc", "shingle")
            .distinct()
        )
        candidate_shingles = count_and_salted_join(
            candidates, shingles, "item", ["doc"]
        )
        matched = candidate_shingles.join(
            doc_shingles.hint("merge"), ["doc", "shingle"], "left_semi"
        )
        containment = (F.count("*") / F.first("size")).alias("containment")
        verified = (
            matched.groupBy("doc", "item")
            .agg(containment)
            .filter(F.col("containment") >= threshold)
        )
        return materialize_shared(verified.select("doc", "item.item_id", "containment"))


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark ``text`` in a document.

    Matching ignores case and punctuation. An item shorter than ``width`` words is a single shingle,
    and an item or text that is null or has no words matches nothing. Texts are never truncated.
    Duplicate rows count once, and null ids are treated like any other id. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    pairs = _compute_containment(docs, benchmark, threshold, width)
    return pairs.select("doc.doc_id", "item_id", "containment")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the documents matched by ``find_contained_items``, preserving all columns."""
    return without(docs, _compute_containment(docs, benchmark, threshold, width))
