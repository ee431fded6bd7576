"""Helpers for normalizing document tables and applying operator results to them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.steps import broadcast_if_small, split_batches
from touchline.runtime import apply_defaults

# Keep text batches small, since each is copied several times in memory on its way to a worker.
TEXT_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

DOC_KEY_DDL = "doc struct<doc_id: long, version: long>"
SPANS_DDL = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def doc_key() -> Column:
    """Build the join key that matches results to documents: the id and a 64-bit text checksum.

    Null struct fields compare equal, so rows with a null id join like any other. Duplicate rows
    share a key, while different texts with the same id do not.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(F.col("text").cast("string")).alias("version"))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc`` (the ``doc_key``), ``doc_id`` and ``text``, to avoid column conflicts."""
    apply_defaults(docs.sparkSession, TEXT_SETTINGS)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_key().alias("doc"), doc_id, sanitize_text().alias("text"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Return ``doc`` and ``text`` for ``texts`` rows with a non-null id; only these are compared."""
    return docs.filter(F.col("doc_id").isNotNull()).select("doc", "text")


def nest_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc`` and a ``row`` struct of all input columns, to avoid column name conflicts."""
    return docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``rejected`` on ``doc``, preserving all columns."""
    return (
        nest_rows(docs)
        .join(broadcast_if_small(rejected.select("doc")), "doc", "left_anti")
        .select("row.*")
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return list(
        zip(starts[np.r_[True, gaps]].tolist(), max_ends[np.r_[gaps, True]].tolist())
    )


def _remove_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_bytes, merged_spans = batch["text"].to_pylist(), [[]] * len(batch)
        for row, spans in enumerate(batch["spans"]):
            if spans.is_valid:
                merged_spans[row] = merge_spans(
                    *(field.to_numpy() for field in spans.values.flatten())
                )
                starts, ends = zip(*merged_spans[row])
                text_bytes[row] = b"".join(
                    text_bytes[row][a:b] for a, b in zip((0, *ends), (*starts, None))
                )
        result = batch.drop_columns(["text", "spans"]).append_column(
            "spans", pa.array(merged_spans, _SPANS_ARROW_TYPE)
        )
        yield result.append_column("kept", pa.array(text_bytes, pa.binary()))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping byte ranges (``doc``, ``start``, ``end``) from ``texts`` rows.

    Replaces ``doc`` and ``text`` with ``spans`` (the merged ranges that were removed) and ``kept``
    (the remaining bytes).
    """
    spans_by_doc = spans.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    joined = docs.join(spans_by_doc.hint("merge"), "doc", "left").drop("doc")
    passthrough_ddl = joined.drop("text", "spans").schema.toDDL()
    as_bytes = joined.withColumn("text", F.col("text").cast("binary"))
    return as_bytes.mapInArrow(
        _remove_span_batches, f"{passthrough_ddl}, spans {SPANS_DDL}, kept binary"
    )
