"""Shared corpus job utilities: materialization, skew-aware joins and size-bounded batches."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.runtime import materialize, new_folder, temporary_steps

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000
# Keys with more than HOT_ROWS rows are salted, up to the MAX_HOT_KEYS most frequent. Any key past
# that cap holds less than 1 / MAX_HOT_KEYS of the rows and is left to adaptive query execution.
HOT_ROWS = 200
MAX_HOT_KEYS = 512
BATCH_BYTES = 1 << 20
# Bloom filter size in 64-bit words. The false positive rate is about 5% at ten million keys.
SIEVE_WORDS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized steps on exit, and their shuffle files after each write."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_steps(spark):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_shared(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that it outlives a ``scratch`` block."""
    spark = df.sparkSession
    path = new_folder(spark, "decisions")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a narrow, materialized table is small, else a sort-merge join."""
    return df.hint("broadcast" if df.count() <= BROADCAST_ROWS else "merge")


def _salt_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    counts_df: DataFrame,
    key: str,
    salt_cols: list[str],
    how: str,
) -> DataFrame:
    """Join with hot keys salted.

    Hot keys are matched by hash to support any key type. A collision only salts an extra key.
    """
    hot_keys_df = (
        counts_df.filter(F.col("n") > HOT_ROWS).orderBy(F.desc("n")).limit(MAX_HOT_KEYS)
    )
    hot_hashes = [row[0] for row in hot_keys_df.select(F.xxhash64(key)).collect()]
    if not hot_hashes:
        return df.join(lookup_df.hint("merge"), key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.xxhash64(key).isin(hot_hashes), num_partitions).otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], how).drop("salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df``, salting hot keys to mitigate skew.

    ``lookup_df`` must have one row per key, with that key's row count in ``n``. Rows with a hot key
    are distributed across all partitions by ``salt_cols``. The join key must have the same type on
    both sides.
    """
    return _salt_and_join(df, lookup_df, lookup_df, key, salt_cols, how)


def count_and_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: list[str]
) -> DataFrame:
    """Count rows per key in a materialized ``df``, then run a salted inner join.

    ``lookup_df`` may contain duplicate keys.
    """
    counts_df = df.groupBy(key).agg(F.count("*").alias("n"))
    return _salt_and_join(df, lookup_df, counts_df, key, salt_cols, "inner")


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose 64-bit hash ``key`` is in ``lookup_df``, plus a few false positives.

    Broadcasts ``lookup_df`` as a blocked Bloom filter, so ``df`` is not shuffled. The filter has at
    most ``SIEVE_WORDS`` rows regardless of the table's size.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS))
    bit_positions = (f"int(shiftright({key}, {shift}) & 63)" for shift in (0, 6, 12))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = lookup_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: list[str]
) -> DataFrame:
    """Inner join to a narrow, materialized table on a hash key that few rows of ``df`` match.

    A small table is broadcast. Otherwise only rows that pass ``apply_bloom_filter`` are shuffled.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key)
    return count_and_salted_join(
        materialize(apply_bloom_filter(df, lookup_df, key)), lookup_df, key, salt_cols
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Like ``salted_join``, but broadcast a small, narrow table to avoid shuffling ``df``."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_cols, how)


def prefiltered_join(wide_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a materialized table. If it is small, only matching wide rows are shuffled."""
    if lookup_df.count() <= BROADCAST_ROWS:
        wide_df = wide_df.join(F.broadcast(lookup_df.select(key)), key, "left_semi")
    return wide_df.join(lookup_df.hint("merge"), key)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with up to ``size`` bytes of ``column``, plus at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        offsets = np.cumsum(lengths) - lengths
        starts = np.flatnonzero(np.diff(offsets // size, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])
