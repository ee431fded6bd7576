"""Deduplicate and rank rows within groups without shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.runtime import materialize

Order = Sequence[Column | str]


def _keep_one(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*key_cols, "picked.*")


def keep_first(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, using map-side partial aggregation."""
    return _keep_one(df, key_cols, order_by, F.min_by)


def keep_last(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key."""
    return _keep_one(df, key_cols, order_by, F.max_by)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so even large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``order_by`` must not produce ties.

    A plain window would sort each group in one task. Instead, rows are evenly range-partitioned
    and sorted. A row's number is its position among its group's rows in the partition, plus the
    group's row count in earlier partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        F.min("_row").alias("first_row"), F.count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offset = running_count - F.col("size") - F.col("first_row") + 1
    offsets = partition_stats.select(*group_cols, "_slice", offset.alias("_shift"))
    row_number = F.col("_row") + F.col("_shift")
    return partitioned.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def with_exclusive_cumsum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight_col`` within each group, excluding the current row.

    Uses range partitioning and per-partition offsets, like ``number_rows``.
    """
    range_partitioned = df.repartitionByRange(*group_cols, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy(*group_cols, "_slice").agg(
        F.sum(weight_col).alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_totals.select(
        *group_cols, "_slice", (running_total - F.col("size")).alias("_shift")
    )
    local_cumsum = F.sum(weight_col).over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    )
    exclusive_cumsum = F.col("_shift") + local_cumsum - F.col(weight_col)
    return partitioned.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, exclusive_cumsum.alias(output_col)
    )


def with_rank(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based rank within its group as ``place``."""
    return number_rows(df, group_cols, order_by, "place").withColumn(
        "place", F.col("place").cast("int")
    )
