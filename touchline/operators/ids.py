"""Surrogate keys: each season has a block of ids, within which rows are numbered consecutively.

Ids for season 2023 start at 2023000000000001. They are independent of the magnitude of the feed
positions, of other seasons, and of the input row order.

To avoid sorting the large feeds, rows are aggregated into *page groups*, one per join key and page
(a fixed range of feed positions), and only the groups are numbered. Each row then derives its id
during the linking join, from a bit count on its group's bitmap. A group never exceeds one page, so
that join has no hot keys either.
"""

import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.runtime import materialize

BLOCK_SIZE = 10**12
# Ids in lower blocks are below 2^53, so they stay exact in tools that read them as doubles.
# This block holds all higher ids and is the fallback when a season cannot use its own block.
SHARED_BLOCK = 9000
MAX_ID = 2**63 - 1

PAGE = "page"
# A page spans 64 positions, so its bitmap fits in a bigint.
PAGE_BITS = 6


class DuplicateIdError(ValueError):
    """Raised when rows about to be written have duplicate or null ids."""


def home_block(season: str) -> int:
    """Return a season's block: its year, or for other labels a hash outside the year range."""
    if re.fullmatch("[0-2][0-9]{3}", season):
        return int(season)
    return 3000 + zlib.crc32(season.encode()) % (SHARED_BLOCK - 3000)


def block_of(name: str) -> Column:
    """Return the block number for a column of positive ids."""
    return F.least(F.expr(f"{name} div {BLOCK_SIZE}"), F.lit(SHARED_BLOCK))


def _index_max_ids_by_block(ids: Iterable[int]) -> dict[int, int]:
    return {min(row_id // BLOCK_SIZE, SHARED_BLOCK): row_id for row_id in sorted(ids)}


def max_ids_per_block(ids: Iterable[int]) -> list[int]:
    """Return the highest id in each block, which is all that ``IdAllocator`` needs."""
    return list(_index_max_ids_by_block(ids).values())


def row_page() -> Column:
    """Return the ``PAGE`` of ``src_order``. Positions are unique, so page size is bounded."""
    return F.zeroifnull(F.shiftright("src_order", PAGE_BITS))


def _shift_to_page_offset(mask: int) -> Column:
    """Shift ``mask`` left by the offset of ``src_order`` within its page."""
    return F.expr(f"shiftleft({mask}L, int(src_order & {2**PAGE_BITS - 1}))")


def summarize_page_groups(
    df: DataFrame, key_cols: Sequence[str], needs_id: Column
) -> DataFrame:
    """Count the ``rows`` in each page group, i.e. per key and page.

    ``size`` counts the rows matching ``needs_id``, and ``places`` is a bitmap of their offsets.
    """
    return df.groupBy(*key_cols, PAGE).agg(
        F.count("*").alias("rows"),
        F.count_if(needs_id).alias("size"),
        F.bit_or(F.when(needs_id, _shift_to_page_offset(1))).alias("places"),
    )


def id_in_page_group() -> Column:
    """Compute the id of a row counted in ``size`` from its group's bitmap and starting ``id``.

    A row with a null position comes first. Rows with the same position get the same id.
    """
    rows_at_or_after = F.bit_count(
        F.col("places").bitwiseAND(_shift_to_page_offset(-1))
    )
    return F.col("id") + F.zeroifnull(F.col("size") - rows_at_or_after)


class IdAllocator:
    """Allocates ids for one table, continuing from the highest id ``in_use`` in each block.

    When id order matters, ``above`` maps a season to an exclusive lower bound for its new ids.
    """

    def __init__(
        self, in_use: Iterable[int] = (), above: Mapping[str, int] | None = None
    ):
        self._last = _index_max_ids_by_block(in_use)
        self._above = above or {}

    def reserve(self, season: str, count: int) -> int:
        """Reserve ``count`` consecutive unused ids and return the first."""
        for block in (home_block(season), SHARED_BLOCK):
            last_id = self._last.get(block, block * BLOCK_SIZE)
            block_end = (
                MAX_ID if block == SHARED_BLOCK else (block + 1) * BLOCK_SIZE - 1
            )
            if self._above.get(season, 0) <= last_id <= block_end - count:
                self._last[block] = last_id + count
                return last_id + 1
        raise OverflowError(
            f"the stored ids leave no room for {count} rows of season {season!r}"
        )

    def number(
        self, df: DataFrame, order_by: Sequence[str], size_col: str | None = None
    ) -> DataFrame:
        """Add an ``id`` that follows ``order_by`` within each season. There must be no ties.

        Each row reserves the number of ids in ``size_col``, or one by default. Rows are evenly
        range-partitioned and sorted, and only per-partition totals are collected to the driver.
        """
        order_by = ["season", *order_by]
        slice_key = ["season", "_slice"]
        position_cols = {
            "_slice": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id(),
        }
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        indexed = materialize(sorted_df.withColumns(position_cols))
        if size_col is None:
            local_offset = F.col("_row")
            aggs = [F.count("*"), F.min("_row")]
        else:
            running_window = Window.partitionBy(slice_key).orderBy("_row")
            local_offset = F.sum(size_col).over(running_window) - F.col(size_col)
            aggs = [F.sum(size_col), F.lit(0)]
        partition_stats = sorted(
            map(tuple, indexed.groupBy(slice_key).agg(*aggs).collect())
        )
        offsets = df.sparkSession.createDataFrame(self._shifts(partition_stats))
        with_offsets = indexed.join(F.broadcast(offsets), slice_key)
        return with_offsets.select(
            *df.columns, (F.col("_shift") + local_offset).alias("id")
        )

    def _shifts(self, partition_stats: list[tuple[str, int, int, int]]) -> pa.Table:
        """Reserve ids and return the offset from local position to id per season and partition."""
        offsets = []
        for season, season_stats in groupby(
            partition_stats, key=lambda stats: stats[0]
        ):
            _, partition_ids, totals, local_starts = zip(*season_stats)
            first_ids = accumulate(totals, initial=self.reserve(season, sum(totals)))
            offsets += [
                {
                    "season": season,
                    "_slice": partition_id,
                    "_shift": first_id - local_start,
                }
                for partition_id, first_id, local_start in zip(
                    partition_ids, first_ids, local_starts
                )
            ]
        schema = pa.schema(
            {"season": pa.string(), "_slice": pa.int32(), "_shift": pa.int64()}
        )
        return pa.Table.from_pylist(offsets, schema)


def require_unique_ids(df: DataFrame, dataset_name: str) -> None:
    """Raise if any ``id`` is null or duplicated. Dense ids are shuffled as one bit each."""
    id_bit = F.expr("shiftleft(1L, int(id & 63))")
    buckets = df.groupBy(F.shiftright("id", 6)).agg(
        F.min("id").alias("id"),
        (F.count("*") - F.bit_count(F.bit_or(id_bit))).alias("repeats"),
    )
    if violation := buckets.filter(F.isnull("id") | (F.col("repeats") > 0)).first():
        raise DuplicateIdError(
            f"rows of {dataset_name} share an id, or lack one, from {violation['id']} on; "
            "src_order must be filled and unique within a feed"
        )
