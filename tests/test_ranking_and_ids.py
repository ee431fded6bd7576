"""Tests for distributed row numbering and the ID allocation built on it."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, values
from touchline.operators.ids import (
    BLOCK_SIZE,
    MAX_ID,
    SHARED_BLOCK,
    DuplicateIdError,
    IdAllocator,
    home_block,
    require_unique_ids,
)
from touchline.operators.ranking import with_rank

BLOCK_START_ID = 2023 * BLOCK_SIZE


def test_rank_matches_row_number_when_group_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 50) AS league",
        "nullif(hash(id) % 4, 0) AS points",
    )
    order_by = [F.desc_nulls_first("points"), "id"]
    expected_rank = F.row_number().over(Window.partitionBy("league").orderBy(*order_by))
    assert_same_rows(
        with_rank(df, ["league"], order_by), df.withColumn("place", expected_rank)
    )


@pytest.mark.parametrize(
    "positions", [(-5, 0, 70), (-(2**63), 1_700_000_000_000_000, 2**63 - 1)]
)
@pytest.mark.parametrize(
    ("in_use", "first"), [([], 1), ([1000, 2**62 + 5], 1), ([BLOCK_START_ID + 7], 8)]
)
def test_ids_are_consecutive_in_feed_order_after_existing_ids(
    spark, positions, in_use, first
):
    keys = [
        ("2023", position, copy_no) for position in positions for copy_no in range(2)
    ]
    df = spark.createDataFrame(
        keys[::-1], "season string, src_order bigint, copy_no int"
    )
    numbered_df = IdAllocator(in_use).number(df.coalesce(1), ["src_order", "copy_no"])
    assert values(numbered_df) == [
        (*key, BLOCK_START_ID + n) for n, key in enumerate(keys, first)
    ]


def test_id_ranges_match_group_sizes_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = ["id AS n", "string(2023 + id % 2) AS season", "id % 5 AS size"]
    df = spark.range(900).selectExpr(*columns)
    running_total = F.sum("size").over(Window.partitionBy("season").orderBy("n"))
    first_id = (
        F.col("season").cast("long") * BLOCK_SIZE + running_total - F.col("size") + 1
    )
    assert_same_rows(
        IdAllocator().number(df, ["n"], "size"), df.withColumn("id", first_id)
    )


def test_season_falls_back_to_shared_block_on_overflow():
    shared_block_start = SHARED_BLOCK * BLOCK_SIZE
    nearly_full_allocator = IdAllocator([BLOCK_START_ID + BLOCK_SIZE - 3])
    assert [nearly_full_allocator.reserve("2023", 2) for _ in range(3)] == [
        BLOCK_START_ID + BLOCK_SIZE - 2,
        shared_block_start + 1,
        shared_block_start + 3,
    ]
    assert IdAllocator([2**62], above={"2023": 2**62}).reserve("2023", 1) == 2**62 + 1


def test_seasons_in_same_block_get_disjoint_ids():
    labels_by_block = {}
    first_season, second_season = next(
        (labels_by_block[home_block(label)], label)
        for label in map("cup {}".format, range(9999))
        if labels_by_block.setdefault(home_block(label), label) != label
    )
    allocator = IdAllocator()
    assert allocator.reserve(first_season, 5) + 5 == allocator.reserve(second_season, 5)


def test_ids_beyond_64_bits_raise_overflow_error():
    allocator = IdAllocator([MAX_ID - 1], above={"2023": MAX_ID - 1})
    assert allocator.reserve("2023", 1) == MAX_ID
    with pytest.raises(OverflowError):
        allocator.reserve("2023", 1)


@pytest.mark.parametrize("ids", [[1, 2, 1], [1, None]])
def test_duplicate_or_null_ids_are_rejected(spark, ids):
    with pytest.raises(DuplicateIdError):
        require_unique_ids(spark.createDataFrame(zip(ids), "id bigint"), "a test")
