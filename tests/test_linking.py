"""Tests for the join strategy, partitioning and ID assignment used to link feed rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, values
from touchline import runtime
from touchline.operators.ids import BLOCK_SIZE, IdAllocator
from touchline.operators.linking import route_player_rows


def test_linking_scales_partitions_with_feed_size_and_uses_hash_join(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    feed = make_df(session, "player_feed", *[{}] * 24)
    routes = feed.selectExpr("league", "season", "game_id", "7 AS match_id").distinct()
    routed = route_player_rows(feed, routes, IdAllocator())
    routed.explain()
    plan = capsys.readouterr().out
    assert ", 12), ENSURE_REQUIREMENTS" in plan and "SortMergeJoin" not in plan
    assert values(routed, "src_order", "id") == [
        (n, 2023 * BLOCK_SIZE + n) for n in range(1, 25)
    ]


def test_assigns_ids_in_feed_order_without_sorting(spark, capsys):
    positions = [
        -(2**63),
        -65,
        -64,
        -1,
        None,
        0,
        1,
        5,
        62,
        63,
        64,
        127,
        4096,
        2**63 - 1,
    ]
    invalid_rows = [{"src_order": 2, "player": None}, {"src_order": 3, "game_id": 2}]
    feed = make_df(
        spark,
        "player_feed",
        *({"src_order": n} for n in positions[::-1]),
        *invalid_rows
    )
    routes = make_df(spark, "match_feed", {}).selectExpr(
        "league", "season", "game_id", "7 match_id"
    )
    routed = route_player_rows(feed, routes, IdAllocator())
    routed.explain()
    assert "rank(" not in capsys.readouterr().out
    expected = [(None, 2), (None, 3), *enumerate(positions, 2023 * BLOCK_SIZE + 1)]
    assert values(routed, "id", "src_order") == expected


def test_league_stays_in_one_partition_unless_it_has_skewed_game(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 300)
    session = spark.newSession()
    num_rows = 300 * max(spark.sparkContext.defaultParallelism, 20)
    keys = session.range(num_rows).selectExpr(
        "id AS src_order",
        "if(id % 3 = 0, 'hot', string(id div 30)) AS league",
        "if(id % 3 = 0, 0, id) AS game_id",
    )
    feed = keys.crossJoin(make_df(session, "player_feed", {}).drop(*keys.columns))
    routes = feed.selectExpr(
        "league", "season", "game_id", "game_id AS match_id"
    ).distinct()
    routed = route_player_rows(feed, routes, IdAllocator()).withColumn(
        "task", F.spark_partition_id()
    )
    assignments = routed.select("league", "task").toPandas()
    assert (
        assignments.query("league != 'hot'").groupby("league")["task"].nunique().max()
        == 1
    )
    assert assignments["task"].value_counts().max() < 0.15 * num_rows
    row_number = F.row_number().over(
        Window.partitionBy("season").orderBy("game_id", "src_order")
    )
    expected = feed.select("src_order", (row_number + 2023 * BLOCK_SIZE).alias("id"))
    assert_same_rows(routed.select("src_order", "id"), expected)
