"""Tests for joining loaded rows to their matches on read."""

from tests.support import get_shuffle_partitionings, values, write_tables
from touchline.plans import loads
from touchline.runtime import materialize


def test_player_match_join_avoids_sort_and_shuffles_one_column_per_metric(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = write_tables(
        tmp_path,
        match_feed=[{}, {"game_id": 2, "home_team": "C"}],
        player_feed=[
            {"xg": 0.25},
            {"xg": 2.5e6, "game_id": 2},
            {"xg": 1e-30},
            {"game_id": 3},
        ],
    )
    stats_df = loads.load_player_stats(spark, data_dir)
    stats_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert not get_shuffle_partitionings(lambda: materialize(stats_df), "xg_outsized")
    expected = [(1, "A", 0.25), (2, "C", 2.5e6), (3, "A", 1e-30)]
    assert values(stats_df, "src_order", "home_team", "xg") == expected
