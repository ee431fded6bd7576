"""Tests for aggregating warehouse control totals."""

from tests.support import make_df, get_shuffle_partitionings, values
from touchline.bundles import Tables
from touchline.operators.totals import season_totals
from touchline.runtime import materialize


def test_tables_are_aggregated_separately_and_missing_totals_are_zero(spark):
    totals_df = season_totals(
        Tables(
            make_df(spark, "stored_matches", {}),
            make_df(
                spark, "stored_player_stats", {"xg": 0.1, "minutes": 9}, {"xg": 0.2}
            ),
            make_df(spark, "stored_lineups", {"league": None, "is_starter": True}),
        )
    )
    assert (
        len(
            get_shuffle_partitionings(lambda: materialize(totals_df), "league", "count")
        )
        == 3
    )
    assert values(totals_df) == [
        (None, "2023", 0, 0, 0, 0, 0.0, 1, 1, 0),
        ("L", "2023", 1, 1, 2, 9, 0.3, 0, 0, 0),
    ]
