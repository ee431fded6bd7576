"""Tests for publishing audited rows from the staging area."""

from tests.support import make_df, get_shuffle_partitionings
from touchline.bundles import Feeds, Rules
from touchline.warehouse.publishing import load_audited


def test_publishes_passing_rows_without_shuffle(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    feeds = Feeds(
        make_df(
            spark, "match_feed", {}, {"game_id": 2, "home_team": "B", "away_team": "A"}
        ),
        make_df(spark, "player_feed", {}, {"game_id": 2}),
        make_df(spark, "lineup_feed", {}),
    )
    rules = Rules(make_df(spark, "team_aliases"), make_df(spark, "date_overrides"))
    targets = make_df(spark, "audit_targets")
    assert not get_shuffle_partitionings(
        lambda: load_audited(warehouse, feeds, rules, targets), "player_name"
    )
    assert [df.count() for df in warehouse.read()] == [2, 2, 2]
