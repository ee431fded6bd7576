"""Tests for rewriting child rows when club names are canonicalized."""

from tests.support import make_df, get_shuffle_partitionings, values
from touchline.warehouse.unifying import canonicalize_club_names


def test_child_rows_are_remapped_and_canonicalized_without_shuffle(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    warehouse.create().matches.append(
        make_df(spark, "stored_matches", {"home_team": "A FC"}, {})
    )
    warehouse.player_stats.append(
        make_df(spark, "stored_player_stats", {"team": "A FC"})
    )
    warehouse.lineups.append(make_df(spark, "stored_lineups", {}))
    aliases_df = make_df(spark, "team_aliases", {"spelling": "A FC", "canonical": "A"})
    assert not get_shuffle_partitionings(
        lambda: canonicalize_club_names(warehouse, aliases_df), "player_name"
    )
    for table in warehouse.children.values():
        assert values(table.read(), "match_id", "team") == [(2, "A")]
