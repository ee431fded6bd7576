"""Tests for prefiltering a feed to the rows that a load would reject."""

from tests.support import assert_same_rows, make_df, values
from touchline.operators.games import deduplicate_games
from touchline.operators.validation import (
    player_reject_candidates,
    rejected_player_rows,
)


def test_reject_candidates_match_rejected_player_rows(spark):
    games_df = deduplicate_games(
        make_df(spark, "match_feed", {}, {"game_id": 2, "home_team": None})
    )
    bad_rows = [{"game_id": 2}, {"game_id": 3}, {"game_id": None}, {"league": "M"}]
    feed_df = make_df(
        spark, "player_feed", {}, *bad_rows, {"player": None}, {"team_title": None}
    )
    candidates_df = player_reject_candidates(feed_df, games_df)
    assert values(candidates_df, "src_order") == [2, 3, 4, 5, 6, 7]
    assert_same_rows(
        rejected_player_rows(candidates_df, games_df),
        rejected_player_rows(feed_df, games_df),
    )
