"""Validate feed rows. Rejected rows keep all their columns and get the first applicable reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Feeds
from touchline.operators.games import game_rejection_reason
from touchline.operators.headers import resolve_source_headers
from touchline.operators.stacking import union_with_tag
from touchline.runtime import materialize
from touchline.schemas import GAME_KEY


def _rejected(df: DataFrame, columns: list[str], reason: Column) -> DataFrame:
    return df.select(*columns, reason.alias("reason")).filter(F.isnotnull("reason"))


def _missing_name_reason(team_col: str, player_col: str) -> Column:
    return F.when(F.isnull(team_col), "no_team").when(F.isnull(player_col), "no_player")


def rejected_match_rows(match_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Return rows with no game id and all rows of games that remain incomplete."""
    rejected_games = games.select(
        *GAME_KEY, game_rejection_reason().alias("fault")
    ).dropna(subset=["fault"])
    reason = F.when(F.isnull("game_id"), "no_game_id").otherwise(F.col("fault"))
    return _rejected(
        match_feed.join(rejected_games, GAME_KEY, "left"), match_feed.columns, reason
    )


def rejected_player_rows(player_rows: DataFrame, games: DataFrame) -> DataFrame:
    """Return rows that reference an unknown or rejected game, or lack a team or player name."""
    game_validity = games.select(
        *GAME_KEY, game_rejection_reason().isNull().alias("game_is_valid")
    )
    headers = resolve_source_headers(player_rows.columns)
    reason = (
        F.when(F.isnull("game_is_valid"), "unknown_game")
        .when(~F.col("game_is_valid"), "rejected_game")
        .otherwise(_missing_name_reason(headers["team"], headers["player_name"]))
    )
    return _rejected(
        player_rows.join(game_validity, GAME_KEY, "left"), player_rows.columns, reason
    )


def player_reject_candidates(player_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Prefilter a full feed to the rows that ``rejected_player_rows`` needs to check.

    Invalid games are rare, so finding them first from the keys alone avoids shuffling full rows.
    """
    valid_games = games.filter(game_rejection_reason().isNull())
    game_key = F.struct(GAME_KEY)
    invalid_keys = (
        player_feed.select(GAME_KEY).distinct().join(valid_games, GAME_KEY, "left_anti")
    )
    invalid_keys = materialize(invalid_keys.select(game_key.alias("faulty")))
    headers = resolve_source_headers(player_feed.columns)
    is_missing_name = F.isnotnull(
        _missing_name_reason(headers["team"], headers["player_name"])
    )
    flagged = player_feed.join(invalid_keys, game_key == F.col("faulty"), "left")
    return flagged.filter(F.isnotnull("faulty") | is_missing_name).drop("faulty")


def rejected_lineup_rows(lineup_feed: DataFrame) -> DataFrame:
    """Return rows that lack a team or player name."""
    return _rejected(
        lineup_feed, lineup_feed.columns, _missing_name_reason("team", "player")
    )


def rejected_rows(feeds: Feeds, games: DataFrame) -> dict[str, DataFrame]:
    """Return the rejected rows of each delivered feed, keyed by feed name."""
    validators = {
        "match_feed": lambda feed: rejected_match_rows(feed, games),
        "player_feed": lambda feed: rejected_player_rows(feed, games),
        "lineup_feed": rejected_lineup_rows,
    }
    return {name: validators[name](feed) for name, feed in feeds.delivered().items()}


def summarize_rejects(rejects: dict[str, DataFrame]) -> DataFrame:
    """Return one summary row per rejected row across all feeds."""
    columns = ["src_order", "league", "season", "reason"]
    return union_with_tag(
        {feed_name: df.select(columns) for feed_name, df in rejects.items()}, "feed"
    )
