"""Deduplicate match feed rows into games, and games into matches.

A *game* is a group of feed rows with the same provider id. A *match* is a warehouse row, unique by
date and raw club names. When a game is stored under several spellings, the match loaded last is
the *target match*, and player and lineup rows are linked only to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import stored_metrics
from touchline.operators.clubs import with_club_keys
from touchline.operators.ranking import keep_first, keep_last
from touchline.schemas import CANONICAL_KEY, GAME_KEY, MATCH_KEY, MATCH_METRICS

MAX_SEASON_LENGTH = 10
# Sort order of matches within a season, which determines their ids.
LOAD_ORDER = ["league", "game_id"]


def deduplicate_games(match_feed: DataFrame) -> DataFrame:
    """Return one row per game with each field's first non-missing value, ignoring corrections.

    ``src_order`` comes from the game's first row. Rows without a game id are dropped.
    """

    def first_value(name: str, has_value: Column) -> Column:
        return F.min_by(name, F.when(has_value, F.col("src_order"))).alias(name)

    base_cols = ("date", "home_team", "away_team", "home_goals", "away_goals")
    return (
        match_feed.filter(F.col("game_id").isNotNull())
        .groupBy(*GAME_KEY)
        .agg(
            *(first_value(name, F.isnotnull(name)) for name in base_cols),
            *(
                first_value(name, F.isnotnull(name) & ~F.isnan(name))
                for name in MATCH_METRICS
            ),
            F.count("*").alias("feed_rows"),
            F.min("src_order").alias("src_order"),
        )
    )


def game_rejection_reason() -> Column:
    """Return the first rejection reason for a deduplicated game, or null if it is valid."""
    return (
        F.when(F.length("season") > MAX_SEASON_LENGTH, "season_too_long")
        .when(F.isnull("date"), "no_date")
        .when(F.isnull("home_team") | F.isnull("away_team"), "no_team")
        .when(F.isnull("home_goals") | F.isnull("away_goals"), "no_score")
    )


def valid_games(games: DataFrame) -> DataFrame:
    """Filter to valid games and apply the warehouse's column names and types."""
    return (
        games.filter(game_rejection_reason().isNull())
        .withColumnsRenamed({"home_goals": "home_score", "away_goals": "away_score"})
        .withColumn("date", F.col("date").cast("date"))
        .withColumns(stored_metrics(MATCH_METRICS))
        .drop("feed_rows")
    )


def deduplicate_by_match_key(games: DataFrame) -> DataFrame:
    """Keep the first valid game per match key in load order, i.e. the lowest ``game_id``."""
    return keep_first(games, MATCH_KEY, ["game_id"])


def reassign_ids_in_load_order(keyed_matches: DataFrame) -> DataFrame:
    """Reassign ids among matches that share a canonical key, in ``game_id`` order.

    The spelling that is last in load order gets the highest id, regardless of arrival order, so
    downstream jobs can identify the target match from the stored ids alone.
    """
    key_window = Window.partitionBy(*CANONICAL_KEY)
    sorted_ids = F.sort_array(F.collect_list("id").over(key_window))
    load_rank = F.row_number().over(key_window.orderBy("game_id"))
    return keyed_matches.withColumn("id", F.element_at(sorted_ids, load_rank))


def derive_target_matches(match_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the target matches that loading the feed into an empty warehouse would produce.

    ``match_id`` identifies a match only within this result.
    """
    matches = with_club_keys(
        deduplicate_by_match_key(valid_games(deduplicate_games(match_feed))), aliases
    )
    return keep_last(matches, CANONICAL_KEY, ["game_id"]).withColumnRenamed(
        "src_order", "match_id"
    )


def build_key_map(keyed_matches: DataFrame) -> DataFrame:
    """Map each canonical key to its target match id and number of spelling variants."""
    return keyed_matches.groupBy(*CANONICAL_KEY).agg(
        F.max("id").alias("match_id"), F.count("*").alias("candidates")
    )


def find_ignored_corrections(match_feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return stored matches whose score differs from the latest score in the feed."""
    scores = match_feed.withColumn("date", F.col("date").cast("date")).select(
        *MATCH_KEY,
        "src_order",
        F.col("home_goals").alias("feed_home"),
        F.col("away_goals").alias("feed_away"),
    )
    latest_scores = keep_last(scores.dropna(), MATCH_KEY, ["src_order"])
    scores_equal = F.equal_null("home_score", "feed_home") & F.equal_null(
        "away_score", "feed_away"
    )
    return (
        matches.join(latest_scores, MATCH_KEY)
        .filter(~scores_equal)
        .select(
            F.col("id").alias("match_id"),
            "league",
            "season",
            "src_order",
            F.col("home_score").alias("stored_home"),
            F.col("away_score").alias("stored_away"),
            "feed_home",
            "feed_away",
        )
    )
