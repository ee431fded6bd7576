"""Running aggregates over a single feed, independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import utc_day
from touchline.functions.numbers import finite_or_null, lenient_count, total
from touchline.operators.headers import with_standard_headers
from touchline.operators.leaderboards import PLAYER_KEY
from touchline.operators.linking import with_game_date
from touchline.schemas import LEAGUE_SEASON
from touchline.streaming.job import RunningAggregate


def player_totals(player_feed: DataFrame, folder: str) -> RunningAggregate:
    """Aggregate the per-player totals used by the finishing and build-up leaderboards."""
    totals = (
        with_standard_headers(player_feed)
        .dropna(subset=PLAYER_KEY)
        .groupBy(PLAYER_KEY)
        .agg(
            F.count("*").alias("feed_rows"),
            *(
                total(lenient_count(F.col(name))).alias(name)
                for name in ("minutes", "goals")
            ),
            *(
                total(finite_or_null(F.col(name))).alias(name)
                for name in ("xg", "xg_buildup")
            ),
        )
    )
    return RunningAggregate(totals, PLAYER_KEY, folder)


def latest_lineups(lineup_feed: DataFrame, folder: str) -> RunningAggregate:
    """Track the most recently fetched row and the delivery count for each player in a lineup."""
    key = [*LEAGUE_SEASON, "game", "team", "player"]
    value_columns = ["src_order", "position", "fouls_committed"]
    latest = (
        lineup_feed.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.max(F.struct("fetched_at", *value_columns)).alias("row"),
            F.count("*").alias("deliveries"),
        )
        .select(*key, *(f"row.{name}" for name in value_columns), "deliveries")
    )
    return RunningAggregate(latest, key, folder)


def feed_lateness(
    lineup_feed: DataFrame, folder: str, grace_days: int = 2
) -> RunningAggregate:
    """Track row count, invalid game labels, late rows and maximum lag per league and UTC fetch day."""
    key = ["league", "fetch_day"]
    daily_stats = (
        with_game_date(lineup_feed)
        .withColumn("fetch_day", utc_day(F.col("fetched_at")))
        .withColumn("lag", F.datediff("fetch_day", "game_date"))
        .groupBy(key)
        .agg(
            F.count("*").alias("feed_rows"),
            F.count_if(F.isnull("lag")).alias("bad_labels"),
            F.count_if(F.col("lag") > grace_days).alias("late_rows"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    return RunningAggregate(daily_stats, key, folder)
