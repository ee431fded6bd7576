"""Player and club leaderboards per league, across all seasons.

Thresholds apply to exact, unrounded sums. Ranking uses the rounded metric; ties break by name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import apply_to_sum
from touchline.operators.ranking import with_rank, top_n_per_group

PLAYER_KEY = ["league", "player_name", "team"]


def _top_players(totals: DataFrame, order_by: Column, limit: int) -> DataFrame:
    ranked = top_n_per_group(
        totals, ["league"], [order_by, "player_name", "team"], limit
    )
    return ranked.select("league", "place", *totals.columns[1:])


def _round_to_double(value: Column, scale: int) -> Column:
    return F.round(value, scale).cast("double")


def xg_underperformers(
    player_stats: DataFrame, xg_above: int = 5, limit: int = 10
) -> DataFrame:
    """Return the players who scored furthest below their expected goals."""
    # At full precision the difference would not fit in a decimal, and Spark would reduce its scale.
    total_goals = F.sum("goals").cast("decimal(16,0)")
    totals = (
        player_stats.groupBy(*PLAYER_KEY)
        .agg(
            F.sum("goals").alias("goals"),
            apply_to_sum("xg", lambda xg: _round_to_double(xg, 2)).alias("total_xg"),
            apply_to_sum("xg", lambda xg: _round_to_double(total_goals - xg, 2)).alias(
                "performance_vs_xg"
            ),
            apply_to_sum("xg", lambda xg: xg > xg_above).alias("qualifies"),
        )
        .filter("qualifies")
        .drop("qualifies")
    )
    return _top_players(totals, F.asc_nulls_last("performance_vs_xg"), limit)


def buildup_leaders(
    player_stats: DataFrame, minutes_above: int = 900, limit: int = 10
) -> DataFrame:
    """Return the top players by total xG buildup, among those above the minutes threshold."""
    totals = (
        player_stats.groupBy(*PLAYER_KEY)
        .agg(
            F.sum("minutes").alias("minutes_played"),
            apply_to_sum(
                "xg_buildup", lambda buildup: _round_to_double(buildup, 2)
            ).alias("total_buildup"),
        )
        .filter(F.col("minutes_played") > minutes_above)
    )
    return _top_players(totals, F.desc_nulls_first("total_buildup"), limit)


def foul_rates(lineups: DataFrame) -> DataFrame:
    """Rank all clubs by fouls committed per game."""
    rate = F.try_divide(F.col("total_fouls").cast("decimal(20,0)"), "games_played")
    rates = (
        lineups.groupBy("league", "team")
        .agg(
            F.count_distinct("match_id").alias("games_played"),
            F.sum("fouls_committed").alias("total_fouls"),
        )
        .withColumn("avg_fouls_per_game", _round_to_double(rate, 1))
    )
    return with_rank(
        rates, ["league"], [F.desc_nulls_first("avg_fouls_per_game"), "team"]
    )


def preview(report: DataFrame, metric_col: str, limit: int = 15) -> DataFrame:
    """Return each league's top rows, with ``metric_col`` as ``value`` and its total row count."""
    row_counts = report.groupBy("league").agg(F.count("*").alias("total_rows"))
    player = F.col("player_name") if "player_name" in report.columns else F.lit(None)
    return (
        report.filter(F.col("place") <= limit)
        .join(row_counts, "league")
        .select(
            "league",
            "place",
            "team",
            player.cast("string").alias("player_name"),
            F.col(metric_col).alias("value"),
            "total_rows",
        )
    )
