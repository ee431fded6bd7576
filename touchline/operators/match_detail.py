"""Match analyses that join matches with player stats and lineups.

Child rows are always aggregated per match and club before they are joined to the matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.football import has_result
from touchline.operators.clubs import with_canonical_name
from touchline.operators.standings import explode_sides
from touchline.schemas import LEAGUE_SEASON, PLAYER_METRICS

SIDE_KEY = ["match_id", "team"]
OUTFIELD_PLAYERS = 10
# Maps each position group in a formation to a regex for the suffix of its position names.
POSITION_PATTERNS = {
    "defenders": "Back|Defender",
    "midfielders": "Midfielder",
    "forwards": "Forward",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def canonical_sides(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per match side, keyed by ``match_id`` and canonical ``team``."""
    return with_canonical_name(
        explode_sides(matches.withColumnRenamed("id", "match_id")), aliases
    )


def reconcile(
    matches: DataFrame, player_stats: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each side's goals and xG minus the totals of its players.

    Differences reveal own goals, missing data and duplicate loads.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("player_rows", "goals", "xg")]
    raw_team_totals = (
        player_stats.withColumn("player_rows", F.lit(1))
        .groupBy(SIDE_KEY)
        .agg(*sum_exprs)
    )
    side_totals = (
        with_canonical_name(raw_team_totals, aliases).groupBy(SIDE_KEY).agg(*sum_exprs)
    )
    return (
        canonical_sides(matches, aliases)
        .join(side_totals, SIDE_KEY)
        .select(
            "match_id",
            "venue",
            "team",
            "player_rows",
            (F.col("gf") - F.col("goals")).alias("goal_gap"),
            (F.col("xg_for") - F.col("xg")).cast("double").alias("xg_gap"),
        )
    )


def count_starters_by_position(lineups: DataFrame) -> DataFrame:
    """Count distinct starters per match side for each group in ``POSITION_PATTERNS``."""
    starters = (
        lineups.filter("is_starter")
        .select(*SIDE_KEY, "player_name", "position")
        .distinct()
    )
    count_exprs = (
        F.count_if(F.col("position").rlike(rf"(?:{suffix_pattern})\z")).alias(
            position_group
        )
        for position_group, suffix_pattern in POSITION_PATTERNS.items()
    )
    return starters.groupBy(SIDE_KEY).agg(*count_exprs)


def formation_outcomes(
    matches: DataFrame, lineups: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Aggregate results and mean xG by league, formation (e.g. 4-4-2) and opponent formation."""
    formations = (
        count_starters_by_position(lineups)
        .filter(sum(map(F.col, POSITION_PATTERNS)) == OUTFIELD_PLAYERS)
        .select(*SIDE_KEY, F.concat_ws("-", *POSITION_PATTERNS).alias("formation"))
    )
    match_window = Window.partitionBy("match_id").orderBy("venue")
    opponent_formation = F.coalesce(
        F.lag("formation").over(match_window), F.lead("formation").over(match_window)
    )
    return (
        canonical_sides(matches.filter(has_result()), aliases)
        .join(formations, SIDE_KEY)
        .withColumn("opponent_formation", opponent_formation)
        .filter(F.isnotnull("opponent_formation"))
        .groupBy("league", "formation", "opponent_formation")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
            F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
            F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
            F.avg("xg_for").cast("double").alias("mean_xg"),
        )
    )


def metric_percentiles(player_stats: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate quantiles of each per-match metric by league season.

    The relative rank error is at most ``1 / accuracy``.
    """
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.percentile_approx(
                F.col(metric).cast("double"), list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
        for metric in PLAYER_METRICS
    ]
    return (
        player_stats.groupBy(*LEAGUE_SEASON)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*LEAGUE_SEASON, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
