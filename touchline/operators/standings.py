"""League tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import month_of
from touchline.functions.football import (
    DRAW_POINTS,
    WIN_POINTS,
    has_result,
    points,
    poisson_probabilities,
)
from touchline.operators.ranking import with_rank, top_n_per_group
from touchline.runtime import materialize
from touchline.schemas import LEAGUE_SEASON, SQUAD_KEY

# Maps each home_/away_ column suffix to its (team, opponent) output column names.
_SIDE_NAMES = {
    "team": ("team", "opponent"),
    "score": ("gf", "ga"),
    "xg": ("xg_for", "xg_against"),
}


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode matches into one row per ``venue``, from that side's perspective, in one scan."""
    is_home, side_cols = F.col("venue") == "home", []
    for suffix, (team_col, opponent_col) in _SIDE_NAMES.items():
        if f"home_{suffix}" in matches.columns:
            home = F.col(f"home_{suffix}")
            away = F.col(f"away_{suffix}")
            side_cols.append(F.when(is_home, home).otherwise(away).alias(team_col))
            side_cols.append(F.when(is_home, away).otherwise(home).alias(opponent_col))
    shared_cols = [
        name for name in matches.columns if not name.startswith(("home_", "away_"))
    ]
    exploded = matches.withColumn("venue", F.explode(F.lit(["home", "away"])))
    return exploded.select(*shared_cols, "venue", *side_cols)


def side_points() -> Column:
    """Return the points earned for a row produced by ``explode_sides``."""
    return points(F.col("gf"), F.col("ga"))


def goal_difference() -> Column:
    """Return goals for minus goals against, as bigint."""
    return F.col("gf").cast("long") - F.col("ga")


def standings_order() -> list[Column]:
    """Order by points, goal difference (nulls first), then team. No head-to-head tiebreaker."""
    return [F.desc("points"), F.desc_nulls_first("gd"), F.asc("team")]


def _aggregate_records(sides: DataFrame, *extra_group_cols: str) -> DataFrame:
    return sides.groupBy(*SQUAD_KEY, *extra_group_cols).agg(
        F.count("*").alias("played"),
        F.sum(side_points()).alias("points"),
        F.sum("gf").alias("gf"),
        F.sum("ga").alias("ga"),
    )


def club_records(matches: DataFrame) -> DataFrame:
    """Aggregate matches played, points and goals per club and season, across both venues."""
    return _aggregate_records(explode_sides(matches))


def venue_records(matches: DataFrame) -> DataFrame:
    """Aggregate matches played, points and goals per club, season and venue."""
    return _aggregate_records(explode_sides(matches), "venue")


def league_table(matches: DataFrame) -> DataFrame:
    """Return season totals for clubs that have played both at home and away.

    Goal totals are null, rather than undercounted, if either venue has no scores at all.
    """

    def sum_if_both_venues(column: str) -> Column:
        return F.when(F.count(column) == 2, F.sum(column)).alias(column)

    return (
        venue_records(matches)
        .groupBy(*SQUAD_KEY)
        .agg(*map(sum_if_both_venues, ("played", "points", "gf", "ga")))
        .filter(F.isnotnull("played"))
        .withColumn("gd", goal_difference())
    )


def top_standings(matches: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` clubs of each league table."""
    top_clubs = top_n_per_group(
        league_table(matches), LEAGUE_SEASON, standings_order(), places
    )
    return top_clubs.select(*LEAGUE_SEASON, "place", "team", "points", "gf", "ga", "gd")


def ranked_standings(matches: DataFrame) -> DataFrame:
    """Return the league tables with each club's rank in ``place``."""
    return with_rank(league_table(matches), LEAGUE_SEASON, standings_order())


def monthly_standings(matches: DataFrame) -> DataFrame:
    """Rank all clubs that have played so far, as of the end of each month with a result."""
    results = matches.filter(has_result()).withColumn("since", month_of(F.col("date")))
    club_window = Window.partitionBy(*SQUAD_KEY).orderBy("since")
    running_totals = _aggregate_records(explode_sides(results), "since").select(
        *SQUAD_KEY,
        "since",
        F.lead("since").over(club_window).alias("until"),
        F.sum("played").over(club_window).alias("played"),
        F.sum("points").over(club_window).alias("points"),
        F.sum(goal_difference()).over(club_window).alias("gd"),
    )
    months = materialize(
        results.select(*LEAGUE_SEASON, F.col("since").alias("month")).distinct()
    )
    month = F.col("month")
    in_effective_range = (month >= F.col("since")) & (
        F.isnull("until") | (month < F.col("until"))
    )
    snapshots = running_totals.join(months, LEAGUE_SEASON).filter(in_effective_range)
    group_cols = [*LEAGUE_SEASON, "month"]
    return with_rank(
        snapshots.select(*group_cols, "team", "played", "points", "gd"),
        group_cols,
        standings_order(),
    )


def expected_points(matches: DataFrame) -> DataFrame:
    """Compute actual and expected points, modelling goals as Poisson counts with xG as the mean."""
    valid_matches = matches.filter(
        has_result() & (F.col("home_xg") >= 0) & (F.col("away_xg") >= 0)
    )
    means = {
        f"{venue}_mean": F.col(f"{venue}_xg").cast("double")
        for venue in ("home", "away")
    }
    probabilities = poisson_probabilities(*map(F.col, means))
    home_win_prob = F.col("chances.home")
    draw_prob = F.col("chances.draw")
    away_win_prob = F.greatest(1 - home_win_prob - draw_prob, F.lit(0.0))
    win_prob = F.when(F.col("venue") == "home", home_win_prob).otherwise(away_win_prob)
    return (
        explode_sides(
            valid_matches.withColumns(means).withColumn("chances", probabilities)
        )
        .groupBy(*SQUAD_KEY)
        .agg(
            F.count("*").alias("played"),
            F.sum(side_points()).alias("points"),
            F.sum(WIN_POINTS * win_prob + DRAW_POINTS * draw_prob).alias(
                "expected_points"
            ),
            F.sum("xg_for").cast("double").alias("xg_for"),
            F.sum("xg_against").cast("double").alias("xg_against"),
        )
    )
