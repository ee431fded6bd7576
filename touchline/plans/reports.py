"""Standings, leaderboards and match analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import (
    form,
    games,
    leaderboards,
    match_detail,
    standings,
    totals,
)
from touchline.plans.workspace import new_output_folder
from touchline.sources.dataset import Dataset
from touchline.warehouse import reporting

# Pre-aggregate each child table per match to avoid join fan-out.
DISCIPLINE_SUMMARY_SQL = """
    SELECT m.league,
           count(*) AS matches,
           coalesce(sum(cards.yellow), 0) AS yellow_cards,
           coalesce(sum(cards.red), 0) AS red_cards,
           coalesce(sum(fouls.committed), 0) AS fouls
    FROM matches AS m
    LEFT JOIN (
        SELECT match_id, sum(yellow_card) AS yellow, sum(red_card) AS red
        FROM player_stats GROUP BY match_id
    ) AS cards ON cards.match_id = m.id
    LEFT JOIN (
        SELECT match_id, sum(fouls_committed) AS committed FROM lineups GROUP BY match_id
    ) AS fouls ON fouls.match_id = m.id
    WHERE m.season = :season
    GROUP BY m.league
"""


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points, goals and goal difference per club and league season."""
    return standings.league_table(Dataset(spark, data_dir).read("stored_matches")).drop(
        "played"
    )


def home_away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's home and away records per season."""
    return standings.venue_records(Dataset(spark, data_dir).read("stored_matches"))


def standings_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five clubs in each league season."""
    return standings.top_standings(
        Dataset(spark, data_dir).read("stored_matches"), places=5
    )


def standings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end standings for each league season."""
    return standings.monthly_standings(Dataset(spark, data_dir).read("stored_matches"))


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each club's actual points with its xG-based expected points."""
    return standings.expected_points(Dataset(spark, data_dir).read("stored_matches"))


def feeds_to_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked standings from the deduplicated match feed, using canonical club names."""
    data = Dataset(spark, data_dir)
    matches = games.derive_target_matches(
        data.read("match_feed"), data.read("team_aliases")
    )
    canonical_cols = {"home_team": F.col("home_key"), "away_team": F.col("away_key")}
    return standings.ranked_standings(matches.withColumns(canonical_cols))


def xg_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players per league who scored furthest below their xG."""
    return leaderboards.xg_underperformers(
        Dataset(spark, data_dir).read("stored_player_stats")
    )


def buildup_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regular players per league by xG build-up."""
    return leaderboards.buildup_leaders(
        Dataset(spark, data_dir).read("stored_player_stats")
    )


def fouls_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clubs in each league by fouls committed per game."""
    return leaderboards.foul_rates(Dataset(spark, data_dir).read("stored_lineups"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per league in the three warehouse tables."""
    return totals.table_counts(Dataset(spark, data_dir).stored())


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four standard reports in full and return a preview of the leaderboards."""
    tables = Dataset(spark, data_dir).stored()
    return reporting.preview_leaderboards(
        reporting.write_reports(tables, new_output_folder(spark, "reports"))
    )


def warehouse_sql(
    spark: SparkSession, data_dir: str, season: str = "2023"
) -> DataFrame:
    """Query one season's cards and fouls per league in SQL, binding the season as a parameter."""
    tables = Dataset(spark, data_dir).stored()
    return reporting.run_sql(tables, DISCIPLINE_SUMMARY_SQL, {"season": season})


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both sides' form for each match from their last five results before its date."""
    return form.recent_form(Dataset(spark, data_dir).read("stored_matches"))


def formation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match outcomes for each pair of opposing starting formations."""
    tables = ("stored_matches", "stored_lineups", "team_aliases")
    return match_detail.formation_outcomes(*map(Dataset(spark, data_dir).read, tables))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of per-match player metrics as performance benchmarks."""
    return match_detail.metric_percentiles(
        Dataset(spark, data_dir).read("stored_player_stats")
    )
