"""Audits of the stored tables, and checks of the constraints that Parquet does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.bundles import Seasons
from touchline.operators import audits, constraints, games, match_detail
from touchline.operators.clubs import with_club_keys
from touchline.operators.stacking import union_with_tag
from touchline.plans.workspace import new_output_folder
from touchline.runtime import materialize
from touchline.schemas import LEAGUE_SEASON, MATCH_KEY
from touchline.sources.dataset import Dataset


def audit_suite(
    spark: SparkSession, data_dir: str, seasons: Seasons = None
) -> DataFrame:
    """Return volume, coverage, orphan row, champion and overall audit results per league season."""
    data = Dataset(spark, data_dir)
    audit_results = audits.run_audit_suite(
        data.stored(), data.read("audit_targets"), seasons
    )
    return audit_results.select(*LEAGUE_SEASON, *audits.SUITE_CHECKS, "passed")


def audit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each league season has 380 matches and that both child tables cover them all."""
    data = Dataset(spark, data_dir)
    return audits.volume(data.stored(), data.read("audit_targets"))


def audit_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag league seasons that have matches without player rows, with up to five examples each."""
    data = Dataset(spark, data_dir)
    return audits.check_integrity(
        data.read("stored_matches"), data.read("stored_player_stats")
    )


def audit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three tables' match IDs and write up to five offending IDs per failed check."""
    counts = materialize(
        audits.count_rows_by_match_id(Dataset(spark, data_dir).stored())
    )
    audits.get_inconsistent_ids(counts).write.parquet(
        new_output_folder(spark, "offending-ids")
    )
    return audits.check_consistency(counts)


def inconsistent_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing or orphaned match ID that fails the consistency audit."""
    return audits.offending_ids(
        audits.count_rows_by_match_id(Dataset(spark, data_dir).stored())
    )


def audit_team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each expected club is in the top five with its expected points total."""
    data = Dataset(spark, data_dir)
    return audits.check_team_points(
        data.read("stored_matches"), data.read("audit_targets")
    )


def audit_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league season's leader, checked against the expected champion if one is set."""
    data = Dataset(spark, data_dir)
    return audits.champion(data.read("stored_matches"), data.read("audit_targets"))


def matches_without_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches that have no lineup rows, numbered in date order."""
    data = Dataset(spark, data_dir)
    return audits.find_gaps_by_date(
        data.read("stored_matches"), data.read("stored_lineups")
    )


def matches_without_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches that have no player rows and need refetching from the provider."""
    data = Dataset(spark, data_dir)
    return audits.find_matches_without_children(
        data.read("stored_matches"), data.read("stored_player_stats")
    )


def match_id_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables contain each match ID, with row counts."""
    return audits.id_presence(Dataset(spark, data_dir).stored())


def match_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each date and canonical club pair to its stored match, exposing duplicate games."""
    data = Dataset(spark, data_dir)
    return games.build_key_map(
        with_club_keys(data.read("stored_matches"), data.read("team_aliases"))
    )


def reconcile_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each side's score and xG against the sums of its player rows."""
    tables = ("stored_matches", "stored_player_stats", "team_aliases")
    return match_detail.reconcile(*map(Dataset(spark, data_dir).read, tables))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan player and lineup rows that reference a match missing from the warehouse."""
    return constraints.find_orphan_rows(Dataset(spark, data_dir).stored())


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, length, unique key and foreign key constraint."""
    return constraints.count_warehouse_violations(Dataset(spark, data_dir).stored())


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among incoming rows, using the unique key of their target table."""
    data = Dataset(spark, data_dir)
    match_feed = data.read("match_feed").withColumn("date", F.col("date").cast("date"))
    duplicates = {
        "match_feed": constraints.find_duplicate_keys(match_feed, MATCH_KEY),
        "fixture_feed": constraints.find_duplicate_keys(
            data.read("fixture_feed"), ["fixture_id"]
        ),
        "news_feed": constraints.find_duplicate_keys(data.read("news_feed"), ["url"]),
    }
    return union_with_tag(duplicates, "feed")


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all column rule violations in the incoming fixtures and articles."""
    data = Dataset(spark, data_dir)
    rules = {
        "fixture_feed": constraints.fixture_rules(),
        "news_feed": constraints.article_rules(),
    }
    violations = {
        feed: constraints.find_violations(data.read(feed), feed_rules, "src_order")
        for feed, feed_rules in rules.items()
    }
    return union_with_tag(violations, "feed").distinct()
