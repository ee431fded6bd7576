"""Test every status of every audit by injecting one data quality issue at a time."""

from itertools import permutations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import make_df, values
from touchline.bundles import Tables
from touchline.operators import audits
from touchline.operators.constraints import count_warehouse_violations

CLUBS = [f"Club {number:02d}" for number in range(20)]
# Every home team wins 1-0, so all clubs tie on 57 points and are ranked by name.
TARGETS = {
    "sound": ("Club 00", 57),
    "short": ("Club 04", 57),
    "no stats": ("Club 00", 56),
    "haunted": ("Club 05", 57),
    "unloaded": ("Club 00", 57),
}


@pytest.fixture(scope="module")
def tables(spark):
    matches = [
        {
            "id": 1000 * season_idx + match_idx,
            "season": season,
            "home_team": home,
            "away_team": away,
        }
        for season_idx, season in enumerate(
            ["sound", "short", "no stats", "no sheets", "haunted"]
        )
        for match_idx, (home, away) in enumerate(permutations(CLUBS, 2))
        if (season, match_idx) != ("short", 379)
    ]
    child_rows = [
        {"season": match["season"], "match_id": match["id"]} for match in matches
    ]
    stats = [row for row in child_rows if row["match_id"] not in range(2000, 2007)]
    lineups = [row for row in child_rows if row["match_id"] != 3000]
    orphan_row = {"season": "haunted", "match_id": 9999}
    return Tables(
        make_df(spark, "stored_matches", *matches),
        make_df(spark, "stored_player_stats", *stats, *stats[:9], orphan_row),
        make_df(spark, "stored_lineups", *lineups),
    )


@pytest.fixture(scope="module")
def targets(spark):
    rows = [
        {"season": season, "team": team, "points": points}
        for season, (team, points) in TARGETS.items()
    ]
    return make_df(spark, "audit_targets", *rows)


def test_suite_runs_all_checks_and_passes_on_warnings(tables, targets):
    assert values(
        audits.run_audit_suite(tables, targets),
        "season",
        *audits.SUITE_CHECKS,
        "passed",
    ) == [
        ("haunted", "PASS", "PASS", "FAIL", "WARN", False),
        ("no sheets", "PASS", "FAIL", "PASS", "PASS", False),
        ("no stats", "PASS", "FAIL", "PASS", "WARN", False),
        ("short", "WARN", "PASS", "PASS", "WARN", True),
        ("sound", "PASS", "PASS", "PASS", "PASS", True),
        ("unloaded", "FAIL", "PASS", "FAIL", "FAIL", False),
    ]


def test_suite_filters_by_season(tables, targets):
    results_df = audits.run_audit_suite(tables, targets, ["sound", "unloaded"])
    assert values(results_df, "season", "passed") == [
        ("sound", True),
        ("unloaded", False),
    ]


def test_suite_raises_when_check_cannot_run(tables, targets):
    with pytest.raises(AnalysisException):
        audits.run_audit_suite(
            tables._replace(lineups=tables.lineups.drop("match_id")), targets
        )


def test_team_points_check_accepts_any_top_five_rank(tables, targets):
    assert values(
        audits.check_team_points(tables.matches, targets), "season", "place", "status"
    ) == [
        ("haunted", None, "FAIL"),
        ("no stats", 1, "WARN"),
        ("short", None, "FAIL"),
        ("sound", 1, "PASS"),
        ("unloaded", None, "FAIL"),
    ]
    top_six_df = audits.check_team_points(tables.matches, targets, within_top=6)
    assert values(top_six_df.filter("place = 6"), "status") == ["PASS", "PASS"]


def test_integrity_check_counts_all_orphans_and_reports_five_examples(tables):
    report_df = audits.check_integrity(tables.matches, tables.player_stats)
    failed_df = report_df.filter(F.col("status") == "FAIL")
    assert values(failed_df, "orphans", "example_no", "match_id") == [
        (7, i + 1, 2000 + i) for i in range(5)
    ]
    assert report_df.count() == 5 + 4


def test_failed_consistency_checks_report_first_match_ids(tables):
    examples_df = audits.get_inconsistent_ids(audits.count_rows_by_match_id(tables))
    assert values(examples_df, "check_name", "match_id") == [
        ("ghost_stats", 9999),
        ("missing_lineups", 3000),
        *(("missing_stats", match_id) for match_id in range(2000, 2005)),
    ]


def test_counts_violations_for_each_constraint_type(spark):
    tables = Tables(
        make_df(spark, "stored_matches", {}, {}, {"id": 1, "season": "2023 play-offs"}),
        make_df(spark, "stored_player_stats", {"team": None}, {"match_id": None}),
        make_df(spark, "stored_lineups", {"match_id": 8}, {"match_id": 8}),
    )
    assert values(count_warehouse_violations(tables).filter("violations > 0")) == [
        ("lineups", "foreign_key", "match_id", 2),
        ("matches", "length", "season", 1),
        ("matches", "unique", "id", 1),
        ("matches", "unique", "league,season,date,home_team,away_team", 1),
        ("player_stats", "required", "team", 1),
    ]
