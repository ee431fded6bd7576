"""Tests for standings and leaderboard edge cases, and for report and SQL error handling."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import day, make_df, values
from touchline.bundles import Tables
from touchline.operators import leaderboards, standings
from touchline.operators.form import recent_form
from touchline.warehouse import reporting


@pytest.fixture
def tables(spark):
    return Tables(*(make_df(spark, f"stored_{name}", {}) for name in Tables._fields))


def result(home, away, home_score, away_score):
    clubs = {"home_team": home, "away_team": away}
    return clubs | {"home_score": home_score, "away_score": away_score}


def test_standings_require_home_and_away_games_and_break_ties_nulls_first(spark):
    results = [
        result("A", "B", 2, 0),
        result("B", "A", 1, 0),
        result("C", "Visitor", 1, 0),
        result("Host", "C", None, None),
    ]
    standings_df = standings.top_standings(make_df(spark, "stored_matches", *results))
    assert values(standings_df, "place", "team", "points", "gd") == [
        (1, "C", 3, None),
        (2, "A", 3, 1),
        (3, "B", 3, -1),
    ]


def test_xg_threshold_is_exact_and_halves_round_away_from_zero(spark):
    at_threshold = [{"player_name": "Soto", "xg": "0.2", "goals": 0}] * 25
    above_threshold = [{"xg": "5.125", "goals": 2}, {"player_name": "Vega", "xg": "6"}]
    stats_df = make_df(spark, "stored_player_stats", *at_threshold, *above_threshold)
    assert values(leaderboards.xg_underperformers(stats_df).drop("league", "team")) == [
        (1, "Ruiz", 2, 5.13, -3.13),
        (2, "Vega", None, 6.0, None),
    ]


def test_buildup_leaders_require_over_900_minutes_at_one_club(spark):
    rows = [
        {"minutes": 900, "xg_buildup": "1"},
        {"minutes": 1, "xg_buildup": "0.005", "season": "2022"},
        {"minutes": 900, "xg_buildup": "3", "team": "B"},
    ]
    leaders_df = leaderboards.buildup_leaders(
        make_df(spark, "stored_player_stats", *rows)
    )
    assert values(leaders_df, "team", "minutes_played", "total_buildup") == [
        ("A", 901, 1.01)
    ]


def test_null_match_id_counts_toward_fouls_but_not_games(spark):
    rows = [
        {"match_id": match_id, "fouls_committed": 1} for match_id in (1, 2, 3, 4, None)
    ]
    lineups_df = make_df(spark, "stored_lineups", *rows, rows[-1] | {"team": "B"})
    assert values(leaderboards.foul_rates(lineups_df).drop("league")) == [
        ("A", 4, 5, 1.3, 2),
        ("B", 0, 1, None, 1),
    ]


def test_form_excludes_unplayed_and_same_day_matches(spark):
    same_day_matches = [result("A", f"Club {goals}", goals, 0) for goals in range(7)]
    later_matches = [{"date": day(3), "home_score": None}, {"date": day(10)}]
    form_df = recent_form(
        make_df(spark, "stored_matches", *same_day_matches, *later_matches)
    )
    assert values(
        form_df.filter("team = 'A' AND match_id > 6"), "games", "gd", "rest_days"
    ) == [
        (0, 0, None),
        (5, 2 + 3 + 4 + 5 + 6, 3),
        (5, 2 + 3 + 4 + 5 + 6, 10),
    ]


def test_failed_report_raises_and_other_reports_are_written(tables, tmp_path):
    invalid_tables = tables._replace(lineups=tables.lineups.drop("fouls_committed"))
    with pytest.raises(reporting.ReportError) as exc_info:
        reporting.write_reports(invalid_tables, str(tmp_path))
    assert list(exc_info.value.failures) == ["fouls_per_game"]
    written_reports = {marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")}
    assert written_reports == reporting.REPORTS.keys() - {"fouls_per_game"}


def test_bound_parameter_prevents_sql_injection(spark, tables):
    # Synthetic SQL injection payload.
    payload = "2023' OR '1' = '1"
    tables = tables._replace(
        matches=make_df(spark, "stored_matches", {}, {"season": payload})
    )
    result_df = reporting.run_sql(
        tables, "SELECT id FROM matches WHERE season = :s", {"s": payload}
    )
    assert values(result_df, "id") == [2]


def test_invalid_sql_raises_analysis_exception(tables):
    with pytest.raises(AnalysisException):
        reporting.run_sql(tables, "SELECT no_such_column FROM lineups")
