"""Hand-checked tests for warehouse comparison, club name canonicalization and lineup replay."""

from datetime import datetime, time

import pytest

from tests.support import (
    day,
    make_df,
    get_shuffle_partitionings,
    stopping_before,
    values,
    write_tables,
)
from touchline.bundles import Feeds, Rules
from touchline.operators.constraints import find_orphan_rows
from touchline.sources.dataset import Dataset
from touchline.warehouse import relinking
from touchline.warehouse.comparing import compare_copies
from touchline.warehouse.loading import load_seasons
from touchline.warehouse.unifying import canonicalize_club_names


def test_comparison_matches_equal_rows_one_to_one_and_writes_unmatched_rows(
    spark, tmp_path
):
    old_row = {"match_id": 50}
    data_dir = write_tables(
        tmp_path / "data",
        dump_matches=[
            *[{"id": 50}] * 2,
            {"id": 50, "away_team": "C"},
            {"id": 7, "date": None},
        ],
        dump_player_stats=[
            old_row,
            old_row,
            old_row,
            old_row | {"xg": "1e-20"},
            {"match_id": 7},
        ],
        stored_matches=[{}],
        stored_player_stats=[{}, {"xg": 0}],
        stored_lineups=[{}, {"match_id": None}],
    )
    data = Dataset(spark, data_dir)
    diff = compare_copies(
        {"old": data.dump(), "new": data.stored()}, str(tmp_path / "findings")
    )
    assert values(
        diff.summary, "away_team", "table_name", "shared", "only_old", "only_new"
    ) == [
        ("B", "lineups", 0, 0, 1),
        ("B", "matches", 1, 1, 0),
        ("B", "player_stats", 1, 3, 1),
        ("C", "matches", 0, 1, 0),
        ("C", "player_stats", 0, 4, 0),
    ]
    unmatched_df = diff.leftovers.player_stats.filter("game.away_team = 'B'")
    assert values(unmatched_df.selectExpr("copy", "times", "double(xg)")) == [
        ("new", 1, 0),
        ("old", 1, 1e-20),
        ("old", 2, None),
    ]
    assert [values(df, "copy") for df in diff.without_game] == [
        ["old"],
        ["old"],
        ["new"],
    ]


def test_comparison_does_not_shuffle_game_struct_with_child_rows(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = write_tables(
        tmp_path / "data",
        dump_matches=[{"id": 5}, {"id": 1, "away_team": "D"}],
        dump_lineups=[{"match_id": 5}, {"match_id": 1}],
        stored_matches=[{"id": 1}, {"id": 2}, {"id": 3}, {"id": 3, "away_team": "C"}],
        stored_lineups=[{"match_id": match_id} for match_id in (0, 1, 2, 3, 5, None)],
    )
    data, diffs = Dataset(spark, data_dir), []
    copies = {"old": data.dump(), "new": data.stored()}
    output_dir = str(tmp_path / "findings")
    assert not get_shuffle_partitionings(
        lambda: diffs.append(compare_copies(copies, output_dir)), "game", "player_name"
    )
    lineup_summary_df = diffs[0].summary.filter("table_name = 'lineups'")
    assert values(lineup_summary_df, "away_team", "shared", "only_old", "only_new") == [
        ("B", 1, 0, 2),
        ("C", 0, 0, 1),
        ("D", 0, 1, 0),
    ]


@pytest.fixture
def two_spellings(spark, warehouse, tmp_path):
    child_rows = [
        {"team": "A FC"},
        {"match_id": 2},
        {"match_id": None, "team": "X"},
        {"match_id": 9},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stored_matches=[
            {"home_team": "A FC"},
            {"home_score": None},
            {"home_team": "X"},
        ],
        stored_player_stats=child_rows,
        stored_lineups=child_rows,
    )
    return warehouse.adopt(Dataset(spark, data_dir))


def aliases(spark, *pairs):
    return make_df(
        spark, "team_aliases", *({"spelling": a, "canonical": b} for a, b in pairs)
    )


def test_interrupted_canonicalization_adds_no_orphans_and_applies_aliases_once(
    spark, two_spellings
):
    warehouse = two_spellings
    chained_aliases_df = aliases(spark, ("A FC", "A"), ("X", "Y"), ("Y", "Z"))
    for table in ("/files", "/lineups", "/matches"):
        with stopping_before(table):
            canonicalize_club_names(warehouse, chained_aliases_df)
        assert set(values(find_orphan_rows(warehouse.read()), "match_id")) == {9}
    canonicalize_club_names(warehouse, chained_aliases_df)

    matches_df, stats_df, lineups_df = warehouse.read()
    assert values(matches_df, "id", "home_team", "home_score") == [
        (2, "A", None),
        (3, "Y", 1),
    ]
    assert values(stats_df, "match_id", "team") == [
        (None, "Y"),
        (2, "A"),
        (2, "A"),
        (9, "A"),
    ]
    assert values(lineups_df, "match_id", "team") == [
        (None, "X"),
        (2, "A"),
        (2, "A FC"),
        (9, "A"),
    ]
    merged_df = warehouse.side_output("merged_matches").read()
    assert values(merged_df, "id", "home_team", "home_score", "survivor_id") == [
        (1, "A FC", 1, 2)
    ]


def test_canonicalization_does_not_rewrite_unaffected_files(spark, two_spellings):
    def list_files():
        return [set(df.inputFiles()) for df in two_spellings.read()]

    two_spellings.player_stats.append(
        make_df(spark, "stored_player_stats", {"match_id": 2})
    )
    files_before = list_files()
    canonicalize_club_names(two_spellings, aliases(spark, ("A FC", "A"), ("A", "A")))
    files_after = list_files()
    assert [len(old & new) for old, new in zip(files_before, files_after)] == [0, 1, 0]
    canonicalize_club_names(two_spellings, aliases(spark, ("A FC", "A"), ("A", "A")))
    assert list_files() == files_after


def test_replay_links_rows_using_accepted_rules_and_is_idempotent(spark, warehouse):
    def make_game(day_offset, home, away):
        kick_off = datetime.combine(day(day_offset), time(18))
        return {
            "game_id": day_offset,
            "date": kick_off,
            "home_team": home,
            "away_team": away,
        }

    def make_lineups(team, *day_offsets, **overrides):
        return [
            {"game": str(day(offset)), "team": team, **overrides}
            for offset in day_offsets
        ]

    games = [make_game(0, "A", "B"), make_game(7, "B", "A"), make_game(14, "C", "D")]
    rows = (
        make_lineups("B", 0, 7)
        + make_lineups("The Reds", 0, 7, 30)
        + make_lineups("Half", 0, 30)
    )
    rows += (
        make_lineups("C", 15)
        + make_lineups("D", 15, 15)
        + make_lineups("The Reds", 0, season="2024")
    )
    feeds = Feeds(
        make_df(spark, "match_feed", *games), None, make_df(spark, "lineup_feed", *rows)
    )
    rules = Rules(aliases(spark), make_df(spark, "date_overrides"))
    load_seasons(warehouse, feeds, rules)
    before_df = warehouse.lineups.read()

    relinking.accept_suggestions(warehouse, rules)
    with stopping_before("/unlinked_lineups"):
        relinking.replay_unlinked(warehouse, rules)
    relinking.replay_unlinked(warehouse, rules)

    def read_side_output(name, *columns):
        return values(warehouse.side_output(name).read(), *columns)

    assert read_side_output("accepted_aliases", "spelling", "suggestion") == [
        ("The Reds", "A")
    ]
    assert read_side_output("accepted_lineup_days", "home_team", "lineup_date") == [
        ("C", day(15))
    ]
    assert read_side_output("unlinked_lineups", "season", "team", "reason") == [
        ("2023", "A", "no_game_that_day"),
        *[("2023", "Half", "unknown_team")] * 2,
        ("2024", "The Reds", "unknown_team"),
    ]
    gains_df = relinking.gains(warehouse, rules.aliases, before_df)
    assert values(gains_df, "home_team", "rows_before", "rows_added", "covered") == [
        ("A", 1, 1, True),
        ("B", 1, 1, True),
        ("C", 0, 3, True),
    ]
    after_rows = values(warehouse.lineups.read())
    assert (
        after_rows[:2] == values(before_df) and len({row[0] for row in after_rows}) == 7
    )
