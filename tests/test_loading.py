"""Loading tests: hand-checked examples, reruns, partial loads, strict mode and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.messy import make_messy_tables
from tests.support import (
    assert_same_rows,
    make_df,
    stated,
    stopping_before,
    values,
    write_tables,
)
from touchline.bundles import Feeds, Rules
from touchline.operators.constraints import find_orphan_rows, count_warehouse_violations
from touchline.operators.ids import BLOCK_SIZE, DuplicateIdError
from touchline.operators.totals import season_totals
from touchline.operators.validation import summarize_rejects
from touchline.plans import loads
from touchline.sources.dataset import Dataset
from touchline.sources.table import Table
from touchline.warehouse.backfill import backfill_players
from touchline.warehouse.loading import Mode, RejectedRowsError, load_seasons
from touchline.warehouse.publishing import load_audited
from touchline.warehouse.store import Warehouse

FIRST_ID = 2023 * BLOCK_SIZE + 1


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    return Dataset(
        spark,
        write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=2)),
    )


@pytest.fixture
def no_rules(spark):
    return Rules(make_df(spark, "team_aliases"), make_df(spark, "date_overrides"))


@pytest.fixture
def one_game(spark):
    return Feeds(*(make_df(spark, feed, {}) for feed in Feeds._fields))


def row_counts(warehouse):
    return [df.count() for df in warehouse.read()]


def assert_expected_totals(warehouse, dataset, job):
    assert_same_rows(season_totals(warehouse.read()), stated(dataset.folder, job))


def test_built_in_rules_link_team_aliases_and_suspended_game(
    spark, warehouse, tmp_path
):
    def make_game(game_id, day, home, away):
        kick_off = datetime(2023, 12, day, 23, 30)
        return {
            "game_id": game_id,
            "date": kick_off,
            "home_team": home,
            "away_team": away,
        }

    def make_la_liga_df(feed, *rows):
        return make_df(spark, feed, *(row | {"league": "ESP-La Liga"} for row in rows))

    games = [
        make_game(1, 11, "Granada", "Athletic Club"),
        make_game(2, 20, "Athletic Club", "Granada"),
    ]
    lineups = [
        {"game": "2023-12-10 Granada-Athletic Club", "team": "Granada CF"},
        {"game": "2023-12-19 Athletic Club-Granada", "team": "Granada CF"},
        {"game": "2023-12-20", "team": "granada"},
        {"game": None},
        {"player": None},
    ]
    feeds = Feeds(
        make_la_liga_df("match_feed", *games),
        lineup_feed=make_la_liga_df("lineup_feed", *lineups),
    )
    load_seasons(
        warehouse, feeds, Dataset(spark, str(tmp_path), built_in_rules=True).rules()
    )

    matches, _, linked = warehouse.read()
    linked = linked.join(matches.withColumnRenamed("id", "match_id"), "match_id")
    assert values(linked, "team", "date") == [("Granada", date(2023, 12, 11))]
    assert values(
        warehouse.side_output("unlinked_lineups").read(), "spelling", "reason"
    ) == [
        ("A", "bad_label"),
        ("Granada CF", "no_game_that_day"),
        ("granada", "unknown_team"),
    ]
    assert values(warehouse.side_output("rejected_lineup_feed").read(), "reason") == [
        "no_player"
    ]


def test_every_feed_row_is_loaded_or_preserved_in_side_output(warehouse, messy):
    for _ in range(2):
        load_seasons(warehouse, messy.feeds(), messy.rules())
    rejects = {
        feed: warehouse.side_output(f"rejected_{feed}").read() for feed in Feeds._fields
    }
    assert_same_rows(summarize_rejects(rejects), stated(messy.folder, "validate_feeds"))
    for feed, df in rejects.items():
        assert df.drop("reason").exceptAll(messy.read(feed)).isEmpty()
    expected = stated(messy.folder, "unmatched_lineups")
    unlinked = warehouse.side_output("unlinked_lineups").read()
    assert_same_rows(unlinked.select(expected.column_names), expected)


def test_reload_is_idempotent_except_in_append_mode(warehouse, one_game, no_rules):
    load_seasons(warehouse, one_game, no_rules)
    load_seasons(warehouse, one_game, no_rules)
    assert row_counts(warehouse) == [1, 1, 1]
    load_seasons(warehouse, one_game, no_rules, mode=Mode.APPEND)
    child_ids = [FIRST_ID, FIRST_ID + 1]
    assert [values(df, "id") for df in warehouse.read()] == [
        [FIRST_ID],
        child_ids,
        child_ids,
    ]
    load_seasons(warehouse, one_game, no_rules, reset=True)
    assert row_counts(warehouse) == [1, 1, 1]


@pytest.mark.parametrize(
    ("job", "seasons", "mode", "tables"),
    [
        ("resume_interrupted_load", None, Mode.RESUME, ["player_stats", "lineups"]),
        ("replace_season", ["2023"], Mode.REPLACE, ["lineups", "matches"]),
    ],
)
def test_interrupted_load_adds_no_orphans_and_completes_on_retry(
    warehouse, messy, job, seasons, mode, tables
):
    initial_orphans = set(values(find_orphan_rows(warehouse.adopt(messy).read())))
    for table in tables:
        with stopping_before(f"/{table}"):
            load_seasons(warehouse, messy.feeds(), messy.rules(), seasons, mode=mode)
        assert set(values(find_orphan_rows(warehouse.read()))) <= initial_orphans
    restarted = Warehouse(warehouse.spark, warehouse.root)
    load_seasons(restarted, messy.feeds(), messy.rules(), seasons, mode=mode)
    assert_expected_totals(warehouse, messy, job)
    unique_violations = count_warehouse_violations(warehouse.read()).filter(
        F.col("rule") == "unique"
    )
    assert set(values(unique_violations, "violations")) == {0}


def test_extreme_src_order_in_another_season_does_not_affect_ids(
    spark, warehouse, no_rules
):
    outlier = {"season": "2024", "src_order": 2**62}
    same_day_game = {"season": "2024", "src_order": 11, "game_id": 2, "away_team": "C"}
    feeds = Feeds(
        make_df(spark, "match_feed", {"src_order": 10}, outlier, same_day_game),
        make_df(spark, "player_feed", {"src_order": 100}, {"src_order": 200}, outlier),
        make_df(
            spark, "lineup_feed", {"src_order": 7}, outlier | {"src_order": -(2**40)}
        ),
    )
    load_seasons(warehouse, feeds, no_rules)
    ids = [values(df, "id") for df in warehouse.read(["2023"])]
    assert ids == [[FIRST_ID], [FIRST_ID, FIRST_ID + 1], [FIRST_ID]]


def test_ids_are_contiguous_for_any_src_order(spark, warehouse, no_rules):
    microseconds = range(1_700_000_000_000_000, 1_700_000_000_000_050)
    rows = [
        {"src_order": position}
        for position in (-(2**63), *microseconds, 2**62, 2**63 - 1)
    ]
    rows[5] |= {"player": None}
    same_day_games = [
        {"src_order": 2**63 - 1},
        {"src_order": -1, "game_id": 2, "away_team": "C"},
    ]
    child_feeds = (make_df(spark, name, *rows) for name in Feeds._fields[1:])
    load_seasons(
        warehouse,
        Feeds(make_df(spark, "match_feed", *same_day_games), *child_feeds),
        no_rules,
    )
    for df, num_rows in zip(warehouse.read(), (2, 52, 104), strict=True):
        assert values(df, "id") == [*range(FIRST_ID, FIRST_ID + num_rows)]
    by_id = values(warehouse.player_stats.read(traced=True), "id", "src_order")
    assert by_id == sorted(by_id, key=lambda row: row[1])


def test_rows_link_to_match_with_new_spelling_regardless_of_stored_ids(
    spark, warehouse, one_game
):
    stored = make_df(spark, "stored_matches", {"id": 2**62, "home_team": "A FC"})
    warehouse.create().matches.append(stored)
    aliases = make_df(spark, "team_aliases", {"spelling": "A FC", "canonical": "A"})
    load_seasons(warehouse, one_game, Rules(aliases, make_df(spark, "date_overrides")))
    assert values(warehouse.lineups.read(), "id", "match_id") == [(FIRST_ID, 2**62 + 1)]


def test_load_succeeds_when_stored_id_is_max_long(spark, warehouse, one_game, no_rules):
    max_id_row = {"id": 2**63 - 1}
    warehouse.create().matches.append(
        make_df(spark, "stored_matches", max_id_row | {"home_team": "C"})
    )
    warehouse.lineups.append(make_df(spark, "stored_lineups", max_id_row))
    load_seasons(warehouse, one_game, no_rules)
    assert [values(df, "id")[0] for df in warehouse.read()] == [FIRST_ID] * 3


def test_highest_ids_are_cached_and_files_are_sorted(spark, warehouse, monkeypatch):
    rows = [{"league": league, "match_id": 9 - i} for i, league in enumerate("MLML")]
    warehouse.create().lineups.append(
        make_df(spark, "stored_lineups", *rows).coalesce(1)
    )
    assert [row.match_id for row in warehouse.lineups.read().collect()] == [6, 8, 7, 9]
    expected_ids = {"matches": [9], "player_stats": [], "lineups": [4]}
    assert warehouse.highest_ids() == expected_ids
    monkeypatch.delattr(Table, "scan")
    assert Warehouse(spark, warehouse.root).highest_ids() == expected_ids


def test_new_match_does_not_reuse_id_referenced_by_orphan(
    spark, warehouse, one_game, no_rules
):
    orphan_df = make_df(spark, "stored_player_stats", {"match_id": FIRST_ID})
    warehouse.create().player_stats.append(orphan_df)
    load_seasons(warehouse, one_game, no_rules)
    assert values(warehouse.player_stats.read(), "match_id") == [FIRST_ID, FIRST_ID + 1]


def test_strict_load_fails_before_reset_or_write(spark, warehouse, one_game, no_rules):
    warehouse.create().matches.append(
        make_df(spark, "stored_matches", {"season": "2022"})
    )
    feeds = one_game._replace(player_feed=make_df(spark, "player_feed", {"game_id": 7}))
    with pytest.raises(RejectedRowsError, match="player_feed unknown_game: 1"):
        load_seasons(warehouse, feeds, no_rules, reset=True, strict=True)
    assert row_counts(warehouse) == [1, 0, 0]


def test_replace_mode_requires_explicit_seasons(warehouse, one_game, no_rules):
    with pytest.raises(ValueError, match="name the seasons"):
        load_seasons(warehouse, one_game, no_rules, mode=Mode.REPLACE)


def test_rebuild_with_duplicate_ids_leaves_tables_unchanged(
    spark, warehouse, one_game, no_rules
):
    warehouse.create().matches.append(make_df(spark, "stored_matches", {"id": 7}))
    players = make_df(spark, "player_feed", {"src_order": 5}, {"src_order": 5})
    with pytest.raises(DuplicateIdError):
        load_seasons(
            warehouse, Feeds(one_game.match_feed, players), no_rules, reset=True
        )
    assert [values(df, "id") for df in warehouse.read()] == [[7], [], []]


def test_player_feed_accepts_header_synonyms_and_numeric_counts(
    spark, warehouse, one_game, no_rules
):
    players = make_df(spark, "player_feed", {"xg": 0.5}, {"team_title": None})
    players = players.withColumnsRenamed({"team_title": "Team", "xg": "Expected_Goals"})
    players = players.withColumns({"time": F.lit(45.9), "goals": F.lit(2)})
    load_seasons(warehouse, Feeds(one_game.match_feed, players), no_rules)
    assert values(warehouse.player_stats.read(), "team", "minutes", "goals", "xg") == [
        ("A", 45, 2, 0.5)
    ]


def test_ids_are_independent_of_row_order_and_other_seasons(spark, messy, tmp_path):
    for table in ("match_feed", "player_feed"):
        df = (
            messy.read(table)
            .filter(F.col("season") == "2024")
            .orderBy(F.rand(1))
            .repartition(3)
        )
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    messy.read("team_aliases").write.parquet(str(tmp_path / "team_aliases.parquet"))
    all_seasons = loads.assign_row_ids(spark, messy.folder)
    one_season = loads.assign_row_ids(spark, str(tmp_path))
    assert_same_rows(one_season, all_seasons.filter(F.col("season") == "2024"))
    matches = set(values(all_seasons.drop("src_order", "id")))
    assert (
        len(matches)
        == len({row[-1] for row in matches})
        == len({row[:-1] for row in matches})
    )


def test_backfill_loads_first_usable_file_once_and_records_reject_reasons(
    spark, warehouse, one_game, no_rules
):
    warehouse.create().matches.append(make_df(spark, "stored_matches", {}))
    invalid_bodies = [None, "xG,xg\n1,1", "team,name\nA,"]
    bodies = [*invalid_bodies, "team,name\nA,Vega\nA\nA,Vega", "team,name\nA,Soto"]
    files = [{"body": body} for body in bodies] + [{"body": bodies[-1], "game_id": 7}]
    inputs = (
        make_df(spark, "player_files", *files),
        one_game.match_feed,
        no_rules.aliases,
    )
    assert values(backfill_players(warehouse, *inputs)) == [(1, 4)]
    assert backfill_players(warehouse, *inputs).isEmpty()
    inserted = values(warehouse.player_stats.read(), "id", "player_name")
    assert inserted == [(FIRST_ID, "Vega"), (FIRST_ID + 1, "Vega")]
    rejected = warehouse.side_output("rejected_player_files").read()
    assert values(rejected, "file_id", "line_no", "reason") == [
        (1, 1, "empty_file"),
        (2, 1, "clashing_headers"),
        (3, 2, "no_player"),
        (4, 3, "wrong_field_count"),
        (6, 2, "unknown_game"),
    ]


def test_publishes_only_passing_seasons_and_retains_them_after_failed_audit(
    spark, warehouse, no_rules
):
    second_leg = {"game_id": 2, "home_team": "B", "away_team": "A"}
    games = make_df(spark, "match_feed", {}, second_leg, {"season": "2024"})
    players = make_df(spark, "player_feed", {}, {"game_id": 2})
    feeds = Feeds(games, players, make_df(spark, "lineup_feed", {}))
    targets = make_df(spark, "audit_targets")
    for _ in range(2):
        audit_results = load_audited(warehouse, feeds, no_rules, targets)
        assert values(audit_results, "season", "passed") == [
            ("2023", True),
            ("2024", False),
        ]
        assert row_counts(warehouse) == [2, 2, 2]
    assert not any(
        values(load_audited(warehouse, Feeds(games), no_rules, targets), "passed")
    )
    assert row_counts(warehouse) == [2, 2, 2]
    assert find_orphan_rows(warehouse.read()).isEmpty()
