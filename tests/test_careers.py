"""Test player entity resolution on a small synthetic dataset with known ground truth."""

from collections import defaultdict

import pytest

from tests.support import day, make_df, get_shuffle_partitionings, values
from touchline.bundles import Tables
from touchline.operators.careers import resolve_careers

ALL_GAMES = range(6)
# Fields: true identity, league, club, year offset, stats name, lineup name, position, games started.
CAREER_SCENARIOS = [
    ("respelled", "L", "A", 0, "Ana Ruiz", "Ana Ruiz", "Goalkeeper", ALL_GAMES),
    ("respelled", "L", "A", 1, "Ana Ruiz Mora", "ANA RUÍZ", "Goalkeeper", ALL_GAMES),
    ("cyrillic", "L", "A", 0, "Ivan Petrov", "Иван Петров", "Left Back", [0]),
    ("nicknamed", "L", "A", 0, "Ricardo Leite", "Kiko", "Forward", [0, 1, 3]),
    ("lookalike one", "L", "B", 0, "Ludo Belneres", "Tico", "Forward", [0, 1, 2]),
    ("lookalike two", "L", "B", 0, "Paco", "Ludo Serdores", "Forward", [3, 4, 5]),
    ("greek", "L", "A", 0, "Nikos Pappas", "Νίκος Παππάς", "Left Back", [3, 4, 5]),
    ("mover", "L", "A", 0, "Bo Vega", "B. Vega", "Forward", ALL_GAMES),
    ("mover", "L", "B", 1, "Bo Vega", "Bo Vega", "Center Forward", ALL_GAMES),
    (
        "mover's namesake abroad",
        "M",
        "C",
        1,
        "Bo Vega",
        "Bo Vega",
        "Forward",
        ALL_GAMES,
    ),
    ("emigrant", "L", "B", 0, "Quentin Zabala", "Quentin Zabala", "Forward", ALL_GAMES),
    ("emigrant", "M", "C", 1, "Quentin Zabala", "Q. Zabala", "Forward", ALL_GAMES),
    ("emigrant", "M", "D", 2, "Quentin Zabala", "Quentin Zabala", "Forward", ALL_GAMES),
    ("keeper Smith", "L", "A", 0, "John Smith", "J. Smith", "Goalkeeper", ALL_GAMES),
    ("forward Smith", "L", "A", 1, "James Smith", "J. Smith", "Forward", ALL_GAMES),
    ("first Costa", "L", "B", 0, "Pedro Costanza", "P. Costanza", "Forward", ALL_GAMES),
    ("first Costa", "L", "B", 1, "P. Costanza", "P. Costanza", "Forward", ALL_GAMES),
    (
        "second Costa",
        "L",
        "B",
        2,
        "Paulo Costanza",
        "P. Costanza",
        "Forward",
        ALL_GAMES,
    ),
    ("moving back", "L", "A", 0, "Eli Marsh", "Eli Marsh", "Left Back", ALL_GAMES),
    ("moving back", "L", "B", 1, "Eli Marsh", "Eli Marsh", "Left Back", ALL_GAMES),
    ("arriving forward", "L", "E", 1, "Eli Marsh", "Eli Marsh", "Forward", ALL_GAMES),
    ("rival one", "L", "A", 0, "Luis Soto", "Luis Soto", "Forward", ALL_GAMES),
    ("rival two", "L", "B", 0, "Luis Soto", "Luis Soto", "Forward", ALL_GAMES),
    ("retired keeper", "L", "B", 0, "Max Kern", "Max Kern", "Goalkeeper", ALL_GAMES),
    ("young striker", "L", "A", 1, "Max Kern", "Max Kern", "Forward", ALL_GAMES),
    ("twin one", "L", "B", 1, "Jo Lind", "Jo Lind", "Forward", ALL_GAMES),
    ("twin two", "L", "B", 1, "Jo Lind", "Jo Lind", "Right Back", [0, 1, 2, 3]),
]


def make_career_tables(spark, scenarios):
    matches, stats, lineups = {}, [], []
    for _, league, club, year, stats_name, lineup_name, position, games in scenarios:
        season_key = {"league": league, "season": str(2023 + year)}
        for game in games:
            match = {
                "id": len(matches),
                "home_team": club,
                "date": day(365 * year + 7 * game),
            }
            match = matches.setdefault((club, year, game), season_key | match)
            child_row = season_key | {"match_id": match["id"], "team": club}
            num_copies = 2 if club == "A" else 1
            stats += [
                child_row | {"player_name": stats_name, "minutes": 90}
            ] * num_copies
            starter = {
                "player_name": lineup_name,
                "position": position,
                "is_starter": True,
            }
            lineups.append(child_row | starter)
    table_rows = (matches.values(), stats, lineups)
    return Tables(
        *(
            make_df(spark, f"stored_{name}", *rows)
            for name, rows in zip(Tables._fields, table_rows)
        )
    )


@pytest.fixture(scope="module")
def careers(spark):
    return values(
        resolve_careers(
            make_career_tables(spark, CAREER_SCENARIOS), make_df(spark, "team_aliases")
        )
    )


def test_player_ids_match_ground_truth_identities(careers):
    expected = defaultdict(set)
    actual = defaultdict(set)
    for identity, _, club, year, stats_name, lineup_name, *_ in CAREER_SCENARIOS:
        expected[identity] |= {
            (club, str(2023 + year), name) for name in (stats_name, lineup_name)
        }
    for player_id, _, season, club, name, *_ in careers:
        actual[player_id].add((club, season, name))
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_splits_matches_between_teammates_with_same_name(careers):
    counts_by_player = defaultdict(dict)
    for player_id, _, _, _, name, source, *_, match_count, is_ambiguous in careers:
        if name == "Jo Lind":
            counts_by_player[player_id][source] = (match_count, is_ambiguous)
    assert sorted(counts_by_player.values(), key=str) == [
        {"lineups": (match_count, False), "player_stats": (match_count, True)}
        for match_count in (4, 6)
    ]


@pytest.mark.parametrize("years", [1, 2])
def test_ids_are_stable_after_loading_later_season(spark, careers, years):
    earlier_tables = make_career_tables(
        spark, [scenario for scenario in CAREER_SCENARIOS if scenario[3] < years]
    )
    assert set(
        values(resolve_careers(earlier_tables, make_df(spark, "team_aliases")))
    ) < set(careers)


def test_ids_are_stable_after_loading_unrelated_league_with_same_names(spark, careers):
    unrelated_scenarios = [
        ("stranger", "N", "F", year, name, name, "Forward", ALL_GAMES)
        for name in ("Quentin Zabala", "Bo Vega")
        for year in range(3)
    ]
    extended_tables = make_career_tables(spark, CAREER_SCENARIOS + unrelated_scenarios)
    assert set(
        values(resolve_careers(extended_tables, make_df(spark, "team_aliases")))
    ) > set(careers)


def test_match_level_rows_are_shuffled_by_match_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = make_career_tables(spark, CAREER_SCENARIOS[:2])
    aliases_df = make_df(spark, "team_aliases")
    assert (
        len(
            get_shuffle_partitionings(
                lambda: resolve_careers(tables, aliases_df), "player_name", "match_id"
            )
        )
        == 1
    )
