"""Tests that load optimizations avoid per-row work without changing results."""

from pyspark.sql import functions as F

from tests.support import make_df, get_shuffle_partitionings, values
from touchline.bundles import Feeds, Rules
from touchline.functions import numbers
from touchline.operators.ids import BLOCK_SIZE
from touchline.runtime import materialize
from touchline.sources.table import OTHER_SEASONS, SEASON_FOLDER, with_season_folder
from touchline.warehouse.requests import LoadRequest, handle_request


def test_rules_just_over_broadcast_threshold_cause_no_shuffle(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    lineups = [
        {"team": "A FC"},
        {"team": "A FC", "game": "2023-08-13 A-B"},
        {"team": "C"},
    ]
    feeds = Feeds(
        make_df(spark, "match_feed", {}),
        lineup_feed=make_df(spark, "lineup_feed", *lineups),
    )
    aliases = materialize(
        make_df(spark, "team_aliases", {"spelling": "A FC", "canonical": "A"})
    )
    rules = Rules(aliases, make_df(spark, "date_overrides"))
    request = LoadRequest(seasons=["2023"])
    assert not get_shuffle_partitionings(
        lambda: handle_request(warehouse, feeds, rules, request), "_spelling"
    )
    assert values(warehouse.lineups.read(traced=True), "src_order") == [1]
    unlinked = warehouse.side_output("unlinked_lineups").read()
    assert values(unlinked, "src_order", "reason") == [
        (2, "no_game_that_day"),
        (3, "unknown_team"),
    ]


def test_lenient_count_skips_parsing_for_single_digits(spark, monkeypatch):
    monkeypatch.setattr(numbers, "parse_number", lambda text: F.lit(-1.0))
    expected = {
        f"{digit}{suffix}": digit for digit in range(10) for suffix in ("", ".0")
    }
    expected |= dict.fromkeys(["10", "1.5", " 1", "1.00"], -1)
    df = make_df(spark, "player_feed", *({"goals": text} for text in expected))
    assert (
        dict(values(df.select("goals", numbers.lenient_count(F.col("goals")))))
        == expected
    )


def test_expected_seasons_do_not_change_partition_assignment(spark):
    partitions = {"2023": "2023", "2024": "2024"}
    partitions |= dict.fromkeys(["2023/24", "2023\n", "", None], OTHER_SEASONS)
    df = make_df(spark, "player_feed", *({"season": season} for season in partitions))
    result_df = with_season_folder(
        df, [season for season in partitions if season != "2024"]
    )
    assert dict(values(result_df, "season", SEASON_FOLDER)) == partitions


def test_highest_ids_returns_max_per_block_for_both_id_columns(spark, warehouse):
    ids = [
        (5, BLOCK_SIZE + 2),
        (7, None),
        (BLOCK_SIZE + 1, 9),
        (-3, 4),
        (2**63 - 1, -8),
    ]
    table = warehouse.create().lineups
    table.append(
        make_df(spark, "stored_lineups", *({"id": a, "match_id": b} for a, b in ids))
    )
    expected = {"id": [7, BLOCK_SIZE + 1, 2**63 - 1], "match_id": [9, BLOCK_SIZE + 2]}
    assert table.highest_ids() == expected
