"""Tests that lookup indexes stay in sync with their tables and skip non-matching files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    make_df,
    get_shuffle_partitionings,
    stopping_before,
    values,
)
from touchline.bundles import Feeds, Rules
from touchline.operators.totals import value_totals
from touchline.runtime import materialize
from touchline.warehouse import indexes
from touchline.warehouse.loading import Mode, load_seasons
from touchline.warehouse.maintenance import delete_matches
from touchline.warehouse.store import Warehouse


def make_player_stats(spark, *names):
    return make_df(
        spark, "stored_player_stats", *({"player_name": n} for n in names)
    ).coalesce(1)


def test_lookups_reflect_external_loads_deletes_and_resets(spark, warehouse):
    lookups = warehouse.create().create_lookups()
    other_writer = Warehouse(spark, warehouse.root)
    games = [{}, {"game_id": 2, "home_team": "C"}, {"season": "2024"}]
    rows = [{}, {}, {"game_id": 2, "player": ""}, {"season": "2024", "player": "Vega"}]
    feeds = Feeds(
        make_df(spark, "match_feed", *games), make_df(spark, "player_feed", *rows)
    )
    rules = Rules(make_df(spark, "team_aliases"), make_df(spark, "date_overrides"))

    def verify_and_count_hits():
        assert_same_rows(lookups["date"].find(day(0)), warehouse.matches.read())
        assert_same_rows(
            lookups["player_name"].find_all(), warehouse.player_stats.read()
        )
        return [
            lookups["player_name"].find(name).count() for name in ("Ruiz", "", "Vega")
        ]

    with stopping_before("/player_stats"):
        load_seasons(other_writer, feeds, rules)
    assert verify_and_count_hits() == [0, 0, 0]
    load_seasons(other_writer, feeds, rules, mode=Mode.APPEND)
    assert verify_and_count_hits() == [2, 1, 1]
    delete_matches(
        other_writer, other_writer.matches.read().filter(F.col("home_team") == "C")
    )
    assert verify_and_count_hits() == [2, 0, 1]
    assert values(lookups["season"].find("2024"), "season") == ["2024"]
    other_writer.reset(confirm=True)
    assert verify_and_count_hits() == [0, 0, 0]


def test_lookup_reads_only_matching_files_after_index_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(indexes, "MERGE_AFTER", 2)
    table = warehouse.create().player_stats
    table.append(make_player_stats(spark, "Abad", "Zola"))
    lookup = table.create_lookup("player_name")
    for names in (["Abad", "Kern", "Zola"], ["Bell", "Vega"], ["Abad", "Abad"]):
        table.append(make_player_stats(spark, *names))

    def count_files_and_rows(df):
        return len(df.inputFiles()), df.count()

    assert count_files_and_rows(lookup.find("Kern")) == (1, 1)
    assert count_files_and_rows(lookup.find("Abad")) == (3, 4)
    assert count_files_and_rows(lookup.find("kern")) == (0, 0)
    assert count_files_and_rows(lookup.find("Kern", ["2024"])) == (0, 0)
    assert count_files_and_rows(lookup.between("B", "L")) == (2, 2)
    keys_df = make_player_stats(spark, "Vega", "Vega", "Nobody").select("player_name")
    assert values(lookup.find_all(keys_df), "player_name") == ["Vega"]

    # Deliberately corrupt the non-matching files so that a lookup fails if it even opens them.
    for file_uri in set(table.read().inputFiles()) - set(
        lookup.find("Kern").inputFiles()
    ):
        Path(file_uri.removeprefix("file:")).write_bytes(b"damaged")
    reopened = Warehouse(spark, warehouse.root).player_stats.lookup("player_name")
    assert values(reopened.find("Kern"), "player_name") == ["Kern"]


def test_partially_built_index_raises_lookup_error(spark, warehouse):
    table = warehouse.create().player_stats
    table.append(make_player_stats(spark, "Ruiz"))
    with stopping_before("/player_name"):
        table.create_lookup("player_name")
    table.append(make_player_stats(spark, "Ruiz"))
    with pytest.raises(LookupError):
        table.lookup("player_name").find("Ruiz")
    assert table.create_lookup("player_name").find("Ruiz").count() == 2


def test_aggregates_rows_before_joining_lookup_keys(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.create().player_stats
    table.append(make_player_stats(spark, "Ruiz", "Ruiz", "Vega", None))
    lookup = table.create_lookup("player_name")
    totals_df = lookup.find_all(per_value=value_totals)
    assert (
        len(
            get_shuffle_partitionings(
                lambda: materialize(totals_df), "player_name", "count"
            )
        )
        == 1
    )
    assert not get_shuffle_partitionings(lambda: materialize(totals_df), "xg")
    assert values(totals_df) == [("Ruiz", 2, 0, 0.0), ("Vega", 1, 0, 0.0)]
    keys_df = make_player_stats(spark, "Vega", "Nobody").select("player_name")
    assert values(lookup.find_all(keys_df, value_totals)) == [("Vega", 1, 0, 0.0)]
