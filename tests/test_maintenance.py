"""Tests for warehouse resets, cascading deletes and deduplication."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    data_folder,
    stopping_before,
    values,
    write_tables,
)
from touchline.operators.constraints import find_orphan_rows
from touchline.schemas import INPUT_TABLES
from touchline.sources.dataset import Dataset
from touchline.sources.table import collect_file_keys
from touchline.warehouse.loading import load_seasons
from touchline.warehouse.maintenance import (
    delete_matches,
    find_duplicate_rows,
    remove_duplicate_rows,
)

CHILD_ROWS = [
    {},
    {},
    {"match_id": 2},
    {"match_id": None},
    {"match_id": None},
    {"match_id": 9},
]


@pytest.fixture
def filled(spark, warehouse, tmp_path):
    folder = write_tables(
        tmp_path / "stored",
        stored_matches=[{}, {"season": "2022"}],
        stored_player_stats=CHILD_ROWS,
        stored_lineups=CHILD_ROWS,
    )
    return warehouse.adopt(Dataset(spark, folder))


def test_reset_requires_confirmation(filled):
    with pytest.raises(ValueError, match="confirm"):
        filled.reset()
    assert filled.matches.read().count() == 2


def test_reset_creates_declared_tables_when_warehouse_is_missing(warehouse):
    warehouse.reset(confirm=True)
    for name, df in warehouse.read()._asdict().items():
        assert df.isEmpty()
        assert df.schema == INPUT_TABLES[f"stored_{name}"]


def test_delete_cascades_across_seasons_and_recovers_from_interruption(filled):
    def delete():
        delete_matches(filled, filled.matches.read().filter(F.col("season") == "2022"))

    for table in ("/lineups", "/matches"):
        with stopping_before(table):
            delete()
        assert set(values(find_orphan_rows(filled.read()), "match_id")) == {9}
    delete()
    folders = [table.folders() for table in filled.tables.values()]
    delete()
    assert [table.folders() for table in filled.tables.values()] == folders
    assert [values(df, "id") for df in filled.read()] == [
        [1],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 5, 6],
    ]


def test_deleting_one_match_rewrites_only_affected_files(spark, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    dataset = Dataset(spark, data_folder("sf0.001"))
    load_seasons(warehouse, dataset.feeds(), dataset.rules())
    matches, players, lineups = warehouse.read()
    target_id = (
        players.join(lineups, "match_id", "left_semi").agg(F.min("match_id")).first()[0]
    )
    predicates = [
        F.col("id") == target_id,
        F.col("match_id") == target_id,
        F.col("match_id") == target_id,
    ]
    snapshots = [table.located() for table in warehouse.tables.values()]
    delete_matches(warehouse, matches.filter(predicates[0]))
    for table, df, predicate in zip(
        warehouse.tables.values(), snapshots, predicates, strict=True
    ):
        affected_files = collect_file_keys(df.filter(predicate))
        assert (
            collect_file_keys(df) - collect_file_keys(table.located()) == affected_files
        )
        assert len(affected_files) <= 2 and len(collect_file_keys(df)) > 8
        assert_same_rows(table.read(), df.filter(~predicate).select(table.schema.names))


def test_duplicates_are_quarantined_once_despite_interruption(filled):
    with stopping_before("/lineups"):
        remove_duplicate_rows(filled)
    remove_duplicate_rows(filled)
    for name, table in filled.children.items():
        assert values(table.read(), "id") == [1, 3, 4, 5, 6]
        assert values(filled.side_output(f"removed_{name}").read(), "id") == [2]
    assert all(df.isEmpty() for df in remove_duplicate_rows(filled).values())


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    # Spark's hash skips nulls, so all three rows hash to the same value.
    rows = [{"saves": 1}, {"offsides": 1}, {"offsides": 1}]
    lineups = (
        Dataset(spark, write_tables(tmp_path, stored_lineups=rows)).stored().lineups
    )
    assert values(find_duplicate_rows(lineups), "id") == [3]
