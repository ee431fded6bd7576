"""Tests for Parquet tables: snapshot isolation, restart recovery and selective rewrites."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import get_shuffle_partitionings, values
from touchline import runtime, schemas
from touchline.sources.filesystem import Directory
from touchline.sources.table import KeyedTable, Table, collect_file_keys

SCHEMA = schemas.columns(id=schemas.LONG, season=schemas.TEXT)
EDGE_CASE_SEASONS = ["007", "", "23/24 é", "_leftover", "x" * 300]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA).create()


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA).coalesce(1)


def test_edge_case_seasons_round_trip_and_are_replaced_independently(table, rows):
    table.append(rows(*enumerate(EDGE_CASE_SEASONS)))
    table.replace(rows((9, "")), ["", "007"])
    assert values(table.read()) == [*list(enumerate(EDGE_CASE_SEASONS))[2:], (9, "")]
    assert values(table.read([""]), "id") == [9]


def test_reads_are_isolated_from_staged_rows_and_later_commits(table, rows):
    table.append(rows((1, "2023")))
    snapshot_df = table.read()
    staged = table.stage(rows((2, "2023")))
    assert values(table.read(), "id") == [1]
    table.publish(staged, replacing=None)
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([1], [2])


def test_read_by_season_prunes_partitions(table, rows):
    table.append(rows((1, "2022"), (2, "2023")))
    [input_file] = table.read(["2023"]).inputFiles()
    assert "=2023/" in input_file


def test_delete_rewrites_only_affected_folders(table, rows):
    table.append(rows((1, "2022"), (2, "2023"), (3, "2023")))
    table.append(rows((4, "2023"), (5, "2024")))
    folders_before = {folder.path for folder in table.folders()}
    table.delete(rows((2, "2023"), (5, "2024")).select("id"))
    assert values(table.read(), "id") == [1, 3, 4]
    assert len(folders_before & {folder.path for folder in table.folders()}) == 2


def test_delete_keeps_unaffected_files_and_lists_replaced_file_as_unused(table, rows):
    table.append(
        rows(*((row_id, "2023") for row_id in range(8))).repartitionByRange(4, "id")
    )
    files_before = set(table.read().inputFiles())
    table.delete(rows((2, "2023"), (None, "2023")))
    [replaced_file] = files_before - set(table.read().inputFiles())
    assert [Path(path).name for path in table.unused_writes()] == [
        Path(replaced_file).name
    ]
    table.delete(rows((3, "2023"), (7, "2023")))
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert values(Table(table.spark, table.path, SCHEMA).read(), "id") == [
        0,
        1,
        4,
        5,
        6,
    ]


def test_season_scoped_delete_preserves_other_seasons_in_same_file(table, rows):
    table.append(rows((1, ""), (1, "23/24"), (2, "23/24"), (3, "X")))
    table.replace(rows(), ["X"])
    table.delete(rows((1, None)).select("id"), ["23/24"])
    assert values(table.read()) == [(1, ""), (2, "23/24")]


def test_attached_files_with_special_characters_are_rewritten_individually(
    table, rows, tmp_path
):
    source = tmp_path / "source é"
    source.mkdir()
    for row_id, name in enumerate(["a b", "50%20", "[x]", "{y,z}", "*"]):
        pq.write_table(rows((row_id, "2023")).toArrow(), source / f"{name}.parquet")
    table.attach(str(source))
    for row_id in range(4):
        table.delete(rows((row_id, "2023")))
        assert values(table.read(), "id") == [*range(row_id + 1, 5)]


def test_attached_files_are_read_in_place_and_never_modified(table, rows, tmp_path):
    source = tmp_path / "source"
    rows((1, "2022"), (2, "2023"), (3, "2023")).write.partitionBy("season").parquet(
        str(source)
    )
    contents = {path: path.read_bytes() for path in source.rglob("*.parquet")}
    table.attach(str(source))
    table.delete(rows((2, "2023")))
    table.replace(rows((4, "2022")), ["2022"])
    assert values(table.read()) == [(3, "2023"), (4, "2022")]
    table.drop()
    assert {path: path.read_bytes() for path in source.rglob("*.parquet")} == contents


def test_micro_batch_append_is_idempotent_across_restarts(spark, table, rows):
    table.append(rows((1, "2023")), batch=0)
    restarted = Table(spark, table.path, SCHEMA).create()
    restarted.append(rows((1, "2023")), batch=0)
    restarted.append(rows((2, "2023")), batch=1)
    assert values(table.read(), "id") == [1, 2]
    with pytest.raises(RuntimeError, match="checkpoint"):
        restarted.append(rows((3, "2023")), batch=0)


def test_replaced_and_unpublished_writes_are_listed_as_unused(table, rows):
    table.append(rows((1, "2023")))
    unused = [*table.folders(), *table.stage(rows((2, "2023")))]
    table.replace(rows((3, "2023")), ["2023"])
    assert table.unused_writes() == sorted(
        str(Path(table.path, f.path).parent) for f in unused
    )


def test_table_is_readable_after_move(spark, table, rows, tmp_path):
    table.append(rows((1, "2023")))
    new_path = Path(table.path).rename(tmp_path / "elsewhere")
    assert values(Table(spark, str(new_path), SCHEMA).read(), "id") == [1]


def test_reading_missing_table_raises(table):
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_rejects_missing_columns(spark, table):
    with pytest.raises(ValueError, match="season"):
        table.append(spark.range(1))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    directory = Directory(spark, str(tmp_path))
    directory.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "second")
    assert directory.read_text("1.json") == "first"


def test_keyed_table_returns_latest_rows_before_and_after_compaction(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["season"], fold_after=2)
    table.upsert(rows((1, "2022"), (1, "2023")))
    for row_id in (2, 3):
        table.upsert(rows((row_id, "2023")))
        assert values(table.read()) == [(1, "2022"), (row_id, "2023")]
    assert len(table.read().inputFiles()) == 2


def test_delete_by_id_is_exact_and_colocates_adjacent_ids(table, rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [-(2**63), *range(-70, 130), 2**63 - 1]
    delete_ids = [-(2**63), -64, -1, 0, 63, 64, 64]
    table.append(rows(*((row_id, "2023") for row_id in [None, *ids])))
    table.delete(
        rows(*((row_id, "2023") for row_id in [None, *delete_ids])).select("id")
    )
    assert values(table.read(), "id") == [
        None,
        *(n for n in ids if n not in delete_ids),
    ]
    assert len(collect_file_keys(table.located().filter("id BETWEEN 0 AND 63"))) == 1


def test_delete_shuffles_only_for_large_key_sets_and_uses_small_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 2)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    table = Table(session, str(tmp_path), SCHEMA).create()

    def make_range_df(*bounds):
        return session.createDataFrame(
            [(row_id, "2023") for row_id in range(*bounds)], SCHEMA
        )

    table.append(make_range_df(42))
    assert not get_shuffle_partitionings(lambda: table.delete(make_range_df(2)), "id")
    [partitioning] = get_shuffle_partitionings(
        lambda: table.delete(make_range_df(3, 42)), "id"
    )
    assert ", 20)" in partitioning
    assert values(table.read(), "id") == [2]
