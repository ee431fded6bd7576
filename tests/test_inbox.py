"""Tests for exactly-once ingestion of landing files with varying headers and interrupted runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    before_each_write,
    make_df,
    stopping_before,
    values,
)
from touchline.sources.deliveries import MissingColumnError
from touchline.warehouse.inbox import Inbox


@pytest.fixture
def inbox(warehouse, tmp_path):
    (tmp_path / "landing zone").mkdir()
    return Inbox(warehouse, str(tmp_path / "landing zone"))


@pytest.fixture
def run(spark, inbox):
    return lambda: inbox.load(
        make_df(spark, "match_feed", {}), make_df(spark, "team_aliases")
    )


def write_inbox_file(inbox, name, *rows, change=lambda table: table):
    path = Path(inbox.folder, f"{name}.parquet")
    pq.write_table(change(arrow_table("player_feed", list(rows))), path)
    return path


def test_each_run_reads_only_new_files(inbox, run):
    assert run() == 1
    first_file = write_inbox_file(inbox, "z", {}, {"game_id": 7})
    write_inbox_file(inbox, "empty")
    assert run() == 2
    initial_rows = values(inbox.warehouse.player_stats.read())
    # Deliberately corrupt the ingested file so that any run that rereads it fails.
    first_file.write_bytes(b"damaged")
    rename_kwargs = {"change": lambda table: table.rename_columns({"time": "Min"})}
    write_inbox_file(
        inbox,
        "a",
        {"src_order": 0, "time": "30"},
        {"src_order": 9, "player": None},
        **rename_kwargs,
    )
    assert (run(), run()) == (3, 4)

    columns = ["source_file", "run_no", "rows_loaded", "rows_rejected", "minutes"]
    assert values(inbox.totals(), *columns) == [
        ("a.parquet", 3, 1, 1, 30),
        ("empty.parquet", 2, 0, 0, 0),
        ("z.parquet", 2, 1, 1, 90),
    ]
    assert values(inbox.rejected(), "run_no", "reason") == [
        (2, "unknown_game"),
        (3, "no_player"),
    ]
    old_row, new_row = values(inbox.warehouse.player_stats.read())
    assert [old_row] == initial_rows and new_row[0] == old_row[0] + 1


def test_interrupted_run_commits_nothing_and_reset_allows_reingestion(inbox, run):
    def row_counts():
        tables = inbox.warehouse.player_stats.read(), inbox.rejected(), inbox.taken()
        return [df.count() for df in tables]

    write_inbox_file(inbox, "a", {}, {"player": None})
    with stopping_before("/taken_deliveries"):
        run()
    assert row_counts() == [0, 0, 0]
    assert (run(), row_counts()) == (1, [1, 1, 1])
    inbox.warehouse.reset(confirm=True)
    assert row_counts() == [0, 0, 0]
    assert (run(), row_counts()) == (1, [1, 1, 1])


def test_missing_column_fails_run_before_any_write(inbox, run):
    write_inbox_file(inbox, "a", {})
    write_inbox_file(
        inbox, "b", {"src_order": 2}, change=lambda table: table.drop_columns("kp")
    )
    with pytest.raises(
        MissingColumnError, match="b.parquet has no header for key_passes"
    ):
        run()
    assert not list(Path(inbox.warehouse.root).rglob("*.parquet"))
    assert values(inbox.waiting(), "source_file") == ["a.parquet", "b.parquet"]


def test_run_deduplicates_match_feed_once(inbox, run):
    write_inbox_file(inbox, "a", {})
    written_dfs = []
    with before_each_write(written_dfs.append):
        run()
    assert sum("feed_rows" in df.columns for df in written_dfs) == 1
    assert values(inbox.taken(), "rows_loaded") == [1]
