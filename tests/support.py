"""Test helpers for building small input tables and comparing results."""

import io
import math
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.plans import sql
from touchline.schemas import INPUT_TABLES, METRIC
from touchline.sources.table import Table

NOON = datetime(2023, 9, 1, 12, tzinfo=UTC)
KICK_OFF = datetime(2023, 8, 12, 19, 30)

# Default values for test rows, which tests can override. All other columns are null.
_SEASON = {"league": "L", "season": "2023"}
_CLUBS = {"home_team": "A", "away_team": "B"}
_FEED = {**_SEASON, "fetched_at": NOON}
_CHILD = {**_SEASON, "match_id": 1, "team": "A", "player_name": "Ruiz"}
_GAME = {"game_id": 1, "date": KICK_OFF, "home_goals": 1, "away_goals": 0}
_MATCH = {"date": KICK_OFF.date(), "home_score": 1, "away_score": 0}
ROW_DEFAULTS = {
    "match_feed": _FEED | _CLUBS | _GAME,
    "player_feed": _FEED
    | {"game_id": 1, "team_title": "A", "player": "Ruiz", "time": "90"},
    "lineup_feed": _FEED | {"game": "2023-08-12 A-B", "team": "A", "player": "Ruiz"},
    "player_files": _SEASON | {"game_id": 1},
    "fixture_feed": {"fixture_id": 1, "date": KICK_OFF, "updated_at": NOON},
    "news_feed": {"url": "https://news.example/1", "date_omitted": False},
    "team_aliases": {},
    "date_overrides": _CLUBS | {"league": "L", "game_month": "2023-08"},
    "audit_targets": _SEASON,
    "stored_matches": _SEASON | _CLUBS | _MATCH,
    "stored_player_stats": _CHILD,
    "stored_lineups": _CHILD,
    "dump_matches": _SEASON | _CLUBS | _MATCH,
    "dump_player_stats": _CHILD,
    "dump_lineups": _CHILD,
}


def data_folder(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def day(number: int) -> date:
    """Return the date ``number`` days after ``KICK_OFF``."""
    return date.fromordinal(KICK_OFF.toordinal() + number)


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table, applying ``ROW_DEFAULTS`` and numbering the rows from 1."""
    schema = INPUT_TABLES[table_name]
    id_columns = {"src_order", "id", "file_id"} & {schema.names[0]}
    filled_rows = [
        dict.fromkeys(id_columns, number) | ROW_DEFAULTS[table_name] | row
        for number, row in zip(count(1), rows)
    ]
    for row in filled_rows:
        assert row.keys() <= set(schema.names), f"{table_name} lacks a column of {row}"
        for field in schema:
            if field.dataType == METRIC and row.get(field.name) is not None:
                row[field.name] = Decimal(str(row[field.name]))
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame from ``rows`` using the input table's schema and defaults."""
    return spark.createDataFrame(
        arrow_table(table_name, list(rows)), INPUT_TABLES[table_name]
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def stated(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql.statement(job_name)).to_arrow_table()


def _sorted_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first so rounding errors cannot change the order."""
    return sorted(
        rows, key=lambda row: repr(sorted(row, key=lambda v: isinstance(v, float)))
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect all or selected columns, sorted nulls first. Selecting one column returns scalars."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    actual_items, expected_items = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_items == expected_items, set(actual_items) ^ set(expected_items)
    actual_items, expected_items = (
        _sorted_rows([*zip(*table.to_pydict().values())]) for table in tables
    )
    assert len(actual_items) == len(
        expected_items
    ), f"{len(actual_items)} rows instead of {len(expected_items)}"
    for row, expected_row in zip(actual_items, expected_items):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


@contextmanager
def before_each_write(callback: Callable[[DataFrame], None]) -> Iterator[None]:
    """Pass the DataFrame to ``callback`` before each Parquet write, including intermediate ones."""
    original_write = DataFrameWriter.parquet

    def write_with_callback(self, *args, **kwargs):
        callback(self._df)
        original_write(self, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_callback):
        yield


def get_shuffle_partitionings(job: Callable[[], object], *columns: str) -> list[str]:
    """Return the partitioning of each shuffle in a job's writes whose input has all ``columns``."""
    written_dfs = []
    with before_each_write(written_dfs.append):
        job()
    with redirect_stdout(io.StringIO()) as explain_output:
        for df in written_dfs:
            df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", explain_output.getvalue()
    )
    return [
        partitioning
        for inputs, partitioning in exchanges
        if {*columns} <= {*re.findall(r"(\w+)#", inputs)}
    ]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(path_suffix: str) -> Iterator[None]:
    """Simulate a job crash just before it publishes to a table whose path ends in ``path_suffix``."""
    original_publish = Table.publish

    def publish_or_raise(self, *args, **kwargs):
        if self.path.endswith(path_suffix):
            raise Stopped(path_suffix)
        original_publish(self, *args, **kwargs)

    with patch.object(Table, "publish", publish_or_raise), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stopped" in exc_info.exconly()
