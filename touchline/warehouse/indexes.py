"""Single-column secondary indexes for file skipping.

An index maps values to files without copying rows. Lookups read from the base table, so results are
consistent with SQL over that table. Stale entries for removed files match nothing, so deletes need
the same maintenance as loads: only new files have to be indexed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import Seasons
from touchline.runtime import materialize
from touchline.sources.table import FILE, Folder, Table, file_key

# Compact the index after this many writes, dropping entries for removed files.
MERGE_AFTER = 16


class Lookup:
    """A secondary index on one column of a table. Nulls never match."""

    def __init__(self, table: Table, column: str):
        schema = schemas.columns(value=table.schema[column].dataType, file=schemas.TEXT)
        self.column = column
        self._table = table
        path = f"{table.path}/lookups/{column}"
        self._entries = Table(table.spark, path, schema, sorted_by=["value"])

    def exists(self) -> bool:
        """Return whether the index has been fully built."""
        return self._entries.exists() and bool(self._entries.folders())

    def create(self) -> "Lookup":
        """Index the table's current files, unless the index already exists."""
        if not self.exists():
            self._entries.create().append(self._entries_of(self._table.folders()))
        return self

    def add(self, folders: Sequence[Folder]) -> None:
        """Index folders that the table is about to publish."""
        if len(self._entries.folders()) >= MERGE_AFTER:
            live_files = (
                self._table.located()
                .select(FILE)
                .distinct()
                .select(file_key().alias("file"))
            )
            live_entries = self._entries.read().join(live_files, "file", "left_semi")
            self._entries.replace(live_entries.repartitionByRange("value", "file"))
        self._entries.append(self._entries_of(folders))

    def find(self, value: object, seasons: Seasons = None) -> DataFrame:
        """Return rows whose indexed column equals ``value``, optionally filtered by season."""
        return self._where(lambda column: column == F.lit(value), seasons)

    def between(self, low: object, high: object, seasons: Seasons = None) -> DataFrame:
        """Return rows whose indexed column is between ``low`` and ``high``, inclusive."""
        return self._where(
            lambda column: column.between(F.lit(low), F.lit(high)), seasons
        )

    def find_all(
        self,
        values: DataFrame | None = None,
        per_value: Callable[[DataFrame, str], DataFrame] | None = None,
    ) -> DataFrame:
        """Return rows matching a single-column DataFrame of values, by default all indexed values.

        If given, ``per_value`` aggregates the rows by the column name it receives, and the
        aggregates are returned instead. It runs before the join, so only aggregates are shuffled.
        """
        entries = self._read_entries()
        if values is not None:
            entries = entries.join(values.toDF("value"), "value", "left_semi")
        matched_keys = materialize(
            entries.select(F.col("value").alias(self.column)).distinct()
        )
        df = self._open(entries)
        if per_value is not None:
            df = per_value(df, self.column)
        return df.join(matched_keys, self.column, "left_semi").select(df.columns)

    def _where(
        self, predicate: Callable[[Column], Column], seasons: Seasons
    ) -> DataFrame:
        entries = self._read_entries().filter(predicate(F.col("value")))
        return self._open(entries, seasons).filter(predicate(F.col(self.column)))

    def _open(self, entries: DataFrame, seasons: Seasons = None) -> DataFrame:
        files = [file for (file,) in entries.select("file").distinct().collect()]
        return self._table.read(seasons, files=files)

    def _read_entries(self) -> DataFrame:
        if not self.exists():
            raise LookupError(f"{self._table.path} has no lookup by {self.column}")
        return self._entries.read()

    def _entries_of(self, folders: Sequence[Folder]) -> DataFrame:
        """Build entries range-partitioned for data skipping. A hot key gets one entry per file."""
        df = self._table.scan(folders, located=True)
        pairs = df.select(F.col(self.column).alias("value"), FILE).distinct()
        return pairs.select("value", file_key().alias("file")).repartitionByRange(
            "value", "file"
        )
