"""Streaming of a player feed with schema drift in its column names and types.

A stream's schema is fixed, so it fails permanently if a provider starts sending a metric as a
string. The relay streams only the file paths. It reads each batch of files as a batch load would,
using each file's own footer, and republishes the rows in the declared schema.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.schemas import LONG, PLAYER_FEED, TEXT
from touchline.sources.dataset import FILES_PER_BATCH, file_stream
from touchline.sources.deliveries import (
    SOURCE_FILE,
    MissingColumnError,
    find_incomplete_files,
    read_player_files,
)
from touchline.sources.filesystem import Directory, exact_path
from touchline.sources.table import Table, empty_dataframe
from touchline.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROW_SCHEMA = schemas.columns(PLAYER_FEED, source_file=TEXT)
_FILE_LIST_SCHEMA = schemas.columns(source_file=TEXT, batch=LONG, missing=TEXT)
_RELAY_LOG_SCHEMA = schemas.columns(_FILE_LIST_SCHEMA, rows_relayed=LONG)


class PlayerFeedRelay(StreamJob):
    """Relays each file in a landing folder exactly once to any number of downstream jobs.

    A file with a missing column fails the relay before its batch is published. When restarted with
    ``set_aside``, the relay logs and skips such files. A batch is published by renaming its folder,
    so the file system must support atomic renames, as HDFS does.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        *,
        set_aside: bool = False,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        reader = file_stream(spark, files_per_batch).option("recursiveFileLookup", True)
        files = reader.load(landing, "binaryFile", _BINARY_FILE_SCHEMA)
        super().__init__(
            files.select(F.col("_metadata.file_path").alias(SOURCE_FILE)), folder
        )
        self._landing = landing
        self._set_aside = set_aside
        self._batches = Directory(spark, f"{folder}/rows")
        self._record = Table(spark, f"{folder}/deliveries", _RELAY_LOG_SCHEMA).create()

    def stream(self) -> DataFrame:
        """Return the relayed rows as a streaming player feed, starting from the first batch."""
        return (
            file_stream(self.spark)
            .schema(PLAYER_FEED)
            .parquet(f"{self.folder}/rows/batch-*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._record.has_batch(batch_id):
            return
        # Safe to collect: a batch has at most ``files_per_batch`` paths.
        files = sorted(uri for (uri,) in batch_df.collect())
        batch_dir = f"batch-{batch_id:010d}"
        relayed, missing_by_file = self._read_complete(files)
        if not self._batches.has(batch_dir):
            self._batches.create_folder(batch_dir, relayed.write.parquet)

        written = self.spark.read.schema(_ROW_SCHEMA).parquet(
            f"{self.folder}/rows/{batch_dir}"
        )
        counts = written.groupBy(SOURCE_FILE).agg(F.count("*").alias("rows_relayed"))
        entries = [(uri, batch_id, missing_by_file.get(uri)) for uri in files]
        files_df = self.spark.createDataFrame(entries, _FILE_LIST_SCHEMA)
        self._record.append(
            files_df.join(counts, SOURCE_FILE, "left").fillna(0), batch_id
        )

    def result(self) -> DataFrame:
        """Return each ``source_file`` with its ``batch``, row count and any missing columns."""
        return self._record.read()

    def _read_complete(self, files: list[str]) -> tuple[DataFrame, dict[str, str]]:
        """Return the rows of files that have every column, and the missing columns of each other file."""
        try:
            return self._read(files), {}
        except MissingColumnError:
            if not self._set_aside:
                raise
        missing_by_file = find_incomplete_files(
            self.spark, [*map(exact_path, files)], self._landing
        )
        return (
            self._read(uri for uri in files if uri not in missing_by_file),
            missing_by_file,
        )

    def _read(self, files: Iterable[str]) -> DataFrame:
        if paths := [*map(exact_path, files)]:
            return read_player_files(self.spark, paths, self._landing)
        return empty_dataframe(self.spark, _ROW_SCHEMA)
