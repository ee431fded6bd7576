"""A directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline import defaults
from touchline.bundles import Feeds, Rules, Tables
from touchline.schemas import INPUT_TABLES
from touchline.sources.deliveries import read_player_feed, infer_stream_layout
from touchline.sources.filesystem import Directory

# Cap the files per micro-batch so a restart reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 5000
# By default Spark ignores files a week older than the newest, which can drop late-arriving files.
MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that picks up every added file, regardless of its age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a directory with their declared schemas.

    With ``built_in_rules``, a missing rule table falls back to the Spanish top division defaults.
    """

    spark: SparkSession
    folder: str
    built_in_rules: bool = False

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table. Player feed columns are resolved per file from the accepted headers."""
        schema = INPUT_TABLES[table]
        if table == "player_feed":
            return read_player_feed(self.spark, self.path(table))
        if (
            self.built_in_rules
            and table in defaults.RULE_TABLES
            and not self._has(table)
        ):
            return self.spark.createDataFrame(defaults.RULE_TABLES[table], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream."""
        if not self._has(table):
            raise FileNotFoundError(self.path(table))
        reader = file_stream(self.spark, files_per_batch)
        # The file stream source rejects a path to a single file but accepts a glob matching it.
        pattern = f"{self.folder}/{{{table}}}.parquet"
        if table == "player_feed":
            layout = infer_stream_layout(self.spark, self.path(table))
            df = reader.schema(layout.schema).parquet(pattern)
            return df.select(layout.columns(checked=False))
        return reader.schema(INPUT_TABLES[table]).parquet(pattern)

    def feeds(self) -> Feeds:
        """Read the three raw feeds."""
        return Feeds(*map(self.read, Feeds._fields))

    def feed_streams(self) -> Feeds:
        """Read the three raw feeds as streams."""
        return Feeds(*map(self.stream, Feeds._fields))

    def rules(self) -> Rules:
        """Read the team aliases and date overrides."""
        return Rules(self.read("team_aliases"), self.read("date_overrides"))

    def stored(self) -> Tables:
        """Read the warehouse tables written by previous loads."""
        return Tables(*(self.read(f"stored_{table}") for table in Tables._fields))

    def dump(self) -> Tables:
        """Read the dump of the warehouse tables, which was stored without constraints."""
        return Tables(*(self.read(f"dump_{table}") for table in Tables._fields))

    def _has(self, table: str) -> bool:
        return Directory(self.spark, str(self.folder)).has(f"{table}.parquet")
