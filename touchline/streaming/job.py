"""Base classes for streaming jobs: an output folder, a checkpoint and exactly-once writes.

Providers deliver rows weeks late and none may be dropped, so no job uses a watermark.
State therefore grows with the number of keys, and is kept on disk in RocksDB or in Parquet tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.runtime import apply_defaults, materialize, temporary_steps
from touchline.sources.table import KeyedTable

# State store defaults, applied when a job starts unless the session already sets them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all stored under one ``folder``.

    A job recreated on the same folder resumes from its checkpoint. Spark then replays the
    interrupted batch with the same batch id, which the tables use to detect the replay.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.folder = folder
        self._stream = stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or ``availableNow`` if omitted."""
        apply_defaults(self.spark, STATE_SETTINGS)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._stream.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.foreachBatch(self._take_batch).start()

    def catch_up(self) -> DataFrame:
        """Process all available rows, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def as_table(self, df: DataFrame) -> DataFrame:
        """Materialize a batch in the job's own session, where joins use adaptive query execution."""
        return materialize(df, self.spark)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(self.spark):
            self.apply(batch_df, batch_id)


class RunningAggregate(StreamJob):
    """A streaming aggregate whose changed rows are upserted into a table."""

    def __init__(self, aggregate: DataFrame, key: Sequence[str], folder: str):
        super().__init__(aggregate, folder)
        self.table = KeyedTable(self.spark, f"{folder}/table", aggregate.schema, key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Upsert replayed batches too: it is idempotent, and state is only committed if the batch is read.
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


def collect_seasons(df: DataFrame) -> list[str]:
    """Collect the distinct seasons in a batch, used to prune reads of the job's tables."""
    return [row.season for row in df.select("season").distinct().collect()]
