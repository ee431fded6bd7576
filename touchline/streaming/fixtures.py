"""Streaming upserts of snapshots into the fixtures table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.ranking import top_n_per_group
from touchline.runtime import in_parallel, materialize
from touchline.schemas import TIMESTAMP, INT, LONG, TEXT
from touchline.sources.table import KeyedTable, Table
from touchline.streaming.job import StreamJob
from touchline.warehouse.fixtures import (
    RECENCY_ORDER,
    upsert_snapshots,
    valid_snapshots,
)
from touchline.warehouse.store import Warehouse

_STATE_SCHEMA = schemas.columns(fixture_id=LONG, src_order=LONG, status=TEXT)
_HISTORY_SCHEMA = schemas.columns(
    _STATE_SCHEMA, home_score=INT, away_score=INT, updated_at=TIMESTAMP
)
_PROGRESS_SCHEMA = schemas.columns(
    _STATE_SCHEMA, previous_status=TEXT, home_score=INT, away_score=INT, snapshots=LONG
)


def progress(history: DataFrame) -> DataFrame:
    """Return each fixture's current state, previous status and snapshot count.

    ``history`` must already be deduplicated.
    """

    def value_at_rank(rank: int, name: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(name)))

    state_columns = ("src_order", "status", "home_score", "away_score")
    current_state = (value_at_rank(1, name).alias(name) for name in state_columns)
    counts = history.groupBy("fixture_id").agg(F.count("*").alias("snapshots"))
    return (
        top_n_per_group(history, ["fixture_id"], [*map(F.desc, RECENCY_ORDER)], 2)
        .groupBy("fixture_id")
        .agg(*current_state, value_at_rank(2, "status").alias("previous_status"))
        .join(counts, "fixture_id")
    )


class FixtureUpserts(StreamJob):
    """Upserts valid snapshots into the fixtures table and tracks how each fixture progresses.

    A history table without payloads is used to detect duplicate snapshots, however late they arrive.
    """

    def __init__(self, fixture_feed: DataFrame, folder: str):
        super().__init__(fixture_feed, folder)
        self.warehouse = Warehouse(self.spark, f"{folder}/warehouse")
        self.history = Table(
            self.spark, f"{folder}/history", _HISTORY_SCHEMA, sorted_by=["fixture_id"]
        )
        self.history.create()
        self.progress = KeyedTable(
            self.spark, f"{folder}/progress", _PROGRESS_SCHEMA, ["fixture_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshots = self.as_table(batch_df.dropDuplicates(["src_order"]))
        in_parallel(
            self.spark,
            lambda: upsert_snapshots(self.warehouse, snapshots),
            lambda: self._track(snapshots, batch_id),
        )

    def result(self) -> DataFrame:
        return self.progress.read()

    def _track(self, snapshots: DataFrame, batch_id: int) -> None:
        valid = valid_snapshots(snapshots).select(_HISTORY_SCHEMA.names)
        # Fixture ids are assigned in scheduling order, so a range filter skips older fixtures' files.
        min_id, max_id = snapshots.agg(F.min("fixture_id"), F.max("fixture_id")).first()
        in_range = self.history.read().filter(
            F.col("fixture_id").between(F.lit(min_id), F.lit(max_id))
        )
        existing = materialize(in_range.join(snapshots, "fixture_id", "left_semi"))
        new_snapshots = valid.join(existing, "src_order", "left_anti")
        self.history.append(new_snapshots, batch_id)
        self.progress.upsert(progress(existing.unionByName(new_snapshots)), batch_id)
