"""Streaming jobs on the match feed that publish new matches and maintain live standings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import of_seasons
from touchline.operators.games import game_rejection_reason
from touchline.operators.ranking import keep_first
from touchline.operators.standings import club_records, goal_difference
from touchline.runtime import materialize
from touchline.schemas import GAME_KEY, MATCH_FEED, MATCH_KEY, SQUAD_KEY, TEXT
from touchline.sources.filesystem import exact_path, list_data_files
from touchline.sources.table import KeyedTable, Table
from touchline.streaming.job import StreamJob, collect_seasons

_SCORE_RENAMES = {"home_goals": "home_score", "away_goals": "away_score"}
_STANDINGS_METRICS = ["played", "points", "gf", "ga"]


def _complete_rows(match_feed: DataFrame) -> DataFrame:
    return (
        match_feed.filter(F.isnotnull("game_id") & game_rejection_reason().isNull())
        .withColumn("date", F.col("date").cast("date"))
        .withColumnsRenamed(_SCORE_RENAMES)
        .select(*MATCH_KEY, *_SCORE_RENAMES.values(), "src_order")
    )


class NewMatches(StreamJob):
    """Appends the first complete row of each match not yet stored to a table, exactly once.

    A published match is never retracted. If the feed's ``landing`` folder is given, the files pending
    at startup may be processed in any order, since only the earliest row per match among them is
    kept. Already processed files are excluded from this scan. A row that still arrives after a later
    row for its match was published goes to the ``late`` table.
    """

    def __init__(
        self,
        match_feed: DataFrame,
        stored_matches: DataFrame,
        folder: str,
        landing: str | None = None,
    ):
        complete = _complete_rows(match_feed)
        file_uri = F.col("_metadata.file_path") if landing else F.lit("")
        super().__init__(match_feed.withColumn("address", file_uri), folder)
        self.announced = Table(
            self.spark, f"{folder}/announced", complete.schema
        ).create()
        self.late = Table(self.spark, f"{folder}/late", complete.schema).create()
        self._stored = stored_matches
        self._taken = Table(
            self.spark, f"{folder}/taken", schemas.columns(address=TEXT)
        ).create()
        self._overtaken = self._look_ahead(landing) if landing else None

    def _look_ahead(self, landing: str) -> DataFrame | None:
        """Return the ``src_order`` of each pending row whose match has an earlier pending row."""
        files = list_data_files(self.spark, landing).join(
            self._taken.read(), "address", "left_anti"
        )
        paths = [exact_path(uri) for (uri,) in files.collect()]
        if len(paths) < 2:
            return None
        reader = self.spark.read.schema(MATCH_FEED).option("basePath", landing)
        pending = _complete_rows(reader.parquet(*paths))
        earliest = pending.groupBy(MATCH_KEY).agg(F.min("src_order").alias("src_order"))
        return materialize(
            pending.join(earliest, "src_order", "left_anti").select("src_order")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_matches = self.as_table(
            keep_first(_complete_rows(batch_df), MATCH_KEY, ["src_order"])
        )
        seasons = collect_seasons(new_matches)
        if self._overtaken is not None:
            new_matches = new_matches.join(self._overtaken, "src_order", "left_anti")
        announced = self.announced.read(seasons).select(
            *MATCH_KEY, F.col("src_order").alias("by")
        )
        if batch_id > 0:
            late = new_matches.join(announced, MATCH_KEY).filter(
                F.col("src_order") < F.col("by")
            )
            self.late.append(late, batch_id)
        for existing in (of_seasons(self._stored, seasons), announced):
            new_matches = new_matches.join(existing, MATCH_KEY, "left_anti")
        self.announced.append(new_matches, batch_id)
        self._taken.append(batch_df.select("address").distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.announced.read()


class LiveStandings(StreamJob):
    """Maintains standings that count each game once, using its first complete row.

    Each batch updates only the affected clubs. If a game's earlier row arrives after a later one,
    the later row's contribution is retracted.
    """

    def __init__(self, match_feed: DataFrame, folder: str):
        columns = [
            *GAME_KEY,
            "home_team",
            "away_team",
            *_SCORE_RENAMES.values(),
            "src_order",
        ]
        complete = (
            match_feed.withColumnsRenamed(_SCORE_RENAMES).select(columns).dropna()
        )
        super().__init__(complete, folder)
        self.counted = KeyedTable(
            self.spark, f"{folder}/counted", complete.schema, GAME_KEY
        )
        standings_schema = club_records(complete).schema
        self.standings = KeyedTable(
            self.spark, f"{folder}/standings", standings_schema, SQUAD_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.as_table(keep_first(batch_df, GAME_KEY, ["src_order"]))
        seasons = collect_seasons(incoming)
        counted = self.counted.read(seasons, among=incoming.select(GAME_KEY))
        counted_order = counted.select(
            *GAME_KEY, F.col("src_order").alias("counted_at")
        )
        game_upserts = materialize(
            incoming.join(counted_order, GAME_KEY, "left")
            .filter(F.isnull("counted_at") | (F.col("src_order") < F.col("counted_at")))
            .drop("counted_at")
        )
        retractions = club_records(counted.join(game_upserts, GAME_KEY, "left_semi"))
        deltas = club_records(game_upserts).unionByName(
            retractions.withColumns({name: -F.col(name) for name in _STANDINGS_METRICS})
        )
        updated = (
            self.standings.read(seasons, among=deltas.select(SQUAD_KEY))
            .unionByName(deltas)
            .groupBy(SQUAD_KEY)
            .agg(*(F.sum(name).alias(name) for name in _STANDINGS_METRICS))
        )
        # Write the counted games last, so a batch replayed before then computes the same upserts.
        self.standings.upsert(updated, batch_id)
        self.counted.upsert(game_upserts, batch_id)

    def result(self) -> DataFrame:
        return (
            self.standings.read()
            .filter(F.col("played") > 0)
            .withColumn("gd", goal_difference())
        )
