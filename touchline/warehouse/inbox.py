"""Incremental, exactly-once ingestion of player files from a landing directory.

A run stages its rows, then writes its rejected rows and file log, tagged with the run number.
Publishing the staged rows records that number in the player table, which commits the run. If a run
fails before then, its files remain pending and the next run rolls back its log entries. A reset
clears the run number, so all files become pending again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import Feeds, Rules
from touchline.functions.numbers import metric_total, total
from touchline.operators import linking
from touchline.operators.clubs import with_club_keys
from touchline.operators.games import valid_games
from touchline.operators.ids import IdAllocator, require_unique_ids
from touchline.operators.totals import row_counts
from touchline.operators.validation import rejected_player_rows
from touchline.runtime import in_parallel, materialize, temporary_steps
from touchline.sources.deliveries import SOURCE_FILE, read_player_files
from touchline.sources.filesystem import Directory, exact_path, list_data_files
from touchline.sources.table import Folder, Table, empty_dataframe
from touchline.warehouse.loading import keyed_games, load_seasons
from touchline.warehouse.store import Warehouse


class Inbox:
    """A warehouse's landing directory for player files, with a log of those already ingested.

    Files are identified by their relative path, so they must arrive atomically and be immutable.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        self.warehouse = warehouse.create()
        self.folder = folder
        self._spark = warehouse.spark
        self._taken = warehouse.side_output("taken_deliveries")
        self._rejected = warehouse.side_output("rejected_deliveries")

    def taken(self) -> DataFrame:
        """Return each ingested ``source_file`` with its ``run_no`` and loaded/rejected counts."""
        return self._of_finished_runs(self._taken)

    def rejected(self) -> DataFrame:
        """Return rows without a valid game, club or name, with their file, run and ``reason``."""
        return self._of_finished_runs(self._rejected)

    def totals(self) -> DataFrame:
        """Return the file log with per-file sums of stored rows, to help detect lost columns."""
        stats_df = self.warehouse.player_stats.read(traced=True)
        file_totals = stats_df.groupBy(SOURCE_FILE).agg(
            *(total(name).alias(name) for name in schemas.PLAYER_COUNTS),
            *(
                metric_total(stats_df, name).alias(name)
                for name in schemas.PLAYER_METRICS
            ),
        )
        return self.taken().join(file_totals, SOURCE_FILE, "left").fillna(0)

    def waiting(self) -> DataFrame:
        """Return the ``source_file`` name and ``address`` of each file not yet ingested."""
        files = list_data_files(self._spark, self.folder)
        named_files = files.withColumn(SOURCE_FILE, self._name("address"))
        return named_files.join(self.taken(), SOURCE_FILE, "left_anti")

    def load(self, match_feed: DataFrame, aliases: DataFrame) -> int:
        """Append the pending files' rows and the feed's new matches, and return the run number.

        Each file is parsed using its own header. A missing column fails the run before any write.
        Previously ingested files are not opened.
        """
        table = self.warehouse.player_stats
        run_no = max(table.last_batch(), 0) + 1
        staged = []
        with temporary_steps(self._spark):
            files = materialize(self.waiting())
            paths = sorted(
                exact_path(uri) for (uri,) in files.select("address").collect()
            )
            df = read_player_files(self._spark, paths, self.folder) if paths else None
            for log in (self._taken, self._rejected):
                log.delete(
                    log.read()
                    .filter(F.col("run_no") >= run_no)
                    .select("run_no")
                    .distinct()
                )
            if df is not None:
                df = df.withColumn(SOURCE_FILE, self._name(SOURCE_FILE))
                staged, rejected_df = self._stage(df, match_feed, aliases)
                self._record(run_no, files, table.scan(staged), rejected_df)
            table.publish(staged, batch=run_no)
        return run_no

    def _stage(
        self, df: DataFrame, match_feed: DataFrame, aliases: DataFrame
    ) -> tuple[list[Folder], DataFrame]:
        warehouse = self.warehouse
        rules = Rules(aliases, empty_dataframe(self._spark, schemas.DATE_OVERRIDES))
        games = keyed_games(match_feed, aliases)
        load_seasons(warehouse, Feeds(match_feed), rules, games=games)
        valid_df = valid_games(games)
        table = warehouse.player_stats
        matches = with_club_keys(warehouse.matches.read(traced=True), aliases)
        routes = linking.build_game_routes(
            valid_df, linking.select_target_matches(valid_df, matches)
        )
        allocator = IdAllocator(table.highest_ids().get("id", ()))
        routed_df = linking.route_player_rows(df, routes, allocator)
        staged, unmatched_df = table.stage_except(routed_df, linking.UNLINKED)
        return staged, rejected_player_rows(unmatched_df, games)

    def _record(
        self,
        run_no: int,
        files: DataFrame,
        loaded_df: DataFrame,
        rejected_df: DataFrame,
    ) -> None:
        dfs = {"listed": files, "rows_loaded": loaded_df, "rows_rejected": rejected_df}
        counts = row_counts(dfs, [SOURCE_FILE])
        in_parallel(
            self._spark,
            lambda: require_unique_ids(loaded_df, "player_stats"),
            lambda: self._rejected.append(
                rejected_df.withColumn("run_no", F.lit(run_no))
            ),
            lambda: self._taken.append(counts.withColumn("run_no", F.lit(run_no))),
        )

    def _of_finished_runs(self, log: Table) -> DataFrame:
        return log.read().filter(
            F.col("run_no") <= self.warehouse.player_stats.last_batch()
        )

    def _name(self, uri_col: str) -> Column:
        return F.substring_index(
            uri_col, f"{Directory(self._spark, self.folder).address()}/", -1
        )
