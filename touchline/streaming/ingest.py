"""Incremental ingestion of the match, player and lineup feeds into a warehouse."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import Feeds, Rules
from touchline.operators import linking
from touchline.operators.clubs import with_club_keys
from touchline.operators.games import (
    LOAD_ORDER,
    deduplicate_games,
    deduplicate_by_match_key,
    reassign_ids_in_load_order,
    valid_games,
)
from touchline.operators.ids import IdAllocator
from touchline.operators.stacking import union_with_tag
from touchline.operators.validation import player_reject_candidates, rejected_rows
from touchline.runtime import in_parallel, materialize, temporary_steps
from touchline.schemas import DATE, GAME_KEY, LONG, TEXT
from touchline.sources.table import Table, collect_file_keys
from touchline.streaming.job import StreamJob, collect_seasons
from touchline.warehouse.store import Warehouse

# Maximum number of leagues in an IN filter.
MAX_LISTED_LEAGUES = 1000

_MATCH_MAP_BASE_SCHEMA = schemas.columns(league=TEXT, season=TEXT, match_id=LONG)
_MATCH_MAP_SCHEMAS = {
    "player_stats": schemas.columns(_MATCH_MAP_BASE_SCHEMA, game_id=LONG),
    "lineups": schemas.columns(_MATCH_MAP_BASE_SCHEMA, team=TEXT, game_date=DATE),
}


class _Scope(NamedTuple):
    """The seasons and leagues affected by a batch. ``leagues`` is None if there are too many to list."""

    seasons: list[str]
    leagues: list[str] | None

    @classmethod
    def of(cls, df: DataFrame) -> "_Scope":
        leagues = [
            row.league
            for row in df.select("league").distinct().take(MAX_LISTED_LEAGUES + 1)
        ]
        return cls(
            collect_seasons(df), leagues if len(leagues) <= MAX_LISTED_LEAGUES else None
        )

    def holds(self) -> Column:
        """Return a predicate that matches the rows in scope."""
        in_seasons = F.col("season").isin(self.seasons)
        return (
            in_seasons
            if self.leagues is None
            else in_seasons & F.col("league").isin(self.leagues)
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's rows in scope. Files are sorted by league, which enables data skipping."""
        return table.read(self.seasons, traced=True).filter(self.holds())

    def clear(self, table: Table) -> None:
        """Delete the table's rows in scope."""
        files = collect_file_keys(table.located(self.seasons).filter(self.holds()))
        table.rewrite(files, lambda df: df.filter(~self.holds()))

    def align(
        self, table: Table, desired: DataFrame, key: list[str], batch_id: int
    ) -> None:
        """Sync the table's rows in scope with ``desired``, writing only the difference."""
        if table.folders() and not table.has_batch(batch_id):
            existing = self.read(table)
            desired = materialize(desired.select(existing.columns))
            table.delete(
                materialize(existing.subtract(desired).select(key)), self.seasons
            )
            desired = desired.subtract(existing)
        table.append(desired, batch_id)


def _unpack_feeds(received: DataFrame) -> Feeds:
    return Feeds(
        *(received.filter(F.col("feed") == f).select(f"{f}.*") for f in Feeds._fields)
    )


class FeedIngest(StreamJob):
    """Incrementally updates a warehouse to match a full load of all rows received so far.

    Raw rows are retained because any of them may be linked later: its game may still be incomplete,
    or its club may turn out to play twice that day. Each batch recomputes the matches and match
    mappings of the affected leagues and seasons, and writes those that changed. Child tables receive
    the batch's rows joined to all mappings, plus earlier rows joined to new mappings. If a match loses
    a mapping, e.g. when its game is redelivered with another spelling, its child rows are relinked.
    """

    def __init__(self, feeds: Feeds, rules: Rules, folder: str):
        packed = {
            name: feed.select("league", "season", F.struct("*").alias(name))
            for name, feed in feeds._asdict().items()
        }
        stream = union_with_tag(packed, "feed")
        super().__init__(stream, folder)
        self.warehouse = Warehouse(self.spark, f"{folder}/warehouse").create()
        received_schema = schemas.columns(stream.schema, batch=LONG)
        league_sorted_table = partial(Table, self.spark, sorted_by=["league"])
        self.received = league_sorted_table(
            f"{folder}/received", received_schema
        ).create()
        self.routes = {
            child: league_sorted_table(f"{folder}/routes/{child}", schema).create()
            for child, schema in _MATCH_MAP_SCHEMAS.items()
        }
        self._rules = rules

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.received.append(
            batch_df.withColumn("batch", F.lit(batch_id).cast(LONG)), batch_id
        )
        scope = _Scope.of(self._arrived(batch_id))
        match_feed = _unpack_feeds(scope.read(self.received)).match_feed
        valid = valid_games(deduplicate_games(match_feed))
        games = materialize(with_club_keys(valid, self._rules.aliases))
        matches = self._with_ids(deduplicate_by_match_key(games), scope)
        target_matches, _ = in_parallel(
            self.spark,
            lambda: linking.select_target_matches(games, matches),
            lambda: scope.align(self.warehouse.matches, matches, ["id"], batch_id),
        )
        match_maps = {
            "player_stats": linking.build_game_routes(games, target_matches),
            "lineups": linking.build_sheet_match_map(
                target_matches, self._rules.overrides
            ),
        }
        updates = (
            partial(self._update, *item, scope, batch_id) for item in match_maps.items()
        )
        in_parallel(self.spark, *updates)

    def result(self) -> DataFrame:
        return self.warehouse.totals()

    def catch_up(self) -> DataFrame:
        totals = super().catch_up()
        self.quarantine_invalid()
        return totals

    def quarantine_invalid(self) -> None:
        """Quarantine the rows that are currently invalid. They still load if their game arrives later.

        Each side output records the last version of the received table it processed, so only the
        leagues and seasons with new rows since then are revalidated.
        """
        outputs = {
            feed: self.warehouse.side_output(f"rejected_{feed}")
            for feed in Feeds._fields
        }
        last_validated = min(output.last_batch() for output in outputs.values())
        pending_folders = [
            folder
            for folder in self.received.folders()
            if folder.version > last_validated
        ]
        if not pending_folders:
            return
        scope = _Scope.of(self.received.scan(pending_folders))
        feeds = _unpack_feeds(scope.read(self.received))

        def replace_rejects(feed: str, df: DataFrame) -> None:
            if not outputs[feed].has_batch(pending_folders[-1].version):
                scope.clear(outputs[feed])
                outputs[feed].append(df, pending_folders[-1].version)

        with temporary_steps(self.spark):
            games = materialize(deduplicate_games(feeds.match_feed))
            reject_candidates = player_reject_candidates(feeds.player_feed, games)
            rejects = rejected_rows(
                feeds._replace(player_feed=reject_candidates), games
            )
            in_parallel(
                self.spark,
                *(partial(replace_rejects, *item) for item in rejects.items()),
            )

    def _with_ids(self, matches: DataFrame, scope: _Scope) -> DataFrame:
        """Reuse the ids of stored games and allocate new ids for the rest."""
        existing = scope.read(self.warehouse.matches).select(*GAME_KEY, "id")
        allocator = IdAllocator(self.warehouse.highest_ids()["matches"])
        new_matches = allocator.number(
            matches.join(existing, GAME_KEY, "left_anti"), LOAD_ORDER
        )
        return reassign_ids_in_load_order(
            matches.join(existing, GAME_KEY).unionByName(new_matches)
        )

    def _arrived(self, batch_id: int) -> DataFrame:
        """Read the raw rows of the current batch, which can only be in the latest write."""
        folders = self.received.folders()
        latest = [folder for folder in folders if folder.version == folders[-1].version]
        return self.received.scan(latest).filter(F.col("batch") == batch_id)

    def _update(
        self, child: str, match_map: DataFrame, scope: _Scope, batch_id: int
    ) -> None:
        """Apply the match mappings to a child table, then record them as applied."""
        table = self.warehouse.children[child]
        map_table = self.routes[child]
        match_map = materialize(match_map.select(map_table.schema.names))
        if not table.has_batch(batch_id):
            link_inputs = [(_unpack_feeds(self._arrived(batch_id)), match_map)]
            if batch_id > 0:
                pending_map = self._release(
                    table, scope, scope.read(map_table), match_map
                )
                earlier_rows = scope.read(self.received).filter(
                    F.col("batch") < batch_id
                )
                link_inputs += (
                    []
                    if pending_map.isEmpty()
                    else [(_unpack_feeds(earlier_rows), pending_map)]
                )
            allocator = IdAllocator(table.highest_ids().get("id", ()))
            mapped_dfs = [self._route(child, *args, allocator) for args in link_inputs]
            table.append(
                linking.filter_linked(reduce(DataFrame.unionByName, mapped_dfs)),
                batch_id,
            )
        scope.align(map_table, match_map, match_map.columns, batch_id)

    @staticmethod
    def _release(
        table: Table, scope: _Scope, previous_map: DataFrame, current_map: DataFrame
    ) -> DataFrame:
        """Delete the child rows of matches that lost a mapping, and return the mappings left to apply."""
        stale = materialize(
            previous_map.subtract(current_map).select("season", "match_id")
        )
        table.delete(stale, scope.seasons)
        applied_map = previous_map.join(stale, stale.columns, "left_anti")
        return materialize(
            current_map.join(applied_map, current_map.columns, "left_anti")
        )

    def _route(
        self, child: str, feeds: Feeds, match_map: DataFrame, allocator: IdAllocator
    ) -> DataFrame:
        if child == "player_stats":
            return linking.route_player_rows(feeds.player_feed, match_map, allocator)
        map_with_aliases = linking.with_team_spellings(match_map, self._rules.aliases)
        return linking.route_lineup_rows(feeds.lineup_feed, map_with_aliases, allocator)
