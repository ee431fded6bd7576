"""Load the feeds into a warehouse.

A load validates its input, stages the new rows of all tables and checks that their ids are unique.
Only then does it publish matches, player rows and lineup rows, in that order, so a failure at any
point leaves no orphaned child rows.

The player and lineup feeds are by far the largest inputs, so each is joined to its routes once and
written once. The same write also outputs the few unmatched rows.
"""

import enum
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Feeds, Rules, Seasons
from touchline.operators import linking
from touchline.operators.clubs import with_club_keys
from touchline.operators.games import (
    LOAD_ORDER,
    deduplicate_games,
    deduplicate_by_match_key,
    valid_games,
)
from touchline.operators.ids import (
    BLOCK_SIZE,
    IdAllocator,
    home_block,
    require_unique_ids,
)
from touchline.operators.validation import (
    summarize_rejects,
    rejected_lineup_rows,
    rejected_match_rows,
    rejected_player_rows,
    rejected_rows,
)
from touchline.runtime import (
    broadcast_if_small,
    in_parallel,
    materialize,
    temporary_steps,
)
from touchline.schemas import CANONICAL_KEY, MATCH_KEY
from touchline.sources.table import Folder, Table
from touchline.warehouse.store import Warehouse


class Mode(enum.StrEnum):
    """How a load handles rows that already exist in the warehouse."""

    RESUME = "resume"
    """Insert new matches, and child rows only for matches that have none. Idempotent."""

    APPEND = "append"
    """Insert new matches and all child rows. Rerunning duplicates the child rows."""

    REPLACE = "replace"
    """Overwrite the given seasons to pick up corrected data."""


class RejectedRowsError(ValueError):
    """Raised when a strict load finds invalid rows. The warehouse is left unchanged."""


def load_seasons(
    warehouse: Warehouse,
    feeds: Feeds,
    rules: Rules,
    seasons: Seasons = None,
    *,
    reset: bool = False,
    mode: Mode = Mode.RESUME,
    strict: bool = False,
    ids_after: Mapping[str, Sequence[int]] | None = None,
    games: DataFrame | None = None,
) -> None:
    """Clean, link and load the given seasons of the feeds, by default all of them.

    Rejected rows go to the warehouse's side outputs, which reflect the latest load of each season.
    With ``strict``, they fail the load before any write. ``reset`` truncates the warehouse once the
    new rows are staged. New ids start after ``ids_after`` if given, or else after the highest
    existing ids. Pass ``games`` to reuse precomputed ``keyed_games`` for these seasons.
    """
    spark, feeds, mode = warehouse.spark, feeds.of_seasons(seasons), Mode(mode)
    if mode is Mode.REPLACE and seasons is None:
        raise ValueError(
            "name the seasons to replace, so that a stray feed row cannot wipe one"
        )
    with temporary_steps(spark):
        rules = Rules(
            *in_parallel(spark, *(partial(broadcast_if_small, rule) for rule in rules))
        )
        games, seasons = in_parallel(
            spark,
            lambda: (
                keyed_games(feeds.match_feed, rules.aliases) if games is None else games
            ),
            lambda: _collect_seasons(feeds) if seasons is None else list(seasons),
        )
        if strict:
            _raise_on_rejects(rejected_rows(feeds, games))

        warehouse.create()
        if ids_after is None:
            ids_after = {} if reset else warehouse.highest_ids()
        load = _Load(warehouse, rules, games, seasons, mode, reset, ids_after)
        load.stage(feeds)
        load.publish()


def keyed_games(match_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deduplicate the feed's games, add canonical club keys and materialize the result."""
    return materialize(with_club_keys(deduplicate_games(match_feed), aliases))


def quarantine_rejects(
    warehouse: Warehouse, rejects: Mapping[str, DataFrame], seasons: Seasons = None
) -> None:
    """Overwrite the given seasons in each feed's quarantine table with its rejected rows."""
    writes = [
        partial(warehouse.set_aside, f"rejected_{feed_name}", df, seasons)
        for feed_name, df in rejects.items()
    ]
    in_parallel(warehouse.spark, *writes)


def _collect_seasons(feeds: Feeds) -> list[str]:
    seasons_df = reduce(
        DataFrame.union, (df.select("season") for df in feeds.delivered().values())
    )
    return sorted(season for (season,) in seasons_df.distinct().collect())


def _raise_on_rejects(rejects: dict[str, DataFrame]) -> None:
    counts = summarize_rejects(rejects).groupBy("feed", "reason").count().collect()
    if counts:
        details = ", ".join(
            f"{feed} {reason}: {count}" for feed, reason, count in sorted(counts)
        )
        raise RejectedRowsError(
            f"the feeds have rows that cannot be loaded ({details})"
        )


@dataclass
class _Load:
    """Stages and publishes the new rows of a single load."""

    warehouse: Warehouse
    rules: Rules
    games: DataFrame
    seasons: list[str]
    mode: Mode
    reset: bool
    ids_after: Mapping[str, Sequence[int]]
    staged: dict[str, list[Folder]] = field(default_factory=dict)

    def stage(self, feeds: Feeds) -> None:
        """Stage matches with new keys, and the child rows of the provided feeds."""
        valid_df = valid_games(self.games)
        overwrite = self.reset or self.mode is Mode.REPLACE
        existing_df = self.warehouse.matches.read(
            [] if overwrite else self.seasons, traced=True
        )
        self._at_once(
            lambda: self._stage_tables(feeds, valid_df, existing_df),
            lambda: self._reject(
                "match_feed", rejected_match_rows(feeds.match_feed, self.games)
            ),
        )

    def publish(self) -> None:
        """Publish the staged rows, parent table first."""
        replaced_seasons = self.seasons if self.mode is Mode.REPLACE else []
        if self.reset:
            self.warehouse.reset(confirm=True)
        elif replaced_seasons:
            self._clear_children()
        self.warehouse.matches.publish(self.staged["matches"], replaced_seasons)
        for name, table in self.warehouse.children.items():
            table.publish(self.staged.get(name, []))

    def _stage_tables(
        self, feeds: Feeds, valid_df: DataFrame, existing_df: DataFrame
    ) -> None:
        table = self.warehouse.matches
        new_df = deduplicate_by_match_key(valid_df).join(
            existing_df, MATCH_KEY, "left_anti"
        )
        allocator = IdAllocator(
            self.ids_after.get("matches", ()),
            above=self._rival_ids(existing_df, new_df),
        )
        self.staged["matches"] = table.stage(allocator.number(new_df, LOAD_ORDER))
        matches = existing_df.union(
            table.scan(self.staged["matches"]).select(existing_df.columns)
        )
        self._at_once(
            lambda: self._verify("matches"),
            lambda: self._stage_children(feeds, valid_df, matches),
        )

    def _rival_ids(self, existing_df: DataFrame, new_df: DataFrame) -> dict[str, int]:
        """Return, per season, the highest existing id that shares a canonical key with a new match.

        Child rows link to a game's highest id, so a new spelling of the game must exceed it. Only
        ids beyond a season's block can conflict.
        """
        first_block = min(map(home_block, self.seasons), default=0)
        high_id_df = existing_df.filter(F.col("id") >= (first_block + 1) * BLOCK_SIZE)
        if high_id_df.isEmpty():
            return {}
        conflicts = with_club_keys(high_id_df, self.rules.aliases).join(
            new_df, CANONICAL_KEY, "left_semi"
        )
        return dict(conflicts.groupBy("season").max("id").collect())

    def _stage_children(
        self, feeds: Feeds, valid_df: DataFrame, matches: DataFrame
    ) -> None:
        steps = []
        if feeds.player_feed is not None:
            steps.append(partial(self._stage_player_stats, feeds.player_feed, valid_df))
        if feeds.lineup_feed is not None:
            steps.append(partial(self._stage_lineups, feeds.lineup_feed))
        if steps:
            target_matches = linking.select_target_matches(
                valid_df, with_club_keys(matches, self.rules.aliases)
            )
            self._at_once(*(partial(step, target_matches) for step in steps))

    def _stage_player_stats(
        self, feed: DataFrame, valid_df: DataFrame, target_matches: DataFrame
    ) -> None:
        routes = self._settled(
            "player_stats",
            linking.build_game_routes(valid_df, target_matches),
            target_matches,
        )
        unmatched_df = self._stage_routed(
            "player_stats", linking.route_player_rows, feed, routes
        )
        self._at_once(
            lambda: self._verify("player_stats"),
            lambda: self._reject(
                "player_feed", rejected_player_rows(unmatched_df, self.games)
            ),
        )

    def _stage_lineups(self, feed: DataFrame, target_matches: DataFrame) -> None:
        aliases, overrides = self.rules
        routes = linking.build_sheet_match_map(target_matches, overrides)
        routes = self._settled(
            "lineups", linking.with_team_spellings(routes, aliases), target_matches
        )
        unmatched_df = self._stage_routed(
            "lineups", linking.route_lineup_rows, feed, routes
        )
        self._at_once(
            lambda: self._verify("lineups"),
            lambda: self._reject("lineup_feed", rejected_lineup_rows(unmatched_df)),
            lambda: self._keep_unlinked(
                linking.linkable_lineups(unmatched_df, aliases), target_matches
            ),
        )

    def _settled(
        self, name: str, routes: DataFrame, target_matches: DataFrame
    ) -> DataFrame:
        """When resuming, flag routes as ``covered`` if their match already has child rows."""
        table = self.warehouse.children[name]
        if self.mode is not Mode.RESUME or self.reset or not table.folders():
            return routes
        # Rows may be in any season partition, but ids cluster by season, so the range prunes files.
        min_id, max_id = target_matches.agg(
            F.min("match_id"), F.max("match_id")
        ).first()
        df = table.read(traced=True).filter(
            F.col("match_id").between(F.lit(min_id), F.lit(max_id))
        )
        covered_df = df.select("match_id", F.lit(True).alias("covered")).distinct()
        return materialize(routes.join(covered_df, "match_id", "left"))

    def _stage_routed(
        self,
        name: str,
        route_fn: Callable[..., DataFrame],
        feed: DataFrame,
        routes: DataFrame,
    ) -> DataFrame:
        """Stage the linked rows of a child table, and return the unmatched feed rows."""
        table = self.warehouse.children[name]
        df = route_fn(feed, routes, IdAllocator(self.ids_after.get(name, ())))
        self.staged[name], unmatched_df = table.stage_except(
            df, linking.UNLINKED, self.seasons
        )
        return unmatched_df

    def _verify(self, name: str) -> None:
        require_unique_ids(self.warehouse.tables[name].scan(self.staged[name]), name)

    def _reject(self, feed_name: str, df: DataFrame) -> None:
        quarantine_rejects(self.warehouse, {feed_name: df}, self.seasons)

    def _keep_unlinked(self, df: DataFrame, target_matches: DataFrame) -> None:
        unlinked_df = linking.with_unlinked_reason(
            df, linking.explode_match_teams(target_matches)
        )
        self.warehouse.set_aside("unlinked_lineups", unlinked_df, self.seasons)

    def _at_once(self, *steps: Callable[[], None]) -> None:
        in_parallel(self.warehouse.spark, *steps)

    def _clear_children(self) -> None:
        """Delete the seasons' child rows, and any other rows that reference their matches."""
        match_ids = self.warehouse.matches.read(self.seasons).select(
            F.col("id").alias("match_id")
        )

        def delete_child_rows(table: Table) -> None:
            table.publish([], replacing=self.seasons)
            table.delete(match_ids)

        tables = self.warehouse.children.values()
        in_parallel(
            self.warehouse.spark,
            *(partial(delete_child_rows, table) for table in tables),
        )
