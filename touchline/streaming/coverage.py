"""Streaming lineup coverage per game, computed from the match and lineup feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import Rules
from touchline.functions.numbers import total
from touchline.operators.clubs import with_canonical_name, with_club_keys
from touchline.operators.linking import SHEET_KEY, build_sheet_match_map, with_game_date
from touchline.runtime import in_parallel, materialize
from touchline.schemas import CANONICAL_KEY, DATE, LEAGUE_SEASON, LONG, TEXT
from touchline.sources.table import KeyedTable, Table
from touchline.streaming.job import StreamJob, collect_seasons

_GAME_SCHEMA = schemas.columns(
    league=TEXT, season=TEXT, date=DATE, home_key=TEXT, away_key=TEXT
)
_MATCH_MAP_SCHEMA = schemas.columns(_GAME_SCHEMA, team=TEXT, game_date=DATE)
_SHEETS_SCHEMA = schemas.columns(
    league=TEXT, season=TEXT, team=TEXT, game_date=DATE, lineup_rows=LONG
)
_COVERAGE_SCHEMA = schemas.columns(_GAME_SCHEMA, home_rows=LONG, away_rows=LONG)


class LineupCoverage(StreamJob):
    """Maintains home and away lineup row counts per game, regardless of which feed arrives first.

    A stream-stream join would keep every lineup row in state indefinitely. Instead, this job stores
    one count per team sheet and a sheet-to-game mapping, and recounts only the affected games.
    """

    def __init__(
        self, match_feed: DataFrame, lineup_feed: DataFrame, rules: Rules, folder: str
    ):
        match_date = F.col("date").cast("date").alias("date")
        games = match_feed.select(
            *LEAGUE_SEASON, match_date, "home_team", "away_team"
        ).dropna()
        sheets = with_game_date(lineup_feed).select(SHEET_KEY).dropna()
        super().__init__(games.unionByName(sheets, allowMissingColumns=True), folder)
        self.routes = Table(self.spark, f"{folder}/routes", _MATCH_MAP_SCHEMA).create()
        self.sheets = KeyedTable(
            self.spark, f"{folder}/sheets", _SHEETS_SCHEMA, SHEET_KEY
        )
        self.coverage = KeyedTable(
            self.spark, f"{folder}/coverage", _COVERAGE_SCHEMA, CANONICAL_KEY
        )
        self._rules = rules

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = self.as_table(
            batch_df.groupBy(batch_df.columns).agg(F.count("*").alias("lineup_rows"))
        )
        seasons = collect_seasons(counts)
        aliases = self._rules.aliases
        sheets = with_canonical_name(
            counts.filter(F.isnotnull("team")), aliases
        ).select(_SHEETS_SCHEMA.names)
        games = with_club_keys(counts.filter(F.isnull("team")), aliases)
        games = games.select(CANONICAL_KEY).distinct()
        in_parallel(
            self.spark,
            lambda: self._add_games(games, seasons, batch_id),
            lambda: self._add_sheets(sheets, seasons, batch_id),
        )
        match_map = self.routes.read(seasons)
        affected = (
            match_map.join(sheets, SHEET_KEY, "left_semi")
            .select(CANONICAL_KEY)
            .union(games)
        )
        self._recount(
            materialize(match_map.join(affected, CANONICAL_KEY, "left_semi")),
            seasons,
            batch_id,
        )

    def result(self) -> DataFrame:
        renames = {"home_key": "home_team", "away_key": "away_team"}
        return self.coverage.read().withColumnsRenamed(renames)

    def _add_games(self, games: DataFrame, seasons: list[str], batch_id: int) -> None:
        new_games = games.join(self.routes.read(seasons), CANONICAL_KEY, "left_anti")
        self.routes.append(
            build_sheet_match_map(new_games, self._rules.overrides), batch_id
        )

    def _add_sheets(self, sheets: DataFrame, seasons: list[str], batch_id: int) -> None:
        existing = self.sheets.read(seasons, among=sheets.select(SHEET_KEY))
        by_sheet = existing.unionByName(sheets).groupBy(SHEET_KEY)
        self.sheets.upsert(
            by_sheet.agg(F.sum("lineup_rows").alias("lineup_rows")), batch_id
        )

    def _recount(self, match_map: DataFrame, seasons: list[str], batch_id: int) -> None:
        def sum_lineup_rows(venue: str) -> Column:
            row_count = F.when(
                F.col("team") == F.col(f"{venue}_key"), F.col("lineup_rows")
            )
            return total(row_count).alias(f"{venue}_rows")

        sheets = self.sheets.read(seasons, among=match_map.select(SHEET_KEY))
        by_game = match_map.join(sheets, SHEET_KEY, "left").groupBy(CANONICAL_KEY)
        self.coverage.upsert(
            by_game.agg(sum_lineup_rows("home"), sum_lineup_rows("away")), batch_id
        )
