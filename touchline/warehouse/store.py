"""Warehouse tables stored under a single root directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.bundles import Seasons, Tables
from touchline.operators.ids import max_ids_per_block
from touchline.operators.totals import season_totals
from touchline.runtime import TASK_SETTINGS, apply_defaults, in_parallel
from touchline.schemas import DATE, INT, LONG, TEXT
from touchline.sources.dataset import Dataset
from touchline.sources.table import Table
from touchline.warehouse.indexes import Lookup
from touchline.warehouse.tables import IndexedTable, MetricTable

# Default lookup indexes, as a mapping of indexed column to table name.
LOOKUPS = {"season": "matches", "date": "matches", "player_name": "player_stats"}

_REJECTED_LINES_SCHEMA = schemas.columns(
    file_id=LONG,
    league=TEXT,
    season=TEXT,
    game_id=LONG,
    line_no=INT,
    text=TEXT,
    reason=TEXT,
)

# Schemas of the audit tables that record removed rows, rejected rows and job decisions.
SIDE_OUTPUTS = {
    "rejected_match_feed": schemas.columns(schemas.MATCH_FEED, reason=TEXT),
    "rejected_player_feed": schemas.columns(schemas.PLAYER_FEED, reason=TEXT),
    "rejected_lineup_feed": schemas.columns(schemas.LINEUP_FEED, reason=TEXT),
    "rejected_fixture_feed": schemas.columns(schemas.FIXTURE_FEED, reason=TEXT),
    "rejected_news_feed": schemas.columns(schemas.NEWS_FEED, reason=TEXT),
    "rejected_player_files": _REJECTED_LINES_SCHEMA,
    **{
        f"rejected_dump_{name}": schemas.columns(
            schemas.INPUT_TABLES[f"dump_{name}"], reason=TEXT
        )
        for name in Tables._fields
    },
    "unlinked_lineups": schemas.columns(
        schemas.LINEUP_FEED, spelling=TEXT, game_date=DATE, reason=TEXT
    ),
    "removed_player_stats": schemas.PLAYER_STATS,
    "removed_lineups": schemas.LINEUPS,
    "merged_matches": schemas.columns(schemas.MATCHES, survivor_id=LONG),
    "rejected_deliveries": schemas.columns(
        schemas.PLAYER_FEED, source_file=TEXT, run_no=INT, reason=TEXT
    ),
    "taken_deliveries": schemas.columns(
        source_file=TEXT, run_no=INT, rows_loaded=LONG, rows_rejected=LONG
    ),
    "accepted_aliases": schemas.columns(
        league=TEXT,
        season=TEXT,
        spelling=TEXT,
        suggestion=TEXT,
        days=LONG,
        shared_days=LONG,
    ),
    "accepted_lineup_days": schemas.columns(
        league=TEXT,
        season=TEXT,
        date=DATE,
        home_team=TEXT,
        away_team=TEXT,
        lineup_date=DATE,
    ),
}


class Warehouse:
    """The season-partitioned match, player stats and lineup tables, plus their side outputs."""

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark, TASK_SETTINGS)
        self.spark = spark
        self.root = root
        date_sort_cols = ["league", "date"]
        match_sort_cols = ["league", "match_id"]
        lineage = {"src_order": LONG}
        match_lineage = lineage | {"game_id": LONG}
        stats_lineage = lineage | {"source_file": TEXT}
        table = partial(IndexedTable, spark)
        self.matches = table(
            f"{root}/matches", schemas.MATCHES, match_lineage, date_sort_cols
        )
        self.player_stats = table(
            f"{root}/player_stats", schemas.PLAYER_STATS, stats_lineage, match_sort_cols
        )
        self.lineups = table(
            f"{root}/lineups", schemas.LINEUPS, lineage, match_sort_cols
        )
        self.children = {"player_stats": self.player_stats, "lineups": self.lineups}
        self.tables = {"matches": self.matches, **self.children}

    def create(self) -> "Warehouse":
        """Create any tables that do not exist yet."""
        for table in self.tables.values():
            table.create()
        return self

    def reset(self, *, confirm: bool = False) -> None:
        """Drop all three tables, child tables first, and recreate them empty."""
        if not confirm:
            raise ValueError(
                f"resetting empties the warehouse at {self.root}; pass confirm=True"
            )
        for table in reversed(self.tables.values()):
            table.drop()
        self.create()

    def adopt(
        self, dataset: Dataset, table_names: tuple[str, ...] = Tables._fields
    ) -> "Warehouse":
        """Bootstrap from a dataset's stored tables without copying or modifying their files."""
        self.create()
        for name in table_names:
            self.tables[name].attach(dataset.path(f"stored_{name}"))
        return self

    def read(self, seasons: Seasons = None, *, traced: bool = False) -> Tables:
        """Read the current snapshot of each of the three tables."""
        return Tables(
            *(table.read(seasons, traced=traced) for table in self.tables.values())
        )

    def totals(self, seasons: Seasons = None) -> DataFrame:
        """Compute the current control totals per league and season."""
        return season_totals(self.read(seasons, traced=True))

    def create_lookups(self) -> dict[str, Lookup]:
        """Create any missing ``LOOKUPS`` indexes. Subsequent writes keep them up to date."""
        tasks = (
            partial(self.tables[name].create_lookup, col)
            for col, name in LOOKUPS.items()
        )
        return dict(zip(LOOKUPS, in_parallel(self.spark, *tasks), strict=True))

    def highest_ids(self) -> dict[str, list[int]]:
        """Return the maximum ID in use per ID block for each table.

        A match ID counts as in use while a child row references it, even if the match was deleted.
        """
        results = in_parallel(
            self.spark, *(table.highest_ids for table in self.tables.values())
        )
        max_ids = {name: ids.get("id", []) for name, ids in zip(self.tables, results)}
        referenced_ids = [
            match_id for ids in results for match_id in ids.get("match_id", [])
        ]
        return max_ids | {
            "matches": max_ids_per_block(max_ids["matches"] + referenced_ids)
        }

    def side_output(self, name: str) -> Table:
        """Return the named ``SIDE_OUTPUTS`` table, creating it empty if it does not exist."""
        return MetricTable(
            self.spark, f"{self.root}/{name}", SIDE_OUTPUTS[name]
        ).create()

    def set_aside(self, name: str, df: DataFrame, seasons: Seasons) -> None:
        """Overwrite the given seasons of a side output, preserving the schema of ``df``."""
        Table(self.spark, f"{self.root}/{name}", df.schema).create().replace(
            df, seasons
        )

    def add_aside(self, name: str, df: DataFrame, key_cols: list[str]) -> None:
        """Append rows to a side output, skipping any that match an existing row on ``key_cols``."""
        table = self.side_output(name)
        table.append(df.join(table.read().select(key_cols), key_cols, "left_anti"))
