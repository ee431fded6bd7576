"""Jobs that load feeds into a warehouse and read back the results."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import Feeds, Rules, Seasons
from touchline.functions.numbers import metric_total, metric_value, total
from touchline.functions.payloads import get_string_field
from touchline.operators.stacking import union_with_tag
from touchline.plans.workspace import create_seeded_warehouse, create_empty_warehouse
from touchline.runtime import tune_shuffle_partitions
from touchline.schemas import LEAGUE_SEASON, MATCH_KEY
from touchline.sources.dataset import Dataset
from touchline.sources.table import Table, empty_dataframe
from touchline.warehouse import fixtures, news, relinking
from touchline.warehouse.backfill import backfill_players
from touchline.warehouse.loading import Mode, load_seasons
from touchline.warehouse.publishing import load_audited
from touchline.warehouse.requests import LoadRequest, handle_request
from touchline.warehouse.store import Warehouse

NEWS_LOAD_TIME = datetime(2026, 1, 1)
# A declined reset, an unanswered reset prompt (the load still runs), and a confirmed rebuild.
DEFAULT_REQUESTS = (
    LoadRequest(reset=True, answer="n"),
    LoadRequest(reset=True, seasons=["2024"]),
    LoadRequest(reset=True, answer="Y", seasons=["2022", "2023"]),
)


def _metrics_as_doubles(df: DataFrame) -> DataFrame:
    metric_cols = [
        field.name for field in df.schema if field.dataType == schemas.METRIC
    ]
    converted_df = df.withColumns(
        {name: metric_value(df, name) for name in metric_cols}
    )
    return converted_df.drop(*map(schemas.outsized, metric_cols))


def _with_match_key(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Prepend the natural key columns of each row's match.

    A shuffle hash join holds one partition of matches per task and streams ``df`` without sorting.
    """
    matches = warehouse.matches.read().select(F.col("id").alias("match_id"), *MATCH_KEY)
    tune_shuffle_partitions(matches)
    child_df = df.drop(*LEAGUE_SEASON)
    return child_df.join(matches.hint("shuffle_hash"), "match_id").select(
        *MATCH_KEY, *child_df.columns
    )


def _loaded_rows(warehouse: Warehouse, child_table: Table) -> DataFrame:
    """Read a child table with ``src_order`` and the match key as its leading columns."""
    df = _with_match_key(
        warehouse,
        _metrics_as_doubles(child_table.read(traced=True).drop("source_file")),
    )
    return df.select("src_order", *df.drop("src_order").columns)


def _reload(data: Dataset, seasons: Seasons, mode: Mode) -> DataFrame:
    warehouse = create_seeded_warehouse(data)
    load_seasons(warehouse, data.feeds(), data.rules(), seasons, mode=mode)
    return warehouse.totals()


def _player_warehouse(data: Dataset) -> Warehouse:
    warehouse = create_empty_warehouse(data.spark)
    feeds = Feeds(data.read("match_feed"), data.read("player_feed"))
    rules = Rules(
        data.read("team_aliases"), empty_dataframe(data.spark, schemas.DATE_OVERRIDES)
    )
    load_seasons(warehouse, feeds, rules)
    return warehouse


def _lineup_warehouse(data: Dataset) -> Warehouse:
    warehouse = create_empty_warehouse(data.spark)
    feeds = Feeds(data.read("match_feed"), lineup_feed=data.read("lineup_feed"))
    load_seasons(warehouse, feeds, data.rules())
    return warehouse


def ingest_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons: Seasons = None,
    reset: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build a warehouse from the three raw feeds and return its control totals.

    A warehouse created by the job is always reset; a supplied one only if ``reset`` is true.
    """
    data = Dataset(spark, data_dir)
    reset = reset or warehouse is None
    warehouse = warehouse or create_empty_warehouse(spark)
    load_seasons(warehouse, data.feeds(), data.rules(), seasons, reset=reset)
    return warehouse.totals()


def append_seasons(
    spark: SparkSession, data_dir: str, seasons: Seasons = None
) -> DataFrame:
    """Load feeds into the stored tables, keeping existing matches and appending all child rows."""
    return _reload(Dataset(spark, data_dir), seasons, Mode.APPEND)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load of the stored tables without losing or duplicating rows."""
    return _reload(Dataset(spark, data_dir), None, Mode.RESUME)


def replace_season(
    spark: SparkSession, data_dir: str, season: str = "2023"
) -> DataFrame:
    """Reload one stored season, overwriting provisional values with corrected ones."""
    return _reload(Dataset(spark, data_dir), [season], Mode.REPLACE)


def serve_load_requests(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[LoadRequest] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Process load requests in order and return the warehouse row counts after each one."""
    data = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(data)
    feeds = data.feeds()
    rules = data.rules()
    snapshots = []
    for request_no, request in enumerate(requests, 1):
        was_reset = F.lit(
            handle_request(warehouse, feeds, rules, request, Mode.APPEND)
        ).alias("was_reset")
        key_cols = [F.lit(request_no).alias("request_no"), *LEAGUE_SEASON]
        count_cols = ["matches", "player_rows", "lineup_rows"]
        snapshots.append(warehouse.totals().select(*key_cols, was_reset, *count_cols))
    return reduce(DataFrame.union, snapshots)


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match feed into the stored matches. Only inserted rows have a ``game_id``."""
    data = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark).adopt(data, ("matches",))
    rules = Rules(
        empty_dataframe(spark, schemas.TEAM_ALIASES),
        empty_dataframe(spark, schemas.DATE_OVERRIDES),
    )
    load_seasons(warehouse, Feeds(data.read("match_feed")), rules)
    return _metrics_as_doubles(
        warehouse.matches.read(traced=True).drop("id", "src_order")
    )


def load_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the player feed, and return each loaded row with its match key."""
    warehouse = _player_warehouse(Dataset(spark, data_dir))
    return _loaded_rows(warehouse, warehouse.player_stats).drop("id", "match_id")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that a load assigns to each player row and its match."""
    warehouse = _player_warehouse(Dataset(spark, data_dir))
    player_stats = _loaded_rows(warehouse, warehouse.player_stats)
    return player_stats.select("src_order", *MATCH_KEY, "id", "match_id")


def load_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the lineup feed to matches by date and club, and return the loaded rows."""
    warehouse = _lineup_warehouse(Dataset(spark, data_dir))
    return _loaded_rows(warehouse, warehouse.lineups).drop("id", "match_id")


def repair_lineup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lineups, replay unlinked rows with suggested rules, and report additions per match."""
    data = Dataset(spark, data_dir)
    warehouse = _lineup_warehouse(data)
    rules = data.rules()
    lineups_before = warehouse.lineups.read()
    relinking.accept_suggestions(warehouse, rules)
    relinking.replay_unlinked(warehouse, rules)
    return relinking.gains(warehouse, rules.aliases, lineups_before)


def backfill_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player feed, backfill gaps from files, and return totals per backfilled match."""
    data = Dataset(spark, data_dir)
    warehouse = _player_warehouse(data)
    inputs = map(data.read, ("player_files", "match_feed", "team_aliases"))
    backfilled_matches = backfill_players(warehouse, *inputs)
    player_stats = warehouse.player_stats.read(traced=True)
    backfill_totals = (
        player_stats.join(backfilled_matches, "match_id")
        .groupBy("match_id", "file_id")
        .agg(
            F.count("*").alias("player_rows"),
            total("minutes").alias("minutes"),
            total("goals").alias("goals"),
            metric_total(player_stats, "xg").alias("xg"),
        )
    )
    return _with_match_key(warehouse, backfill_totals).drop("match_id")


def load_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a write-audit-publish load and return the outcome for each league season."""
    data = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    audit_results = load_audited(
        warehouse, data.feeds(), data.rules(), data.read("audit_targets")
    )
    published_counts = (
        union_with_tag(warehouse.read()._asdict(), "table_name")
        .groupBy(LEAGUE_SEASON)
        .count()
    )
    total_matches = F.col("total_matches")
    return audit_results.join(published_counts, LEAGUE_SEASON, "left").select(
        *LEAGUE_SEASON,
        total_matches.alias("matches"),
        (total_matches - F.col("matches_with_stats")).alias("without_stats"),
        (total_matches - F.col("matches_with_lineups")).alias("without_lineups"),
        "passed",
        F.zeroifnull("count").alias("published_rows"),
    )


def upsert_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fixture snapshots and return the current row for each fixture."""
    warehouse = create_empty_warehouse(spark)
    fixtures.upsert_snapshots(warehouse, Dataset(spark, data_dir).read("fixture_feed"))
    output_cols = [
        "date",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "status",
    ]
    league = get_string_field(F.col("raw_json"), "league").alias("league")
    df = fixtures.get_or_create_fixtures_table(warehouse).read()
    return df.select("fixture_id", "src_order", *output_cols, league)


def load_news_articles(
    spark: SparkSession, data_dir: str, load_time: datetime = NEWS_LOAD_TIME
) -> DataFrame:
    """Load the news feed and return the stored article for each URL."""
    warehouse = create_empty_warehouse(spark)
    news.load_articles(warehouse, Dataset(spark, data_dir).read("news_feed"), load_time)
    articles = news.get_or_create_news_table(warehouse).read()
    return articles.select(
        "url",
        "src_order",
        "title",
        "published_date",
        get_string_field(F.col("content_json"), "league").alias("league"),
        F.isnotnull("embedding").alias("has_embedding"),
    )
