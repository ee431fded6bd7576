"""Jobs that read, validate and profile the raw feeds before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import Seasons
from touchline.operators import (
    feed_profile,
    games,
    link_repair,
    linking,
    player_files,
    validation,
)
from touchline.operators.headers import HEADER_SYNONYMS, resolve_source_headers
from touchline.operators.news_links import link_articles
from touchline.operators.stacking import union_with_tag
from touchline.plans.workspace import create_empty_warehouse, new_output_folder
from touchline.runtime import in_parallel, materialize
from touchline.sources import landing
from touchline.sources.dataset import Dataset
from touchline.warehouse import fixtures
from touchline.warehouse.backfill import quarantine_lines
from touchline.warehouse.loading import quarantine_rejects


def _build_sheet_match_map(data: Dataset) -> DataFrame:
    rules = data.rules()
    matches = games.derive_target_matches(data.read("match_feed"), rules.aliases)
    return linking.build_sheet_match_map(matches, rules.overrides)


def _materialize_match_map_and_sheets(data: Dataset) -> list[DataFrame]:
    sheets = linking.team_sheets(data.read("lineup_feed"), data.read("team_aliases"))
    match_map = _build_sheet_match_map(data)
    return in_parallel(
        data.spark, lambda: materialize(match_map), lambda: materialize(sheets)
    )


def scan_match_feed(
    spark: SparkSession, data_dir: str, seasons: Seasons = None
) -> DataFrame:
    """Write the match feed to JSON Lines landing files and read it with its declared schema."""
    landing_dir = new_output_folder(spark, "match-files")
    bad_records_dir = new_output_folder(spark, "unreadable")
    landing.write_landing_files(
        Dataset(spark, data_dir).read("match_feed"), landing_dir, "json"
    )
    df = landing.read_landing_files(
        spark, landing_dir, "json", schemas.MATCH_FEED, seasons, bad_records_dir
    )
    return df.drop("fetched_at")


def scan_lineup_feed(
    spark: SparkSession, data_dir: str, seasons: Seasons = None
) -> DataFrame:
    """Round-trip the lineup feed through CSV and cast its dates, starter flags and counts."""
    landing_dir = new_output_folder(spark, "lineup-files")
    landing.write_landing_files(
        Dataset(spark, data_dir).read("lineup_feed"), landing_dir, "csv"
    )
    df = landing.read_landing_files(
        spark, landing_dir, "csv", schemas.LINEUP_FEED, seasons
    )
    output_cols = ["game", "game_date", "team", "player", "position", "is_starter"]
    typed_df = linking.cast_lineup_columns(linking.with_game_date(df))
    return typed_df.select(
        "src_order", *schemas.LEAGUE_SEASON, *output_cols, *schemas.LINEUP_COUNTS
    )


def scan_player_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all player feed rows with standardized column names and cleaned numeric values."""
    typed_df = linking.cast_player_feed(Dataset(spark, data_dir).read("player_feed"))
    return typed_df.select("src_order", *schemas.GAME_KEY, *HEADER_SYNONYMS)


def scan_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse player files with varying headers into one table, quarantining bad files and lines."""
    lines = materialize(
        player_files.parse_files(Dataset(spark, data_dir).read("player_files"))
    )
    quarantine_lines(create_empty_warehouse(spark), lines)
    return lines.filter(F.isnull("reason")).select(
        "file_id", "line_no", "game_id", *HEADER_SYNONYMS
    )


def dedupe_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the match feed by game, taking the first non-null value of each field."""
    return games.deduplicate_games(Dataset(spark, data_dir).read("match_feed")).drop(
        "src_order"
    )


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows that would fail a load and return them with their rejection reasons."""
    feeds = Dataset(spark, data_dir).feeds()
    warehouse = create_empty_warehouse(spark)
    rejects = validation.rejected_rows(
        feeds, materialize(games.deduplicate_games(feeds.match_feed))
    )
    quarantine_rejects(warehouse, rejects)
    quarantined = {
        feed: warehouse.side_output(f"rejected_{feed}").read() for feed in rejects
    }
    return validation.summarize_rejects(quarantined)


def canonicalize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each club spelling to its canonical name and flag whether it is in the match feed."""
    data = Dataset(spark, data_dir)
    return feed_profile.club_spellings(data.feeds(), data.read("team_aliases"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how player file headers map to standard columns, and which columns are missing."""
    return player_files.header_drift(Dataset(spark, data_dir).read("player_files"))


def count_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw counts the lenient integer cast truncates or silently coerces to zero."""
    data = Dataset(spark, data_dir)
    headers = resolve_source_headers(schemas.PLAYER_FEED.names)
    count_cols = {
        "player_feed": [headers[name] for name in schemas.PLAYER_COUNTS],
        "lineup_feed": schemas.LINEUP_COUNTS,
    }
    reports = {
        feed: feed_profile.profile_count_coercion(data.read(feed), count_cols[feed])
        for feed in count_cols
    }
    return union_with_tag(reports, "feed")


def first_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw result of each league season's first game in the feed, as a spot check."""
    return feed_profile.first_games(
        Dataset(spark, data_dir).read("match_feed").drop("fetched_at")
    )


def first_game_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw player rows of each league season's first game, as a spot check."""
    data = Dataset(spark, data_dir)
    return feed_profile.first_game_players(
        data.read("match_feed"), data.read("player_feed")
    )


def first_game_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check the lineup rows of each league season's first game, matched on raw team names."""
    data = Dataset(spark, data_dir)
    return feed_profile.first_game_lineups(
        data.read("match_feed"), data.read("lineup_feed")
    )


def starting_eleven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eleven starters in the lineup feed for each club and season."""
    return feed_profile.first_starters(Dataset(spark, data_dir).read("lineup_feed"))


def approx_season_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct game and player counts per league season, per league and overall."""
    return feed_profile.approximate_volume(Dataset(spark, data_dir).read("player_feed"))


def heavy_game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that account for at least 1% of the lineup feed due to repeated fetches."""
    return feed_profile.find_heavy_hitter_games(
        Dataset(spark, data_dir).read("lineup_feed")
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored matches with later provider score corrections, which only a reload applies."""
    data = Dataset(spark, data_dir)
    return games.find_ignored_corrections(
        data.read("match_feed"), data.read("stored_matches")
    )


def unmatched_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineup rows that a load cannot link to a match, with the reason for each."""
    data = Dataset(spark, data_dir)
    aliases = data.read("team_aliases")
    match_map = materialize(
        linking.with_team_spellings(_build_sheet_match_map(data), aliases)
    )
    output_cols = [
        "src_order",
        *schemas.LEAGUE_SEASON,
        "game_date",
        "team",
        "player",
        "reason",
    ]
    return linking.unlinked_feed_lineups(
        data.read("lineup_feed"), aliases, match_map
    ).select(output_cols)


def link_rescheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lineup rows that each date override links to its game, per allowed date."""
    return link_repair.override_effects(
        *_materialize_match_map_and_sheets(Dataset(spark, data_dir))
    )


def suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for unknown club spellings, using dates when a known club has no lineup."""
    match_map, sheets = _materialize_match_map_and_sheets(Dataset(spark, data_dir))
    return link_repair.suggest_aliases(
        match_map, sheets, link_repair.sides_with_lineups(match_map, sheets)
    )


def suggest_date_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest date overrides for matches whose missing lineups are dated a day earlier or later."""
    match_map, sheets = _materialize_match_map_and_sheets(Dataset(spark, data_dir))
    covered_sides = link_repair.sides_with_lineups(match_map, sheets)
    return link_repair.override_suggestions(match_map, sheets, covered_sides)


def link_news_to_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each news article to the match it covers, or give the reason it is unmatched."""
    inputs = map(
        Dataset(spark, data_dir).read, ("news_feed", "match_feed", "team_aliases")
    )
    return link_articles(*inputs)


def fixture_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract goal and card events from the latest payload of each fixture."""
    snapshots = Dataset(spark, data_dir).read("fixture_feed")
    return fixtures.explode_payload_events(fixtures.latest_snapshots(snapshots))
