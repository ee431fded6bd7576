"""Streaming jobs. Each runs until it has processed all available files in its feeds."""

from pyspark.sql import DataFrame, SparkSession

from touchline.bundles import Feeds
from touchline.plans.workspace import new_output_folder
from touchline.sources.dataset import FILES_PER_BATCH, Dataset
from touchline.sources.deliveries import MixedTypesError
from touchline.streaming import monitors
from touchline.streaming.coverage import LineupCoverage
from touchline.streaming.fixtures import FixtureUpserts
from touchline.streaming.ingest import FeedIngest
from touchline.streaming.relay import PlayerFeedRelay
from touchline.streaming.results import LiveStandings, NewMatches


def _player_stream(data: Dataset) -> DataFrame:
    """The player files so far as a stream. Only files of several types need the relay's copy."""
    try:
        return data.stream("player_feed")
    except MixedTypesError:
        relay_dir = new_output_folder(data.spark, "relay")
    relay = PlayerFeedRelay(data.spark, data.path("player_feed"), relay_dir)
    relay.catch_up()
    return relay.stream()


def stream_ingest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds into an empty warehouse and return its control totals."""
    data = Dataset(spark, data_dir)
    feeds = Feeds(
        data.stream("match_feed"), _player_stream(data), data.stream("lineup_feed")
    )
    return FeedIngest(
        feeds, data.rules(), new_output_folder(spark, "ingest")
    ).catch_up()


def stream_new_matches(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Emit each finished match once, skipping matches that are already stored."""
    data = Dataset(spark, data_dir)
    output_dir = new_output_folder(spark, "new-matches")
    feed = data.stream("match_feed", files_per_batch)
    landing_dir = data.path("match_feed")
    return NewMatches(
        feed, data.read("stored_matches"), output_dir, landing_dir
    ).catch_up()


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live standings from incoming results, deduplicated by game."""
    feed = Dataset(spark, data_dir).stream("match_feed")
    return LiveStandings(feed, new_output_folder(spark, "standings")).catch_up()


def stream_lineup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lineup rows received for each side of every game."""
    data = Dataset(spark, data_dir)
    feeds = map(data.stream, ("match_feed", "lineup_feed"))
    return LineupCoverage(
        *feeds, data.rules(), new_output_folder(spark, "coverage")
    ).catch_up()


def stream_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running player totals for the finishing and build-up leaderboards."""
    feed = _player_stream(Dataset(spark, data_dir))
    return monitors.player_totals(
        feed, new_output_folder(spark, "player-totals")
    ).catch_up()


def stream_latest_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest row for each player in a lineup, deduplicating redelivered games."""
    feed = Dataset(spark, data_dir).stream("lineup_feed")
    return monitors.latest_lineups(
        feed, new_output_folder(spark, "latest-lineups")
    ).catch_up()


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily volume, late rows and invalid game labels in the lineup feed."""
    feed = Dataset(spark, data_dir).stream("lineup_feed")
    return monitors.feed_lateness(
        feed, new_output_folder(spark, "feed-lateness")
    ).catch_up()


def stream_fixture_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each fixture's current and previous status, handling out-of-order snapshots."""
    feed = Dataset(spark, data_dir).stream("fixture_feed")
    return FixtureUpserts(feed, new_output_folder(spark, "fixtures")).catch_up()
