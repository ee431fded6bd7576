"""Tests that streams produce the expected result regardless of batching, failures and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.messy import make_messy_tables
from tests.support import (
    Stopped,
    arrow_table,
    assert_same_rows,
    make_df,
    stated,
    stopping_before,
    values,
    write_tables,
)
from touchline.operators.constraints import count_warehouse_violations
from touchline.operators.validation import summarize_rejects
from touchline.plans.streams import stream_new_matches
from touchline.sources.dataset import Dataset
from touchline.streaming import monitors
from touchline.streaming.coverage import LineupCoverage
from touchline.streaming.fixtures import FixtureUpserts
from touchline.streaming.ingest import FeedIngest
from touchline.streaming.results import LiveStandings, NewMatches

TABLES = make_messy_tables(seed=4)
FEEDS = ["match_feed", "player_feed", "lineup_feed", "fixture_feed"]
NUM_BATCHES = 3


class IncrementalFeeds:
    """Writes feeds to a streaming source directory in batches, keeping a full reference copy."""

    def __init__(self, spark, root, in_order=False):
        self.whole = Dataset(spark, write_tables(root / "whole", **TABLES))
        self.live = Dataset(spark, str(root / "live"))
        self.job_folder = str(root / "job")
        self._parts = {}
        for feed in FEEDS:
            (root / "live" / f"{feed}.parquet").mkdir(parents=True)
            table = arrow_table(feed, TABLES[feed])
            batch_ids = random.Random(feed).choices(range(NUM_BATCHES), k=len(table))
            batch_ids = sorted(batch_ids) if in_order else batch_ids
            self._parts[feed] = [
                table.filter([b == n for b in batch_ids]) for n in range(NUM_BATCHES)
            ]

    def deliver(self):
        for feed, batches in self._parts.items():
            pq.write_table(
                batches.pop(0), f"{self.live.path(feed)}/{len(batches)}.parquet"
            )

    def stated(self, job_name):
        return stated(self.whole.folder, job_name)

    def run_with_stops(self, build_job, last_table):
        """Run three batches, injecting failures during the second and just after the third."""
        self.deliver()
        build_job().start().awaitTermination()
        self.deliver()
        with stopping_before(last_table):
            build_job().start().awaitTermination()
        build_job().start().awaitTermination()
        self.deliver()
        failing_job = build_job()
        original_apply = failing_job.apply

        def apply_and_fail(batch_df, batch):
            original_apply(batch_df, batch)
            raise Stopped

        failing_job.apply = apply_and_fail
        with pytest.raises(StreamingQueryException, match="Stopped"):
            failing_job.start().awaitTermination()
        return build_job().catch_up()


@pytest.fixture
def arrivals(spark, tmp_path):
    return IncrementalFeeds(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "build", "feed", "last_table"),
    [
        ("stream_player_totals", monitors.player_totals, "player_feed", "/table"),
        ("stream_latest_lineups", monitors.latest_lineups, "lineup_feed", "/table"),
        ("stream_feed_lateness", monitors.feed_lateness, "lineup_feed", "/table"),
        ("stream_standings", LiveStandings, "match_feed", "/counted"),
        ("stream_fixture_upserts", FixtureUpserts, "fixture_feed", "/progress"),
    ],
)
def test_single_feed_job_handles_out_of_order_rows(
    arrivals, job, build, feed, last_table
):
    stream_df = arrivals.live.stream(feed)
    result_df = arrivals.run_with_stops(
        lambda: build(stream_df, arrivals.job_folder), last_table
    )
    assert_same_rows(result_df, arrivals.stated(job))


def test_new_matches_are_emitted_exactly_once(spark, tmp_path):
    arrivals = IncrementalFeeds(spark, tmp_path, in_order=True)
    inputs = (arrivals.live.stream("match_feed"), arrivals.whole.read("stored_matches"))
    result_df = arrivals.run_with_stops(
        lambda: NewMatches(*inputs, arrivals.job_folder), "/announced"
    )
    assert_same_rows(result_df, arrivals.stated("stream_new_matches"))


def test_lookahead_preserves_feed_order_when_file_mtimes_are_reversed(spark, arrivals):
    source = arrivals.live
    pq.write_table(arrow_table("stored_matches", []), source.path("stored_matches"))
    for mtime, src_order in enumerate([9, 1], 1):
        path = f"{source.path('match_feed')}/{src_order}.parquet"
        pq.write_table(arrow_table("match_feed", [{"src_order": src_order}]), path)
        os.utime(path, (mtime, mtime))
    assert values(
        stream_new_matches(spark, source.folder, files_per_batch=1), "src_order"
    ) == [1]

    inputs = source.stream("match_feed", files_per_batch=1), source.read(
        "stored_matches"
    )
    job_without_lookahead = NewMatches(*inputs, arrivals.job_folder)
    assert values(job_without_lookahead.catch_up(), "src_order") == [9]
    assert values(job_without_lookahead.late.read(), "src_order") == [1]


def test_lookahead_reads_only_unprocessed_files_on_restart(spark, arrivals):
    source = arrivals.live
    stored_df = make_df(spark, "stored_matches")

    def write_feed_file(src_order, mtime, **overrides):
        path = Path(source.path("match_feed"), f"{src_order}.parquet")
        pq.write_table(
            arrow_table("match_feed", [{"src_order": src_order, **overrides}]), path
        )
        os.utime(path, (mtime, mtime))
        return path

    def run_job():
        stream_df = source.stream("match_feed", files_per_batch=1)
        job = NewMatches(
            stream_df, stored_df, arrivals.job_folder, source.path("match_feed")
        )
        return values(job.catch_up(), "src_order")

    processed_files = [write_feed_file(1, 1), write_feed_file(2, 2, home_goals=None)]
    assert run_job() == [1]
    # Intentionally corrupt the processed files so that a restart fails if it rereads them.
    for mtime, path in enumerate(processed_files, 1):
        path.write_bytes(b"damaged")
        os.utime(path, (mtime, mtime))
    write_feed_file(9, 3, home_team="C")
    write_feed_file(5, 4, home_team="C")
    assert run_job() == [1, 5]


def test_single_league_batch_does_not_rewrite_other_league_files(arrivals):
    job = FeedIngest(
        arrivals.live.feed_streams(), arrivals.whole.rules(), arrivals.job_folder
    )
    rejects_table = job.warehouse.side_output("rejected_player_feed")
    tables = [*job.warehouse.tables.values(), *job.routes.values(), rejects_table]

    def ingest_and_list_files(src_order, league):
        for feed in FEEDS[:3]:
            feed_table = arrow_table(feed, [{"src_order": src_order, "league": league}])
            pq.write_table(feed_table, f"{arrivals.live.path(feed)}/{league}.parquet")
        null_player_row = {"src_order": -src_order, "league": league, "player": None}
        path = f"{arrivals.live.path('player_feed')}/{league}-nameless.parquet"
        pq.write_table(arrow_table("player_feed", [null_player_row]), path)
        job.catch_up()
        return [set(table.read().inputFiles()) for table in tables]

    assert all(
        old < new
        for old, new in zip(
            ingest_and_list_files(1, "L"), ingest_and_list_files(2, "M")
        )
    )
    assert [table.read().count() for table in tables] == [2, 2, 2, 2, 4, 2]


def test_coverage_is_independent_of_feed_arrival_order(arrivals):
    streams = map(arrivals.live.stream, ("match_feed", "lineup_feed"))
    inputs = (*streams, arrivals.whole.rules(), arrivals.job_folder)
    result_df = arrivals.run_with_stops(lambda: LineupCoverage(*inputs), "/coverage")
    assert_same_rows(result_df, arrivals.stated("stream_lineup_coverage"))
