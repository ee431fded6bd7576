"""Tests that the relay emits each row exactly once, regardless of headers, types and file age."""

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import arrow_table, stopping_before, values
from touchline.plans.streams import stream_player_totals
from touchline.streaming.monitors import player_totals
from touchline.streaming.relay import PlayerFeedRelay

DEFAULT_TABLE = arrow_table("player_feed", [{"xg": 0.25}])
STRING_XG_TABLE = DEFAULT_TABLE.drop_columns("xg").append_column(
    "xg", pa.array(["0.5"])
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "data folder/player_feed.parquet"
    landing_dir.mkdir(parents=True)
    return landing_dir


@pytest.fixture
def relay(spark, landing, tmp_path):
    return lambda **options: PlayerFeedRelay(
        spark, str(landing), f"{tmp_path}/relay", **options
    )


def summarize_record(deliveries_df):
    rows = values(deliveries_df, "source_file", "batch", "rows_relayed", "missing")
    return [(file_uri.rsplit("/")[-1], *rest) for file_uri, *rest in rows]


def test_relay_handles_schema_drift_and_restarts_without_duplicates(
    relay, landing, tmp_path
):
    totals_job = player_totals(relay().stream(), str(tmp_path / "totals"))
    pq.write_table(DEFAULT_TABLE, landing / "a.parquet")
    with stopping_before("/deliveries"):
        relay().catch_up()

    pq.write_table(STRING_XG_TABLE, landing / "b.parquet")
    drifted_table = DEFAULT_TABLE.drop_columns(["time", "xg"]).append_column(
        "Min", pa.array([7], pa.int32())
    )
    pq.write_table(
        drifted_table.append_column("xg", [[Decimal("2.0")]]), landing / "old.parquet"
    )
    a_year_ago = (landing / "a.parquet").stat().st_mtime - 365 * 86400
    os.utime(landing / "old.parquet", (a_year_ago, a_year_ago))
    assert summarize_record(relay().catch_up()) == [
        ("a.parquet", 0, 1, None),
        ("b.parquet", 1, 1, None),
        ("old.parquet", 1, 1, None),
    ]
    assert values(totals_job.catch_up(), "feed_rows", "minutes", "xg") == [
        (3, 187, 2.75)
    ]


def test_file_with_missing_column_fails_relay_until_quarantined(
    relay, landing, tmp_path
):
    pq.write_table(DEFAULT_TABLE, landing / "a.parquet")
    pq.write_table(DEFAULT_TABLE.drop_columns(["time", "kp"]), landing / "b.parquet")
    pq.write_table(DEFAULT_TABLE[:0], landing / "empty.parquet")
    with pytest.raises(
        StreamingQueryException, match="b.parquet has no header for minutes"
    ):
        relay().catch_up()
    assert not list(tmp_path.glob("relay/rows/batch-*"))

    relay(set_aside=True).catch_up()
    pq.write_table(DEFAULT_TABLE.drop_columns("xg"), landing / "c.parquet")
    assert summarize_record(relay(set_aside=True).catch_up()) == [
        ("a.parquet", 0, 1, None),
        ("b.parquet", 0, 0, "minutes, key_passes"),
        ("c.parquet", 1, 0, "xg"),
        ("empty.parquet", 0, 0, None),
    ]


def test_stream_player_totals_handles_mixed_column_types(spark, landing):
    pq.write_table(DEFAULT_TABLE, landing / "a.parquet")
    pq.write_table(STRING_XG_TABLE, landing / "b.parquet")
    totals_df = stream_player_totals(spark, str(landing.parent))
    assert values(totals_df, "minutes", "xg") == [(180, 0.75)]
