"""Tests for landing files and input directories."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, make_df, values
from touchline import schemas
from touchline.sources import landing
from touchline.sources.dataset import Dataset

# Synthetic strings that exercise CSV and JSON quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#",
    "null",
    "é𝒜 ",
]
EDGE_CASE_STRINGS += [chr(0xFFFF)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_edge_case_strings_round_trip_through_landing_files(
    spark, tmp_path, file_format
):
    rows = [
        {"player": text, "goals_conceded": text, "season": text or "007"}
        for text in EDGE_CASE_STRINGS
    ]
    feed_df = make_df(spark, "lineup_feed", *rows, {"team": "x" * 10**6})
    landing_dir = str(tmp_path / "files")
    landing.write_landing_files(feed_df, landing_dir, file_format)
    assert_same_rows(
        landing.read_landing_files(
            spark, landing_dir, file_format, schemas.LINEUP_FEED
        ),
        feed_df,
    )
    filtered_df = landing.read_landing_files(
        spark, landing_dir, file_format, schemas.LINEUP_FEED, ["007", "a,b"]
    )
    assert values(filtered_df, "season") == ["007", "007", "a,b"]


def test_extreme_numbers_and_timestamps_round_trip_through_json(spark, tmp_path):
    dst_gap_timestamp = datetime(2023, 9, 24, 2, 30, 0, 123456)
    rows = [
        {"game_id": 2**63 - 1, "date": dst_gap_timestamp, "home_xg": float("nan")},
        {"game_id": None, "date": datetime(1500, 1, 1)},
        {"home_xg": float("-inf"), "away_xg": 1e-300},
    ]
    feed_df = make_df(spark, "match_feed", *rows)
    landing_dir = str(tmp_path / "files")
    landing.write_landing_files(feed_df, landing_dir, "json")
    assert_same_rows(
        landing.read_landing_files(spark, landing_dir, "json", schemas.MATCH_FEED),
        feed_df,
    )


def test_corrupt_records_fail_read_unless_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "files"
    quarantine_dir = str(tmp_path / "aside")
    landing.write_landing_files(
        make_df(spark, "match_feed", {}), str(landing_dir), "json"
    )
    # Intentionally malformed records.
    corrupt_records = ['{"src_order": "two"}', '{"src_order": 3, "league"']
    (landing_dir / "season_folder=2023" / "late.json").write_text(
        "\n".join(corrupt_records)
    )
    read_args = (spark, str(landing_dir), "json", schemas.MATCH_FEED)
    assert values(
        landing.read_landing_files(*read_args, unreadable_folder=quarantine_dir),
        "src_order",
    ) == [1]
    assert (
        values(spark.read.parquet(quarantine_dir), landing.CORRUPT_RECORD_COLUMN)
        == corrupt_records
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.read_landing_files(*read_args).collect()


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dataset(spark, str(tmp_path)).stream("match_feed")


def test_missing_rule_table_raises_unless_built_in_rules_are_enabled(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Dataset(spark, str(tmp_path)).rules()
    assert (
        not Dataset(spark, str(tmp_path), built_in_rules=True).rules().aliases.isEmpty()
    )
