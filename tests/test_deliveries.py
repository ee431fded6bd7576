"""Test that ingestion preserves provider data across header variants and extreme values."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_rows,
    data_folder,
    stated,
    values,
    write_tables,
)
from touchline import cli
from touchline.operators.headers import HEADER_SYNONYMS, resolve_source_headers
from touchline.plans import feeds, loads, streams
from touchline.sources.dataset import Dataset
from touchline.sources.deliveries import MissingColumnError, read_player_feed
from touchline.streaming.monitors import player_totals

ROW = {"time": "90", "kp": "3", "xg": 2.5e6, "xa": 1e-25}
HEADER_ALIASES = {"time": "Minutes", "kp": "key_passes", "xg": "expected_goals"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("deliveries"),
        match_feed=[
            {"home_xg": 1e6, "away_xg": -1e-25},
            {"game_id": 2, "home_team": "C"},
        ],
        player_files=[
            {"game_id": 2, "body": "team,player,xg\nC,Vega,2.5e6\nC,Kern,0.5"}
        ],
    )
    aliased_table = arrow_table("player_feed", [ROW]).rename_columns(HEADER_ALIASES)
    pq.write_table(aliased_table, f"{data_dir}/player_feed.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            feeds.scan_player_feed,
            {"minutes": 90, "key_passes": 3, "xg": 2.5e6, "xa": 1e-25},
        ),
        (
            loads.load_player_stats,
            {"minutes": 90, "key_passes": 3, "xg": 2.5e6, "xa": 1e-25},
        ),
        (loads.load_matches, {"home_xg": 1e6, "away_xg": -1e-25}),
        (loads.backfill_player_files, {"player_rows": 2, "xg": 2_500_000.5}),
        (streams.stream_ingest_seasons, {"minutes": 90, "xg": 2.5e6}),
    ],
)
def test_jobs_preserve_aliased_columns_and_extreme_values(spark, folder, job, expected):
    assert values(job(spark, folder), *expected)[-1] == tuple(expected.values())


def test_cli_preserves_aliased_columns_and_extreme_values(
    spark, folder, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["load", "--data", folder, "--warehouse", warehouse.root])
    assert values(warehouse.totals(), "minutes", "xg") == [(90, 2.5e6)]


def test_resolves_headers_per_file(spark, tmp_path):
    base_table = arrow_table("player_feed", [ROW, {"time": None}])
    aliased_table = base_table.rename_columns(HEADER_ALIASES)
    (tmp_path / "mixed").mkdir()
    pq.write_table(base_table, tmp_path / "mixed/1.parquet")
    pq.write_table(aliased_table, tmp_path / "mixed/2.parquet")
    pq.write_table(
        aliased_table.append_column("time", [["20", "20"]]), tmp_path / "both.parquet"
    )
    feed_df = read_player_feed(spark, f"{tmp_path}/mixed", f"{tmp_path}/both.parquet")
    assert values(feed_df, "time", "xg") == [(None, None)] * 3 + [("90", 2.5e6)] * 3


def test_raises_on_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    incomplete_table = arrow_table("player_feed", [ROW]).drop_columns("kp")
    pq.write_table(incomplete_table, tmp_path / "player_feed.parquet")
    for job in (loads.load_player_stats, streams.stream_player_totals):
        with pytest.raises(MissingColumnError, match="key_passes"):
            job(spark, data_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to the player feed under ``tmp_path``."""
    (tmp_path / "player_feed.parquet").mkdir()

    def write_feed_file(name, table):
        pq.write_table(table, tmp_path / f"player_feed.parquet/{name}.parquet")
        return Dataset(spark, str(tmp_path))

    return write_feed_file


def cast_columns(table, **columns):
    for name, column in columns.items():
        table = table.drop_columns(name).append_column(name, column)
    return table


@pytest.mark.parametrize(("both", "one"), ["ab", "ba"])
def test_header_precedence_applies_per_file(deliver, tmp_path, both, one):
    table = arrow_table("player_feed", [{"time": "45"}, {"time": None}])
    deliver(
        both,
        table.rename_columns({"time": "minutes"}).append_column("time", [["20", "20"]]),
    )
    dataset = deliver(one, arrow_table("player_feed", [{"src_order": 3}]))
    assert values(dataset.read("player_feed"), "time") == [None, "45", "90"]

    job = player_totals(dataset.stream("player_feed"), str(tmp_path / "job"))
    assert values(job.catch_up(), "minutes") == [135]
    deliver(
        "c", arrow_table("player_feed", [{"time": "7"}]).rename_columns({"time": "Min"})
    )
    assert values(job.catch_up(), "minutes") == [142]


def test_raises_when_any_file_is_missing_columns(deliver, tmp_path):
    base_table = arrow_table("player_feed", [ROW])
    job = player_totals(
        deliver("a", base_table).stream("player_feed"), str(tmp_path / "job")
    )
    dataset = deliver("b", base_table.drop_columns(["time", "xg"]))
    for read in (dataset.read, dataset.stream):
        with pytest.raises(
            MissingColumnError, match="b.parquet has no header for minutes, xg"
        ):
            read("player_feed")
    with pytest.raises(StreamingQueryException, match="b.parquet has no header for"):
        job.catch_up()


def test_mixed_column_types_load_in_batch_but_raise_in_streaming(deliver):
    base_table = arrow_table("player_feed", [{"xg": 0.25}])
    deliver("a", base_table)
    deliver(
        "b",
        cast_columns(base_table, time=pa.array([80], pa.int32()), xg=pa.array(["0.5"])),
    )
    deliver(
        "c",
        cast_columns(base_table, time=pa.array([70.5]), xg=pa.array([Decimal("0.75")])),
    )
    dataset = deliver("d", base_table.rename_columns(HEADER_ALIASES))
    expected = [("70.5", 0.75), ("80", 0.5), ("90", 0.25), ("90", 0.25)]
    assert values(dataset.read("player_feed"), "time", "xg") == expected
    with pytest.raises(TypeError, match="several types"):
        dataset.stream("player_feed")


def test_loads_three_header_variants_as_one_feed(spark, deliver, tmp_path):
    sample_dir = data_folder("sf0.001")
    for table_name in ("match_feed", "team_aliases"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table_name}.parquet"),
            tmp_path / f"{table_name}.parquet",
        )
    feed = pq.read_table(f"{sample_dir}/player_feed.parquet")
    splits = [feed.take(list(range(start, len(feed), 3))) for start in range(3)]
    canonical_names = {
        header: target
        for target, header in resolve_source_headers(feed.column_names).items()
    }
    fallback_names = {
        header: (name, *HEADER_SYNONYMS[name])[-1].title()
        for header, name in canonical_names.items()
    }
    deliver("usual", splits[0])
    deliver("rarest", splits[1].rename_columns(fallback_names))
    reordered = (
        splits[2].select(feed.column_names[::-1]).rename_columns(canonical_names)
    )
    deliver("standard", reordered.append_column("time", [["20:00"] * len(reordered)]))
    loaded_df = loads.load_player_stats(spark, str(tmp_path))
    assert_same_rows(loaded_df, stated(sample_dir, "load_player_stats"))
