"""End-to-end CLI tests for loading, auditing, maintaining and resetting a warehouse."""

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, values, write_tables
from touchline import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        match_feed=[
            {},
            {"game_id": 2, "home_team": "B", "away_team": "A"},
            {"season": "2024"},
        ],
        player_feed=[{}, {"game_id": 2}],
        lineup_feed=[{}],
    )


def test_warehouse_lifecycle_commands(spark, run, data, warehouse, tmp_path, capsys):
    warehouse_args = ("--warehouse", warehouse.root)
    run("load", "--data", data, *warehouse_args, "--seasons", "2023", "--strict")
    run("audit", "--data", data, *warehouse_args)
    with pytest.raises(SystemExit, match="failed for 2024"):
        run("audit", "--data", data, *warehouse_args, "--seasons", "2023", "2024")

    run("report", *warehouse_args, "--output", tmp_path / "reports")
    assert "fouls_per_game" in capsys.readouterr().out
    query = "SELECT away_team FROM matches WHERE home_team = :club"
    run(
        "sql",
        query,
        *warehouse_args,
        "--param",
        "club",
        "B",
        "--output",
        tmp_path / "answer"
    )
    assert values(spark.read.parquet(str(tmp_path / "answer"))) == [("A",)]

    with pytest.raises(SystemExit):
        run("reset", *warehouse_args)
    run("load", "--data", data, *warehouse_args, "--reset", "--seasons", "2024")
    assert warehouse.matches.read().count() == 3
    run(
        "load", "--data", data, *warehouse_args, "--reset", "--yes", "--seasons", "2024"
    )
    assert warehouse.matches.read().count() == 1
    run("unused", *warehouse_args)
    stdout = capsys.readouterr().out
    assert "/matches/data/" in stdout and "/rejected_match_feed/data/" in stdout
    run("reset", *warehouse_args, "--yes")
    assert warehouse.matches.read().isEmpty()


def test_warehouse_maintenance_commands(spark, run, data, warehouse, tmp_path, capsys):
    warehouse_args = ("--warehouse", warehouse.root)
    data_args = ("--data", data)
    (tmp_path / "landing").mkdir()
    pq.write_table(
        arrow_table("player_feed", [{"player": "Vega"}]), tmp_path / "landing/a.parquet"
    )
    run("take", *data_args, *warehouse_args, "--landing", tmp_path / "landing")
    run("index", *warehouse_args)
    run("relink", *data_args, *warehouse_args, "--accept")
    run("unify", *data_args, *warehouse_args)
    run("delete", "home_team = 'B'", *warehouse_args, "--yes")
    run("find", "date", "2023-08-12", *warehouse_args, "--output", tmp_path / "found")
    assert values(spark.read.parquet(str(tmp_path / "found")), "home_team") == [
        "A",
        "A",
    ]

    run("reset", "--warehouse", tmp_path / "other", "--yes")
    capsys.readouterr()
    run(
        "compare",
        *warehouse_args,
        "--other",
        tmp_path / "other",
        "--output",
        tmp_path / "findings"
    )
    assert "player_stats" in capsys.readouterr().out


def test_runs_predefined_job_by_name(spark, run, data, tmp_path):
    run("run", "dedupe_games", "--data", data, "--output", tmp_path / "games")
    assert spark.read.parquet(str(tmp_path / "games")).count() == 3
