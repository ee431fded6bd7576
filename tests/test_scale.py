"""Tests for query plan properties that only matter on large or skewed data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_folder
from touchline import runtime
from touchline.operators import audits, constraints, games, linking
from touchline.operators.ids import IdAllocator
from touchline.plans import feeds, quality, reports
from touchline.sources.dataset import Dataset

# Simulate large tables: disable broadcast joins and treat partitions of a few kB as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def data(spark):
    return Dataset(spark, data_folder("sf0.01"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def with_skewed_key(df, *key_columns):
    """Assign the first non-null key to every third row and materialize across several files."""
    first_row = df.dropna(subset=key_columns).first()
    is_hot = F.col(df.columns[0]) % 3 == 0
    skewed_columns = {
        name: F.when(is_hot, first_row[name]).otherwise(F.col(name))
        for name in key_columns
    }
    return runtime.materialize(df.withColumns(skewed_columns).repartition(8))


def max_partition_share(df):
    sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    return sizes.max() / sizes.sum()


def test_lineup_routing_shuffles_once_and_splits_skew_in_untuned_session(
    data, configure, plan_of
):
    aliases_df, overrides_df = data.rules()
    matches_df = games.derive_target_matches(data.read("match_feed"), aliases_df)
    routes_df = linking.build_sheet_match_map(matches_df, overrides_df).select(
        *linking.SHEET_KEY, "match_id"
    )
    routes_df = runtime.materialize(linking.with_team_spellings(routes_df, aliases_df))
    feed_df = with_skewed_key(
        data.read("lineup_feed"), "league", "season", "game", "team"
    )
    configure(LARGE_SCALE_CONF | runtime.SKEW_SETTINGS)
    for setting in runtime.SKEW_SETTINGS:
        data.spark.conf.unset(setting)
    routed_df = linking.route_lineup_rows(feed_df, routes_df, IdAllocator())
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan_of(routed_df))
    assert sum("src_order" in columns for columns in shuffle_inputs) == 1
    assert max_partition_share(routed_df.drop(linking.UNLINKED)) < 0.15


def test_single_season_audit_counts_ids_for_that_season_only(data, monkeypatch):
    stored = data.stored()
    targets_df = data.read("audit_targets")
    materialized_dfs = []
    monkeypatch.setattr(
        audits, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    season_df = audits.run_audit_suite(stored, targets_df, ["2022"])
    full_df = audits.run_audit_suite(stored, targets_df)
    assert_same_rows(season_df, full_df.where("season = '2022'"))
    assert materialized_dfs[0].count() < 0.6 * materialized_dfs[1].count()


def test_orphan_check_splits_skewed_match_across_partitions(data, configure):
    stored = data.stored()
    unreferenced_matches_df = stored.matches.withColumn("id", -F.col("id"))
    skewed_df = with_skewed_key(stored.player_stats, "match_id")
    configure(LARGE_SCALE_CONF)
    tables = stored._replace(
        matches=unreferenced_matches_df, player_stats=skewed_df, lineups=skewed_df
    )
    assert max_partition_share(constraints.find_orphan_rows(tables)) < 0.15


@pytest.mark.parametrize(
    "job",
    [
        feeds.unmatched_lineups,
        feeds.header_drift_report,
        feeds.heavy_game_labels,
        feeds.fixture_events,
        reports.warehouse_sql,
        reports.team_form,
        reports.expected_points_table,
        reports.formation_outcomes,
        quality.audit_suite,
        quality.check_warehouse_constraints,
    ],
)
def test_jobs_use_only_equi_joins_without_forcing_broadcast(
    data, configure, plan_of, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Cartesian|Broadcast|EvalPython", plan_of(job(data.spark, data.folder))
    )


@pytest.mark.parametrize("job", [feeds.starting_eleven, reports.xg_underperformers])
def test_top_n_limit_is_applied_before_shuffle(data, plan_of, job):
    assert re.search(
        r"row_number\(\), 1[01], Partial", plan_of(job(data.spark, data.folder))
    )


def test_league_table_scans_matches_once_with_column_pruning(data, plan_of):
    plan = plan_of(reports.league_table(data.spark, data.folder))
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert "xg" not in read_schema and "date" not in read_schema


def test_bound_parameter_is_pushed_down_to_scan(data, plan_of):
    assert "EqualTo(season,2023)" in plan_of(
        reports.warehouse_sql(data.spark, data.folder)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_steps_clean_up_only_their_own_files(spark):
    def list_files(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    persistent_files = list_files(runtime.materialize(spark.range(3)))
    with runtime.temporary_steps(spark):
        [temp_files] = runtime.in_parallel(
            spark, lambda: list_files(runtime.materialize(spark.range(3)))
        )
    assert all(path.exists() for path in persistent_files)
    assert temp_files and not any(path.exists() for path in temp_files)


def test_shuffle_partitions_grow_with_row_count_and_explicit_sizes_are_preserved(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 10)
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    for row_count, expected_partitions in [(50, None), (500, "50"), (200, "50")]:
        runtime.tune_shuffle_partitions(session.range(3), session.range(row_count))
        assert session.conf.get(conf_key, None) == expected_partitions
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
