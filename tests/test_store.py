"""Tests for how warehouse files are distributed across tasks."""

from tests.support import make_df
from touchline.warehouse.store import Warehouse


def test_append_limits_input_files_per_sort_task(spark, tmp_path):
    session = spark.newSession()
    source_dir = str(tmp_path / "stored")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    make_df(spark, "stored_lineups", *[{}] * 24).write.option(
        "maxRecordsPerFile", 1
    ).parquet(source_dir)
    table = Warehouse(session, str(tmp_path / "warehouse")).create().lineups
    table.append(session.read.parquet(source_dir))
    assert table.read().count() == 24
    assert len(table.read().inputFiles()) >= 3
