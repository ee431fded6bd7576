"""Tests for the data shuffled during a restore."""

from tests.support import get_shuffle_partitionings, values, write_tables
from touchline.sources.dataset import Dataset
from touchline.warehouse.restoring import restore


def test_duplicate_ids_are_detected_without_shuffling_full_rows(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    lineups = [{"id": i % 5000} for i in range(5001)]
    data_dir = write_tables(
        tmp_path / "data", dump_matches=[{"id": 1}], dump_lineups=lineups
    )
    assert not get_shuffle_partitionings(
        lambda: restore(warehouse, Dataset(spark, data_dir).dump()), "position"
    )
    assert values(warehouse.lineups.read(), "id") == list(range(5000))
    rejected_df = warehouse.side_output("rejected_dump_lineups").read()
    assert values(rejected_df, "src_order", "reason") == [(5001, "repeated_id")]
