"""Test how the backfill partitions the lines of landed files across tasks."""

from tests.support import make_df, get_shuffle_partitionings, values
from touchline import runtime
from touchline.warehouse.backfill import backfill_players
from touchline.warehouse.store import Warehouse


def test_row_numbering_partitions_scale_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 2)
    session = spark.newSession()
    warehouse = Warehouse(session, str(tmp_path)).create()
    warehouse.matches.append(make_df(session, "stored_matches", {}))
    files_df = make_df(
        session, "player_files", {"body": "team,player\n" + "A,Ruiz\n" * 24}
    )
    inputs = (
        files_df,
        make_df(session, "match_feed", {}),
        make_df(session, "team_aliases"),
    )
    partitionings = get_shuffle_partitionings(
        lambda: backfill_players(warehouse, *inputs), "player_name", "line_no"
    )
    assert partitionings and all(
        ", 12)" in partitioning for partitioning in partitionings
    )
    assert values(warehouse.player_stats.read(), "match_id") == [1] * 24
