"""Tests that SQL, reports, totals and lookups preserve loaded metric values of any magnitude."""

import pytest

from tests.support import make_df, values
from touchline.bundles import Feeds, Rules
from touchline.operators import leaderboards
from touchline.schemas import DOUBLE, METRIC
from touchline.warehouse.loading import load_seasons
from touchline.warehouse.maintenance import export_seasons, remove_duplicate_rows
from touchline.warehouse.reporting import run_sql
from touchline.warehouse.store import Warehouse
from touchline.warehouse.tables import WIDE_METRIC


@pytest.fixture(
    scope="module", params=[(25.0, METRIC), (2.5e6, WIDE_METRIC), (1e300, DOUBLE)]
)
def loaded(request, spark, tmp_path_factory):
    """Load a large value twice for Vega and exactly 5 xG for Ruiz (over 5 if summed as doubles)."""
    large_value, expected_type = request.param
    rows = [{"xg": 0.2, "kp": str(i)} for i in range(25)]
    rows += [
        {"player": "Vega", "xg": xg, "xgbuildup": xg}
        for xg in (large_value, large_value, 0.5)
    ]
    games = make_df(spark, "match_feed", {"home_xg": -large_value})
    rules = Rules(make_df(spark, "team_aliases"), make_df(spark, "date_overrides"))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("metrics")))
    load_seasons(warehouse, Feeds(games, make_df(spark, "player_feed", *rows)), rules)
    return warehouse, large_value, expected_type


def test_metrics_are_consistent_across_readers(loaded, tmp_path):
    warehouse, large_value, expected_type = loaded
    tables = warehouse.read()
    vega_total = 2 * large_value + 0.5
    assert [tables.player_stats.schema[name].dataType for name in ("xg", "xa")] == [
        expected_type,
        METRIC,
    ]

    def query_scalar(statement, source=tables):
        return float(run_sql(source, statement).first()[0])

    assert query_scalar("SELECT sum(xg) FROM player_stats") == pytest.approx(
        vega_total + 5, rel=1e-15
    )
    assert values(warehouse.totals(), "xg") == [vega_total + 5]
    assert query_scalar("SELECT home_xg FROM matches") == -large_value
    extract = export_seasons(tables, ["2023"], str(tmp_path))
    assert query_scalar("SELECT max(xg) FROM player_stats", extract) == large_value
    vega_df = warehouse.player_stats.create_lookup("player_name").find("Vega")
    assert [*map(float, values(vega_df, "xg"))] == [0.5, large_value, large_value]


def test_thresholds_remain_exact_with_large_values(loaded):
    warehouse, large_value, _ = loaded
    df = warehouse.player_stats.read()
    vega_total = 2 * large_value + 0.5
    underperformers = leaderboards.xg_underperformers(df)
    actual = values(underperformers, "player_name", "total_xg", "performance_vs_xg")
    assert actual == [("Vega", vega_total, -vega_total)]
    leaders = leaderboards.buildup_leaders(df, minutes_above=0)
    assert values(leaders, "player_name", "total_buildup") == [
        ("Ruiz", None),
        ("Vega", vega_total),
    ]


def test_copy_and_deduplication_preserve_large_values(loaded, warehouse):
    source, large_value, _ = loaded
    warehouse.create().player_stats.append(source.player_stats.read())
    remove_duplicate_rows(warehouse)
    deduplicated = warehouse.player_stats
    removed = warehouse.side_output("removed_player_stats")
    assert [*map(float, values(deduplicated.read(), "xg"))][-2:] == [0.5, large_value]
    assert [*map(float, values(removed.read(), "xg"))] == [large_value]
