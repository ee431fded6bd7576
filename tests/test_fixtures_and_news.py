"""Test repeated and incremental loads of the fixtures and news tables."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.messy import make_messy_tables
from tests.support import assert_same_rows, make_df, values
from touchline.warehouse.fixtures import get_or_create_fixtures_table, upsert_snapshots
from touchline.warehouse.news import load_articles, get_or_create_news_table
from touchline.warehouse.store import Warehouse


def test_incremental_fixture_upserts_match_full_load(spark, warehouse, tmp_path):
    snapshots = make_messy_tables(seed=3)["fixture_feed"]
    full_load_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    upsert_snapshots(full_load_warehouse, make_df(spark, "fixture_feed", *snapshots))
    for batch in (snapshots[2::3], snapshots[::3], snapshots[1::3], snapshots[::3]):
        upsert_snapshots(warehouse, make_df(spark, "fixture_feed", *batch))

    def read_fixtures(store):
        return (
            get_or_create_fixtures_table(store)
            .read()
            .withColumn("raw_json", F.to_json("raw_json"))
        )

    assert_same_rows(read_fixtures(warehouse), read_fixtures(full_load_warehouse))
    rejected_dfs = [
        store.side_output("rejected_fixture_feed").read()
        for store in (warehouse, full_load_warehouse)
    ]
    assert_same_rows(*rejected_dfs)
    assert {"date:required", "status:length", "raw_json:json"} < set(
        values(rejected_dfs[0], "reason")
    )


def test_url_deduplication_keeps_first_valid_article_and_load_time(spark, warehouse):
    first_load_time = datetime(2026, 1, 5)
    second_load_time = datetime(2026, 1, 6)
    rows = [{"content_json": "{"}, {"date_omitted": True}, {"title": "A later use"}]
    load_articles(warehouse, make_df(spark, "news_feed", *rows), first_load_time)
    new_rows = [
        {"src_order": 0},
        {"url": "https://news.example/2", "content_json": '{"a": [1]}'},
    ]
    load_articles(
        warehouse, make_df(spark, "news_feed", *rows, *new_rows), second_load_time
    )

    articles_df = (
        get_or_create_news_table(warehouse)
        .read()
        .withColumn("content", F.to_json("content_json"))
    )
    assert values(articles_df, "src_order", "published_date", "content") == [
        (2, first_load_time, None),
        (5, None, '{"a":[1]}'),
    ]
    assert len(set(values(articles_df, "id"))) == 2
    assert values(
        warehouse.side_output("rejected_news_feed").read(), "src_order", "reason"
    ) == [
        (0, "url:unique"),
        (1, "content_json:json"),
        (3, "url:unique"),
    ]
