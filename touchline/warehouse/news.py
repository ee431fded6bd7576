"""The news table: validated articles, deduplicated by URL."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.constraints import article_rules, with_rejection_reason
from touchline.operators.ids import IdAllocator
from touchline.runtime import in_parallel, materialize
from touchline.sources.table import Table
from touchline.warehouse.store import Warehouse

# Articles have no season, so they use the first block of ids.
ID_SEASON = "0000"


def get_or_create_news_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's news table, creating it if it does not exist."""
    return Table(
        warehouse.spark, f"{warehouse.root}/news_articles", schemas.NEWS_ARTICLES
    ).create()


def load_articles(
    warehouse: Warehouse, news_feed: DataFrame, load_time: datetime
) -> None:
    """Insert the first valid article for each new URL, and quarantine invalid or duplicate rows.

    An omitted publication date defaults to ``load_time``; an explicit null stays null.
    URLs are deduplicated with an aggregate, so a heavily reused URL does not cause skew.
    """
    table = get_or_create_news_table(warehouse)
    existing_df = table.read()
    validated_df, highest_ids = in_parallel(
        warehouse.spark,
        lambda: materialize(
            with_rejection_reason(
                news_feed.dropDuplicates(["src_order"]), article_rules()
            )
        ),
        table.highest_ids,
    )
    first_per_url = (
        validated_df.filter(F.isnull("reason"))
        .groupBy("url")
        .agg(F.min("src_order").alias("first_use"))
    )
    url_positions = materialize(
        first_per_url.join(
            existing_df.select("url", F.col("src_order").alias("stored_use")),
            "url",
            "left",
        )
    )
    new_keys = url_positions.filter(F.isnull("stored_use")).select(
        F.col("first_use").alias("src_order")
    )
    allocator = IdAllocator(highest_ids.get("id", ()))
    new_keys = allocator.number(
        new_keys.withColumn("season", F.lit(ID_SEASON)), ["src_order"]
    )
    accepted_keys = url_positions.select(
        F.coalesce("stored_use", "first_use").alias("src_order")
    )

    default_date = F.lit(load_time.isoformat()).cast(schemas.TIMESTAMP_NTZ)
    published_date = F.when(F.col("date_omitted"), default_date).otherwise(
        F.col("published_date")
    )
    articles = validated_df.join(new_keys, "src_order").withColumns(
        {
            "published_date": published_date,
            "content_json": F.try_parse_json("content_json"),
        }
    )
    rejected_df = validated_df.join(accepted_keys, "src_order", "left_anti").fillna(
        "url:unique", "reason"
    )
    in_parallel(
        warehouse.spark,
        lambda: warehouse.add_aside("rejected_news_feed", rejected_df, ["src_order"]),
        lambda: table.append(articles),
    )
