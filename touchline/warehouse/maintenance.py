"""Warehouse delete and repair jobs. Every job can be safely restarted after an interruption."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Seasons, Tables
from touchline.operators.totals import extract_seasons
from touchline.runtime import in_parallel, materialize, tune_shuffle_partitions
from touchline.warehouse.store import Warehouse


def delete_matches(warehouse: Warehouse, matches_to_delete: DataFrame) -> None:
    """Delete the given matches by ``id``, cascading to their child rows.

    Child rows are deleted first, so an interruption leaves no orphans.
    """
    ids = materialize(matches_to_delete.select("id"))
    match_ids = ids.withColumnRenamed("id", "match_id")
    deletes = (
        partial(table.delete, match_ids) for table in warehouse.children.values()
    )
    in_parallel(warehouse.spark, *deletes)
    warehouse.matches.delete(ids)


def find_duplicate_rows(child_df: DataFrame) -> DataFrame:
    """Return linked rows that duplicate a row with a lower id in every other column.

    Duplicates have equal hashes, so full rows are compared only for matches with a repeated hash.
    The lowest ids are aggregated and joined back by id, which avoids skew even when a row has
    millions of duplicates.
    """
    tune_shuffle_partitions(child_df)
    linked_df = child_df.filter(F.isnotnull("match_id"))
    dedup_cols = [name for name in child_df.columns if name != "id"]
    hash_counts = linked_df.groupBy("match_id", F.hash(*dedup_cols)).count()
    match_ids = materialize(
        hash_counts.filter(F.col("count") > 1).select("match_id").distinct()
    )
    candidates = linked_df.join(match_ids, "match_id", "left_semi").select(
        child_df.columns
    )
    ids_to_keep = (
        candidates.groupBy(dedup_cols).agg(F.min("id").alias("id")).select("id")
    )
    return candidates.join(ids_to_keep, "id", "left_anti")


def remove_duplicate_rows(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Move duplicates from repeated loads to a side output, and return them by table."""

    def deduplicate_table(name: str) -> DataFrame:
        table = warehouse.children[name]
        duplicates = materialize(find_duplicate_rows(table.read()))
        warehouse.add_aside(f"removed_{name}", duplicates, ["id"])
        table.delete(duplicates.select("id"))
        return duplicates

    removed = in_parallel(
        warehouse.spark,
        *(partial(deduplicate_table, name) for name in warehouse.children),
    )
    return dict(zip(warehouse.children, removed, strict=True))


def export_seasons(tables: Tables, seasons: Seasons, output_dir: str) -> Tables:
    """Write the given seasons' matches and their child rows to three new Parquet directories."""
    spark = tables.matches.sparkSession

    def export_table(name: str, df: DataFrame) -> DataFrame:
        schema = getattr(tables, name).schema
        df.select(schema.names).write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(schema).parquet(f"{output_dir}/{name}")

    extracts = extract_seasons(tables, seasons)._asdict()
    return Tables(
        *in_parallel(
            spark, *(partial(export_table, *item) for item in extracts.items())
        )
    )
