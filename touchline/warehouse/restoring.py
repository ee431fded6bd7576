"""Restore a warehouse from a dump on which no constraints were enforced.

Each dump table has the warehouse's columns plus ``src_order``, a unique row position. A row's
``reason`` is the first check it fails, and each check applies only to rows that passed the earlier
ones.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Tables
from touchline.operators.constraints import (
    max_length_rule,
    warehouse_rules,
    with_rejection_reason,
)
from touchline.operators.games import MAX_SEASON_LENGTH
from touchline.runtime import (
    in_parallel,
    materialize,
    tune_shuffle_partitions,
    temporary_steps,
)
from touchline.schemas import MATCH_KEY
from touchline.sources.table import Folder
from touchline.warehouse.store import Warehouse


def _flag_duplicate_keys(df: DataFrame, key_cols: list[str], reason: str) -> DataFrame:
    """Set ``reason`` on all but the first valid row for each key.

    Only duplicate keys are joined back, and they are materialized so a skewed key can be split.
    """
    grouped = df.filter(F.isnull("reason")).groupBy(key_cols)
    key_stats = grouped.agg(
        F.min("src_order").alias("first"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(key_stats.filter(F.col("rows") > 1).drop("rows"))
    reason_expr = F.coalesce(
        "reason", F.when(F.col("src_order") > F.col("first"), reason)
    )
    return (
        df.join(duplicate_keys, key_cols, "left")
        .withColumn("reason", reason_expr)
        .select(df.columns)
    )


def _validate_rows(name: str, df: DataFrame) -> DataFrame:
    """Apply the checks common to all tables: ``required``, ``length`` and ``repeated_id``."""
    validated_df = with_rejection_reason(
        df, [*warehouse_rules()[name], max_length_rule("season", MAX_SEASON_LENGTH)]
    )
    validated_df = validated_df.withColumn(
        "reason", F.substring_index("reason", ":", -1)
    )
    return _flag_duplicate_keys(validated_df, ["id"], "repeated_id")


def _build_parent_map(matches: DataFrame) -> DataFrame:
    """Map each resolvable ``match_id`` to the restored ``parent`` with the same natural key."""
    restored_df = matches.filter(F.isnull("reason")).select(
        *MATCH_KEY, F.col("id").alias("parent")
    )
    resolvable_df = matches.filter(
        F.isnull("reason") | (F.col("reason") == "repeated_match")
    )
    return resolvable_df.join(restored_df, MATCH_KEY).select(
        F.col("id").alias("match_id"), "parent"
    )


def _validate_child_rows(name: str, df: DataFrame, parent_map: DataFrame) -> DataFrame:
    orphan_reason = F.when(F.isnotnull("match_id") & F.isnull("parent"), "no_match")
    linked_df = _validate_rows(name, df).join(parent_map, "match_id", "left")
    return linked_df.withColumn("reason", F.coalesce("reason", orphan_reason))


def restore(warehouse: Warehouse, dump: Tables) -> dict[str, DataFrame]:
    """Overwrite the warehouse with a dump's valid rows, and return the rejected rows by table.

    Ids and values are preserved, except that child rows of a duplicate match are remapped to the
    restored one. Rejected rows are saved in full to side outputs. Nothing is published until all
    tables are staged, and the restore is idempotent.
    """
    spark = warehouse.create().spark
    tune_shuffle_partitions(*dump.children().values())

    def stage_table(name: str, validated_df: DataFrame) -> list[Folder]:
        warehouse.side_output(f"rejected_dump_{name}").replace(
            validated_df.dropna(subset="reason")
        )
        valid_df = validated_df.filter(F.isnull("reason")).drop("match_id")
        return warehouse.tables[name].stage(
            valid_df.withColumnRenamed("parent", "match_id")
        )

    def stage_child_table(name: str, df: DataFrame) -> list[Folder]:
        return stage_table(
            name, materialize(_validate_child_rows(name, df, parent_map))
        )

    with temporary_steps(spark):
        matches = _flag_duplicate_keys(
            _validate_rows("matches", dump.matches), MATCH_KEY, "repeated_match"
        )
        matches = materialize(matches)
        parent_map = materialize(_build_parent_map(matches))
        child_steps = (
            partial(stage_child_table, *item) for item in dump.children().items()
        )
        staged = in_parallel(
            spark, lambda: stage_table("matches", matches), *child_steps
        )
    warehouse.reset(confirm=True)
    for table, folders in zip(warehouse.tables.values(), staged, strict=True):
        table.publish(folders)
    return {
        name: warehouse.side_output(f"rejected_dump_{name}").read()
        for name in Tables._fields
    }
