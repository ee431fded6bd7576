"""Constraint checks that a relational database would enforce on write, but Parquet does not."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Tables
from touchline.functions.payloads import allow_duplicate_keys, is_embedding, is_json
from touchline.operators.games import MAX_SEASON_LENGTH
from touchline.operators.stacking import union_with_tag
from touchline.schemas import LEAGUE_SEASON, MATCH_KEY


class ColumnRule(NamedTuple):
    """A validation rule for one column. ``broken`` is true for rows that violate it."""

    column: str
    rule: str
    broken: Column


def required(column: str) -> ColumnRule:
    """Require a non-null value. All other rules accept nulls."""
    return ColumnRule(column, "required", F.isnull(column))


def max_length_rule(column: str, max_length: int) -> ColumnRule:
    """Limit the string to ``max_length`` code points."""
    return ColumnRule(column, "length", F.length(column) > max_length)


def valid_json_rule(column: str) -> ColumnRule:
    """Require the string to be standard JSON."""
    return ColumnRule(column, "json", F.isnotnull(column) & ~is_json(F.col(column)))


def complete_embedding_rule(column: str) -> ColumnRule:
    """Require the array to be a complete embedding."""
    return ColumnRule(
        column, "dimension", F.isnotnull(column) & ~is_embedding(F.col(column))
    )


def fixture_rules() -> list[ColumnRule]:
    """Return the validation rules for snapshots loaded into the fixtures table."""
    return [
        required("fixture_id"),
        required("date"),
        max_length_rule("home_team", 100),
        max_length_rule("away_team", 100),
        max_length_rule("status", 50),
        valid_json_rule("raw_json"),
    ]


def article_rules() -> list[ColumnRule]:
    """Return the validation rules for articles loaded into the news table."""
    return [
        required("url"),
        max_length_rule("url", 255),
        valid_json_rule("content_json"),
        complete_embedding_rule("embedding"),
    ]


def warehouse_rules() -> dict[str, list[ColumnRule]]:
    """Return the validation rules for each warehouse table."""
    child_rules = [*map(required, ["id", *LEAGUE_SEASON, "team", "player_name"])]
    match_rules = [
        *map(required, ["id", *MATCH_KEY]),
        max_length_rule("season", MAX_SEASON_LENGTH),
    ]
    return {"matches": match_rules, "player_stats": child_rules, "lineups": child_rules}


def find_violations(
    df: DataFrame, rules: Sequence[ColumnRule], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and violated rule, including ``keep_cols``."""
    allow_duplicate_keys(df.sparkSession)
    violations = [
        F.when(
            violated,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for column, rule, violated in rules
    ]
    return df.select(*keep_cols, F.inline(F.array(*violations))).filter(
        F.isnotnull("rule")
    )


def with_rejection_reason(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Add the first violated rule as ``reason``, e.g. "url:length", or null for valid rows."""
    allow_duplicate_keys(df.sparkSession)
    reasons = (F.when(violated, f"{column}:{rule}") for column, rule, violated in rules)
    return df.withColumn("reason", F.coalesce(*reasons))


def find_duplicate_keys(feed: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key's count and first and last position. Ignores keys with a null."""
    return (
        feed.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.min("src_order").alias("first_src_order"),
            F.max("src_order").alias("last_src_order"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("occurrences") > 1)
        .drop(*key_cols)
    )


def find_orphan_rows(tables: Tables) -> DataFrame:
    """Return child rows that reference a nonexistent match. A null ``match_id`` is allowed."""
    children = union_with_tag(tables.children(), "table_name").filter(
        F.isnotnull("match_id")
    )
    match_ids = tables.matches.select(F.col("id").alias("match_id"))
    orphans = children.join(match_ids, "match_id", "left_anti")
    return orphans.select("table_name", "id", *LEAGUE_SEASON, "match_id")


def _count_rule_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_names"),
            F.count_if(violated).alias("violations"),
        )
        for column, rule, violated in rules
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _count_duplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(key_cols)).agg(
        F.lit("unique").alias("rule"),
        F.lit(",".join(key_cols)).alias("column_names"),
        (F.count("*") - F.count_distinct(*key_cols)).alias("violations"),
    )


def count_warehouse_violations(tables: Tables) -> DataFrame:
    """Count the rows violating each constraint of the three tables, including zero counts."""
    match_ids = tables.matches.select(F.col("id").alias("match_id"))
    counts_by_table = {}
    for name, rules in warehouse_rules().items():
        df = getattr(tables, name)
        if name == "matches":
            key_violations = _count_duplicate_rows(df, MATCH_KEY)
        else:
            fk_rule = ColumnRule("match_id", "foreign_key", F.isnotnull("match_id"))
            key_violations = _count_rule_violations(
                df.join(match_ids, "match_id", "left_anti"), [fk_rule]
            )
        counts_by_table[name] = (
            _count_rule_violations(df, rules)
            .union(_count_duplicate_rows(df, ["id"]))
            .union(key_violations)
        )
    return union_with_tag(counts_by_table, "table_name")
