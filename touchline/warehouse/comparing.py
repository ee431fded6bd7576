"""Comparison of two warehouse copies with independently assigned surrogate ids.

A *game* is a match's natural key, with no nulls and no name normalization. Its rows are the matches
with that key and the child rows that reference any of them. Rows are compared with null-safe
equality on all but their ids, and equal rows from the two copies are matched one to one. Child rows
are shuffled on a compact game key and matched by counting in the same task that joins them to their
game. Adaptive query execution splits skewed games, so partial aggregation collapses a heavily
duplicated row before it reaches a single task.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.bundles import Tables
from touchline.operators.stacking import union_with_tag
from touchline.runtime import (
    in_parallel,
    materialize,
    tune_shuffle_partitions,
    temporary_steps,
)
from touchline.schemas import MATCH_KEY

EXCLUDED_COLUMNS = ("src_order", "id", "match_id")
PLACE = ["place", "hosted"]


class ComparisonResult(NamedTuple):
    """The outputs of a comparison.

    ``summary`` has one row per game and table, counting the ``shared`` pairs and the rows found in
    only one copy. ``leftovers`` has those unmatched rows, with their ``copy``, their ``game``, their
    surplus count (``times``) and the highest id among their duplicates. ``without_game`` has the
    orphan rows, which belong to no game, with all their columns.
    """

    summary: DataFrame
    leftovers: Tables
    without_game: Tables


def _with_game_key(matches: DataFrame) -> DataFrame:
    return matches.dropna(subset=MATCH_KEY).withColumn("game", F.struct(MATCH_KEY))


def _links(matches: DataFrame) -> DataFrame:
    links = _with_game_key(matches).select(F.col("id").alias("match_id"), "game")
    return materialize(links.dropna().distinct())


def _places(other_links: DataFrame, host_links: DataFrame) -> DataFrame:
    """Assign a compact, unique join key (``PLACE``) to every ``game`` in the links of two copies.

    A ``hosted`` game reuses a match id that the host copy uses only for it. Others get a generated id.
    """
    is_unique_id = F.count("*").over(Window.partitionBy("match_id")) == 1
    host_ids = host_links.select(
        "game", F.when(is_unique_id, F.col("match_id")).alias("id")
    )
    games = host_ids.unionByName(other_links.select("game"), allowMissingColumns=True)
    games = games.groupBy("game").agg(F.min("id").alias("id"))
    join_key = F.coalesce("id", F.monotonically_increasing_id()).alias("place")
    return materialize(
        games.select("game", join_key, F.isnotnull("id").alias("hosted"))
    )


class _ComparisonSide:
    """One copy's rows: those keyed by game and the orphans."""

    def __init__(
        self, tables: Tables, links: DataFrame, places: DataFrame, is_host: bool
    ):
        self._tables = tables._asdict()
        self._links = links
        self._is_host = is_host
        key_map = links.join(places, "game").drop("game")
        is_unchanged = (
            F.lit(is_host) & F.col("hosted") & (F.col("place") == F.col("match_id"))
        )
        self._moves = materialize(key_map.filter(~is_unchanged))

    def placed(self, table_name: str) -> DataFrame:
        """Return matches with their ``game``, or child rows with the ``PLACE`` key of each of their games.

        Nearly all host rows already have their join key as ``match_id``, so the host's join is small.
        Its orphan rows get a key that matches no game.
        """
        df = self._tables[table_name]
        if table_name == "matches":
            return _with_game_key(df)
        if not self._is_host:
            return df.join(self._moves, "match_id")
        return df.join(self._moves, "match_id", "left").withColumns(
            {
                "place": F.coalesce("place", "match_id"),
                "hosted": F.coalesce("hosted", F.lit(True)),
            }
        )

    def without_game(self, table_name: str) -> DataFrame:
        """Return orphan rows. Orphan ids are few, so finding them first avoids reshuffling the rows."""
        df = self._tables[table_name]
        if table_name == "matches":
            return df.filter(" OR ".join(f"{column} IS NULL" for column in MATCH_KEY))
        orphan_ids = (
            df.select("match_id").distinct().join(self._links, "match_id", "left_anti")
        )
        orphan_ids = materialize(orphan_ids.toDF("unknown_id"))
        return df.join(orphan_ids, F.equal_null("match_id", "unknown_id"), "left_semi")


def _diff_rows(dfs_by_copy: Mapping[str, DataFrame], places: DataFrame) -> DataFrame:
    """Count shared and unmatched rows per game and distinct content, keeping only unmatched content."""
    combined = union_with_tag(dfs_by_copy, "copy")
    key = ["game"]
    if "game" not in combined.columns:
        combined = combined.join(places.hint("shuffle_hash"), PLACE)
        key = [*PLACE, "game"]
    value_columns = combined.drop("copy", *key, *EXCLUDED_COLUMNS).columns

    def aggregate_copy(copy: str) -> tuple[Column, Column]:
        in_copy = F.col("copy") == copy
        max_id = F.max(F.when(in_copy, F.col("id")))
        return F.count_if(in_copy), F.struct(
            F.lit(copy).alias("copy"), max_id.alias("id"), *value_columns
        )

    (n_left, left_row), (n_right, right_row) = map(aggregate_copy, dfs_by_copy)
    return (
        combined.groupBy(*key, *value_columns)
        .agg(
            F.least(n_left, n_right).alias("shared"),
            F.abs(n_left - n_right).alias("times"),
            F.when(n_left > n_right, left_row)
            .when(n_left < n_right, right_row)
            .alias("leftover"),
        )
        .drop(*PLACE, *value_columns)
    )


def compare_copies(copies: Mapping[str, Tables], folder: str) -> ComparisonResult:
    """Compare two named copies and write the results to a new folder. Neither copy is modified."""
    if len(copies) != 2:
        raise ValueError(f"a comparison takes two copies, not {len(copies)}")
    spark = next(iter(copies.values())).matches.sparkSession
    table_pairs = (dict(zip(copies, dfs)) for dfs in zip(*copies.values()))
    tune_shuffle_partitions(*(union_with_tag(pair, "copy") for pair in table_pairs))

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(f"{folder}/{path}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{path}")

    def diff_table(name: str) -> tuple[DataFrame, DataFrame]:
        dfs_by_copy = {copy: side.placed(name) for copy, side in sides.items()}
        diff = materialize(_diff_rows(dfs_by_copy, join_keys))
        unmatched = diff.filter("times > 0").select("game", "times", "leftover.*")
        counts = diff.select("game.*", "shared", "times", "leftover.copy")
        return counts.withColumn("table_name", F.lit(name)), write_and_reload(
            unmatched, f"leftovers/{name}"
        )

    def write_orphans(name: str) -> DataFrame:
        orphans = union_with_tag(
            {copy: side.without_game(name) for copy, side in sides.items()}, "copy"
        )
        return write_and_reload(orphans, f"without_game/{name}")

    def map_tables(func: Callable[[str], object]) -> list:
        return in_parallel(spark, *(partial(func, name) for name in Tables._fields))

    with temporary_steps(spark):
        links = in_parallel(
            spark, *(partial(_links, tables.matches) for tables in copies.values())
        )
        join_keys = _places(*links)
        side_builders = (
            partial(_ComparisonSide, tables, copy_links, join_keys, is_host)
            for tables, copy_links, is_host in zip(
                copies.values(), links, (False, True)
            )
        )
        sides = dict(zip(copies, in_parallel(spark, *side_builders), strict=True))
        diffs, orphans = in_parallel(
            spark, *(partial(map_tables, f) for f in (diff_table, write_orphans))
        )
        counts, unmatched = zip(*diffs)
        unmatched_counts = (
            F.sum(F.when(F.col("copy") == copy, F.col("times")).otherwise(0)).alias(
                f"only_{copy}"
            )
            for copy in copies
        )
        by_game = reduce(DataFrame.union, counts).groupBy(*MATCH_KEY, "table_name")
        summary = write_and_reload(
            by_game.agg(F.sum("shared").alias("shared"), *unmatched_counts), "summary"
        )
    return ComparisonResult(summary, Tables(*unmatched), Tables(*orphans))
