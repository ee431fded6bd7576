"""Canonicalize club names across a warehouse and merge the resulting duplicate matches.

The job first persists a plan: a mapping of duplicate to surviving match IDs, and the files with
rows to update. It then rewrites only those files, child tables before matches. A restarted job
resumes from the saved plan, and files already rewritten are no longer part of their table. No alias
is therefore applied twice, even if it maps to a spelling that has an alias of its own.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.clubs import (
    with_canonical_name,
    with_canonical_clubs,
    with_club_keys,
)
from touchline.operators.games import build_key_map
from touchline.operators.stacking import union_with_tag
from touchline.runtime import (
    SKEW_SETTINGS,
    apply_defaults,
    broadcast_if_small,
    in_parallel,
    materialize,
    temporary_steps,
)
from touchline.schemas import CANONICAL_KEY, LONG, MATCH_KEY, TEXT
from touchline.sources.table import FILE, Table, file_key
from touchline.warehouse.store import Warehouse

_ID_REMAP_SCHEMA = schemas.columns(match_id=LONG, survivor_id=LONG)
_FILES_SCHEMA = schemas.columns(table_name=TEXT, file=TEXT)


def canonicalize_club_names(warehouse: Warehouse, aliases: DataFrame) -> None:
    """Canonicalize club names in matches and player stats; lineups are already canonical.

    Matches are then deduplicated by natural key: the one with the highest ID survives, and child
    rows of the duplicates are remapped to it. The duplicates move to the ``merged_matches`` side
    output with their original spellings. No child rows are deleted. An interrupted run is resumed
    by the next one.
    """
    spark = warehouse.spark
    plan_dir = f"{warehouse.root}/unifying"
    apply_defaults(spark, SKEW_SETTINGS)
    remap_table = Table(spark, f"{plan_dir}/moves", _ID_REMAP_SCHEMA).create()
    files_table = Table(spark, f"{plan_dir}/files", _FILES_SCHEMA).create()
    if not files_table.folders():
        with temporary_steps(spark):
            _plan(warehouse, aliases, remap_table, files_table)
    files = dict(
        files_table.read().groupBy("table_name").agg(F.collect_list("file")).collect()
    )
    _apply_canonicalization(warehouse, aliases, remap_table.read(), files)
    files_table.drop()


def _plan(
    warehouse: Warehouse, aliases: DataFrame, remap_table: Table, files_table: Table
) -> None:
    matches = materialize(with_club_keys(warehouse.matches.located(), aliases))
    duplicate_keys = build_key_map(matches).filter("candidates > 1")
    survivors = duplicate_keys.withColumnRenamed("match_id", "survivor_id")
    duplicates = materialize(
        matches.join(survivors, CANONICAL_KEY).filter("id != survivor_id")
    )
    id_remap = duplicates.select(F.col("id").alias("match_id"), "survivor_id")
    in_parallel(
        warehouse.spark,
        lambda: remap_table.replace(id_remap),
        lambda: warehouse.add_aside("merged_matches", duplicates, ["id", *MATCH_KEY]),
    )

    non_canonical = matches.filter("home_team != home_key OR away_team != away_key")
    alias_names = aliases.filter("spelling != canonical").select(
        F.col("spelling").alias("team")
    )
    players, lineups = (table.located() for table in warehouse.children.values())

    def find_matching_files(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
        return (
            df.select(join_key, FILE)
            .distinct()
            .join(keys, join_key, "left_semi")
            .select(FILE)
        )

    to_rewrite = {
        "matches": non_canonical.select(FILE).union(duplicates.select(FILE)),
        "player_stats": find_matching_files(players, id_remap, "match_id").union(
            find_matching_files(players, alias_names, "team")
        ),
        "lineups": find_matching_files(lineups, id_remap, "match_id"),
    }
    files_table.append(
        union_with_tag(to_rewrite, "table_name")
        .distinct()
        .withColumn("file", file_key())
    )


def _apply_canonicalization(
    warehouse: Warehouse,
    aliases: DataFrame,
    id_remap: DataFrame,
    files: dict[str, list[str]],
) -> None:
    aliases, id_remap = broadcast_if_small(aliases), broadcast_if_small(id_remap)

    def remap_match_ids(df: DataFrame) -> DataFrame:
        joined = df.join(id_remap, "match_id", "left")
        return joined.withColumn("match_id", F.coalesce("survivor_id", "match_id"))

    def deduplicate_and_canonicalize(matches: DataFrame) -> DataFrame:
        deduplicated = matches.join(
            id_remap, F.col("id") == F.col("match_id"), "left_anti"
        )
        return with_canonical_clubs(deduplicated, aliases)

    transforms = {
        "player_stats": lambda df: with_canonical_name(remap_match_ids(df), aliases),
        "lineups": remap_match_ids,
        "matches": deduplicate_and_canonicalize,
    }

    def rewrite_files(name: str) -> None:
        warehouse.tables[name].rewrite(files.get(name, ()), transforms[name])

    in_parallel(
        warehouse.spark, *(partial(rewrite_files, name) for name in warehouse.children)
    )
    rewrite_files("matches")
