"""Backfill of player stats from landed files, for matches missing from the player feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.clubs import with_club_keys
from touchline.operators.games import deduplicate_games, valid_games
from touchline.operators.ids import IdAllocator
from touchline.operators.linking import (
    build_game_routes,
    select_target_matches,
    with_decimal_metrics,
)
from touchline.operators.player_files import LINE_COLUMNS, parse_files
from touchline.operators.validation import rejected_player_rows
from touchline.runtime import in_parallel, materialize, tune_shuffle_partitions
from touchline.schemas import GAME_KEY
from touchline.warehouse.store import Warehouse


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Quarantine the parsed lines and files that have a rejection reason."""
    rejected = lines.filter(F.isnotnull("reason")).select(LINE_COLUMNS)
    warehouse.add_aside("rejected_player_files", rejected, ["file_id", "line_no"])


def backfill_players(
    warehouse: Warehouse, files: DataFrame, match_feed: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Backfill each match that has no player rows from the first file with valid rows for it.

    Returns the ``match_id`` and ``file_id`` of the backfilled matches. Reruns are idempotent.
    """
    spark = warehouse.spark
    table = warehouse.player_stats
    lines, games, highest_ids = in_parallel(
        spark,
        lambda: materialize(parse_files(files)),
        lambda: materialize(with_club_keys(deduplicate_games(match_feed), aliases)),
        warehouse.highest_ids,
    )
    tune_shuffle_partitions(lines)
    parsed_rows = lines.filter(F.isnull("reason")).drop("reason")
    valid = valid_games(games)
    matches = with_club_keys(warehouse.matches.read(), aliases)
    loaded_match_ids = table.read().select("match_id").distinct()
    to_backfill = select_target_matches(valid, matches).join(
        loaded_match_ids, "match_id", "left_anti"
    )
    player_rows = parsed_rows.dropna(subset=["team", "player_name"])
    first_files = (
        player_rows.select(*GAME_KEY, "file_id")
        .distinct()
        .join(build_game_routes(valid, to_backfill), GAME_KEY)
        .groupBy("match_id")
        .agg(F.min("file_id").alias("file_id"))
    )
    lines_with_reasons = lines.unionByName(rejected_player_rows(parsed_rows, games))
    backfilled, _ = in_parallel(
        spark,
        lambda: materialize(first_files),
        lambda: quarantine_lines(warehouse, lines_with_reasons),
    )
    new_rows = with_decimal_metrics(
        player_rows.drop("text").join(backfilled, "file_id")
    )
    table.append(
        IdAllocator(highest_ids["player_stats"]).number(
            new_rows, ["file_id", "line_no"]
        )
    )
    return backfilled
