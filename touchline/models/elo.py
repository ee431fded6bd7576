"""Club Elo ratings, updated sequentially by match day.

Each day depends on the previous one, so one Spark job per day would be dominated by scheduling
overhead. Instead, each block of connected clubs is replayed in a single task. Oversized blocks are
split recursively by date: each half is smaller and decomposes into more blocks, down to a single
day, whose matches are independent. The result is exact in every case.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.football import has_result
from touchline.models.blocks import ROWS_PER_TASK, with_blocks
from touchline.operators.sizes import split_by_group_size
from touchline.runtime import materialize, runs_in_tasks

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 60
RATING_SCALE = 400
K_FACTOR = 20

_CHANGES_SCHEMA = "league string, team string, played bigint, change double"


def _home_rating_change(
    result: Column | np.ndarray, rating_diff: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the home side's rating change, given its result and the home-minus-away rating."""
    return K_FACTOR * (
        result - 1 / (1 + 10 ** (-(rating_diff + HOME_ADVANTAGE) / RATING_SCALE))
    )


@runs_in_tasks
def _replay_block(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["day", "id"])
    codes, teams = pd.factorize(pd.concat([games["home_team"], games["away_team"]]))
    home, away = np.split(codes, 2)
    result = games["result"].to_numpy()
    rating_diff = games["lead"].to_numpy()
    change = np.zeros(len(teams))
    for day_idx in np.split(
        np.arange(len(games)), np.flatnonzero(np.diff(games["day"])) + 1
    ):
        delta = _home_rating_change(
            result[day_idx],
            rating_diff[day_idx] + change[home[day_idx]] - change[away[day_idx]],
        )
        np.add.at(change, home[day_idx], delta)
        np.subtract.at(change, away[day_idx], delta)
    league = games["league"].iloc[0]
    played = np.bincount(codes)
    return pd.DataFrame(
        {"league": league, "team": teams, "played": played, "change": change}
    )


def _single_day_changes(games: DataFrame) -> DataFrame:
    delta = _home_rating_change(F.col("result"), F.col("lead"))
    delta_by_team = F.create_map("home_team", delta, "away_team", -delta)
    return games.select(
        "league",
        F.explode(delta_by_team).alias("team", "change"),
        F.lit(1).alias("played"),
    )


def _apply_rating_changes(games: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the rating difference (``lead``) with the changes from earlier matches."""
    for side, sign in (("home_team", 1), ("away_team", -1)):
        side_changes = changes.select("league", F.col("team").alias(side), "change")
        games = games.join(side_changes, ["league", side], "left")
        rating_diff = F.col("lead") + sign * F.zeroifnull("change")
        games = games.withColumn("lead", rating_diff).drop("change")
    return games


def _replay_in_two_periods(games: DataFrame, rows_per_task: int) -> DataFrame:
    first_day, last_day = games.agg(F.min("day"), F.max("day")).first()
    if first_day == last_day:
        return _single_day_changes(games)
    is_early = F.col("day") <= (first_day + last_day) // 2
    early_changes = materialize(_changes(games.where(is_early), rows_per_task))
    return early_changes.unionByName(
        _changes(
            materialize(_apply_rating_changes(games.where(~is_early), early_changes)),
            rows_per_task,
        )
    )


def _changes(games: DataFrame, rows_per_task: int) -> DataFrame:
    """Return each club's total rating change. ``lead`` must reflect ratings before all ``games``."""
    block_key = ["league", "block"]
    small_blocks, large_blocks = split_by_group_size(
        with_blocks(games, ["league"], rows_per_task), block_key, rows_per_task
    )
    changes = small_blocks.groupBy(block_key).applyInPandas(
        _replay_block, _CHANGES_SCHEMA
    )
    if large_blocks is None:
        return changes
    by_team = _replay_in_two_periods(
        materialize(large_blocks.drop("block")), rows_per_task
    ).groupBy("league", "team")
    sums = (F.sum(name).alias(name) for name in ("played", "change"))
    return changes.unionByName(by_team.agg(*sums))


def elo_ratings(matches: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each club's final rating per league. Same-day matches use start-of-day ratings."""
    goal_diff = F.col("home_score").cast("long") - F.col("away_score")
    games = matches.where(
        has_result() & (F.col("home_team") != F.col("away_team"))
    ).select(
        "id",
        "league",
        "home_team",
        "away_team",
        F.unix_date("date").alias("day"),
        ((F.signum(goal_diff) + 1) / 2).alias("result"),
        F.lit(0.0).alias("lead"),
    )
    rating = (INITIAL_RATING + F.col("change")).alias("rating")
    return _changes(games, rows_per_task).select("league", "team", "played", rating)
