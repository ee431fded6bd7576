"""Monte Carlo simulation of each league's remaining fixtures.

Goals are sampled from a generator seeded by the fixture id, so both clubs get the same results even
though they are simulated independently. League positions then need only the top five ranking scores
per simulation, which are merged block by block. No task holds more than one block in memory.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import total
from touchline.runtime import materialize, runs_in_tasks, temporary_steps

# Keeps the standard error of each estimated probability at or below 0.005.
NUM_SIMULATIONS = 10_000
TOP_PLACES = 5
# Club strengths are smoothed with a prior of this many games at the league mean.
PRIOR_GAMES = 5
# Approximate number of clubs per block, and the number of blocks combined in each merge.
BLOCK_SIZE = 64
CLUB_KEY = ["league", "team"]
BLOCK_KEY = ["league", "block"]


def _poisson_pmf(mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Return Poisson counts and their probabilities, truncating the negligible tails."""
    half_width = 10 * math.sqrt(mean) + 10
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_weights = np.cumsum(np.log(mean / np.maximum(counts, 1)))
    weights = np.exp(log_weights - log_weights.max())
    return counts, weights / weights.sum()


def expected_points(scoring_rate: float, conceding_rate: float) -> float:
    """Compute one game's expected points analytically from the mean goals scored and conceded."""
    (gf, gf_pmf), (ga, ga_pmf) = _poisson_pmf(scoring_rate), _poisson_pmf(
        conceding_rate
    )
    ga_cdf = np.concatenate([[0], np.cumsum(ga_pmf)])
    p_win, p_win_or_draw = (
        ga_cdf[np.searchsorted(ga, gf, side)] for side in ("left", "right")
    )
    return float(gf_pmf @ (2 * p_win + p_win_or_draw))


@runs_in_tasks
def _simulate_games(games: pd.DataFrame) -> pd.DataFrame:
    """Return a club's expected points and its points and goal difference gained per simulation.

    ``gains`` is serialized with the smallest integer type that fits, usually one byte per value.
    """
    gains = np.zeros((2, NUM_SIMULATIONS), np.int64)
    expected = float(games["points"].iloc[0])
    for game in games.dropna().sort_values("seed").itertuples():
        side_order = slice(None, None, 1 if game.at_home else -1)
        means = np.array([[game.scoring], [game.conceding]])[side_order]
        gf, ga = np.random.default_rng(int(game.seed, 16)).poisson(
            means, (2, NUM_SIMULATIONS)
        )[side_order]
        gains[0] += 3 * (gf > ga) + (gf == ga)
        gains[1] += gf - ga
        expected += expected_points(game.scoring, game.conceding)
    packed = gains.astype(np.min_scalar_type(-np.abs(gains).max() - 1)).tobytes()
    club = games[[*CLUB_KEY, "block", "blocks", "points", "gd", "lot"]].head(1)
    return club.assign(expected_points=expected, gains=[packed])


def _compute_ranking_scores(clubs: pd.DataFrame) -> np.ndarray:
    """Return each club's ranking score in every simulation.

    Scores are complex numbers because NumPy sorts them by real part (points) and then by imaginary
    part (goal difference plus a random tiebreaker). Tiebreakers are seeded, so they are regenerated
    rather than stored.
    """
    scores = []
    for club in clubs.itertuples():
        points, gd = np.frombuffer(
            club.gains, f"i{len(club.gains) // (2 * NUM_SIMULATIONS)}"
        ).reshape(2, NUM_SIMULATIONS)
        tiebreakers = np.random.default_rng([int(club.lot) % 2**64, 1]).random(
            NUM_SIMULATIONS
        )
        scores.append(club.points + 1j * (club.gd + tiebreakers + gd) + points)
    return np.array(scores)


def _top_scores(scores: np.ndarray) -> np.ndarray:
    """Return the ``TOP_PLACES`` highest scores per simulation, in ascending order."""
    return np.sort(scores, axis=0)[-TOP_PLACES:]


def _top_scores_in_block(clubs: pd.DataFrame) -> pd.DataFrame:
    return (
        clubs[BLOCK_KEY]
        .head(1)
        .assign(finishes=[_top_scores(_compute_ranking_scores(clubs)).tobytes()])
    )


def _merge_top_scores(blocks: pd.DataFrame) -> pd.DataFrame:
    top_scores = np.empty((0, NUM_SIMULATIONS), complex)
    for packed in blocks["finishes"]:
        top_scores = _top_scores(
            np.concatenate(
                [
                    top_scores,
                    np.frombuffer(packed, complex).reshape(-1, NUM_SIMULATIONS),
                ]
            )
        )
    return blocks[BLOCK_KEY].head(1).assign(finishes=[top_scores.tobytes()])


def _finish_probabilities(clubs: pd.DataFrame, league: pd.DataFrame) -> pd.DataFrame:
    """Estimate title and top-five probabilities for a block's clubs from the league's cutoffs.

    For a single-block league, the cutoffs are computed from the block itself.
    """
    scores = _compute_ranking_scores(clubs)
    if league.empty:
        cutoffs = _top_scores(scores)[[-1, 0]]
    else:
        cutoffs = np.frombuffer(league["marks"].iloc[0], complex).reshape(
            2, NUM_SIMULATIONS
        )
    p_title, p_top_five = (scores[:, None] >= cutoffs).mean(axis=2).T
    return clubs[[*CLUB_KEY, "expected_points"]].assign(
        p_title=p_title, p_top_five=p_top_five
    )


def _compute_cutoff_scores(simulated: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return per-simulation title and top-five cutoffs for each block of a multi-block league."""
    schema = "league string, block long, finishes binary"
    top_scores = (
        simulated.where(F.col("blocks") > 1)
        .groupBy(BLOCK_KEY)
        .applyInPandas(_top_scores_in_block, schema)
    )
    num_blocks = leagues.agg(F.max("blocks")).first()[0] or 1
    while num_blocks > 1:
        regrouped = top_scores.withColumn("block", F.expr(f"block div {BLOCK_SIZE}"))
        top_scores = regrouped.groupBy(BLOCK_KEY).applyInPandas(
            _merge_top_scores, schema
        )
        num_blocks = math.ceil(num_blocks / BLOCK_SIZE)
    row_bytes = NUM_SIMULATIONS * np.dtype(complex).itemsize
    cutoffs = F.concat(
        F.substring("finishes", -row_bytes, row_bytes),
        F.substring("finishes", 1, row_bytes),
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    league_cutoffs = top_scores.select("league", cutoffs.alias("marks")).join(
        leagues, "league"
    )
    return materialize(league_cutoffs.select("league", block_ids, "marks"))


def _unpivot_sides(fixtures: DataFrame) -> DataFrame:
    """Unpivot fixtures to one row per team, requiring a non-null league and two distinct teams."""

    def side_struct(side: str, opponent_side: str) -> Column:
        column_map = {"team": f"{side}_team", "opponent": f"{opponent_side}_team"}
        column_map |= {"gf": f"{side}_score", "ga": f"{opponent_side}_score"}
        fields = (F.col(source).alias(name) for name, source in column_map.items())
        return F.struct(*fields, F.lit(side == "home").alias("at_home"))

    has_score = (F.col("home_score") >= 0) & (F.col("away_score") >= 0)
    is_played = (
        ((F.col("status") == "Finished") & has_score)
        .eqNullSafe(True)
        .alias("is_played")
    )
    valid_fixtures = fixtures.where(
        F.isnotnull("league") & (F.col("home_team") != F.col("away_team"))
    )
    both_sides = F.inline(
        F.array(side_struct("home", "away"), side_struct("away", "home"))
    )
    return valid_fixtures.select(
        "league", F.hex("fixture_id").alias("seed"), is_played, both_sides
    )


def _compute_club_stats(sides: DataFrame) -> DataFrame:
    """Compute each club's current record, ``attack`` and ``defence``, and the league ``mean``."""
    is_played = F.col("is_played")
    gf, ga = (F.when(is_played, F.col(name)) for name in ("gf", "ga"))
    records = sides.groupBy(CLUB_KEY).agg(
        F.count_if(is_played).alias("played"),
        (3 * F.count_if(gf > ga) + F.count_if(gf == ga)).alias("points"),
        F.count_if(~is_played).alias("open_games"),
        total(gf).alias("gf"),
        total(ga).alias("ga"),
    )
    league_mean = F.when(total(gf) > 0, F.avg(gf)).otherwise(1.0).alias("mean")

    def smoothed_rate(goals_col: str) -> Column:
        return (F.col(goals_col) + PRIOR_GAMES * F.col("mean")) / (
            F.col("played") + PRIOR_GAMES
        )

    return records.join(sides.groupBy("league").agg(league_mean), "league").withColumns(
        {
            "attack": smoothed_rate("gf"),
            "defence": smoothed_rate("ga"),
            "gd": F.col("gf") - F.col("ga"),
        }
    )


def season_outlook(fixtures: DataFrame) -> DataFrame:
    """Return each club's record, expected final points, and title and top-five probabilities.

    A fixture counts as played if it is "Finished" and has a score; all others are simulated. A
    team's goals are Poisson distributed with mean attack * opponent defence / league mean. Clubs
    are ranked by points, goal difference and a random tiebreaker. Results are deterministic.
    """
    with temporary_steps(fixtures.sparkSession):
        sides = materialize(_unpivot_sides(fixtures))
        clubs = materialize(_compute_club_stats(sides))
        strengths = F.struct("attack", "defence").alias("other")
        opponents = clubs.select("league", F.col("team").alias("opponent"), strengths)
        unplayed = sides.where(~F.col("is_played")).join(
            opponents, ["league", "opponent"]
        )
        num_blocks = F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
        leagues = materialize(clubs.groupBy("league").agg(num_blocks))
        clubs_with_block = clubs.join(leagues, "league").withColumn(
            "block", F.pmod(F.hash("team"), "blocks")
        )
        games = clubs_with_block.join(unplayed, CLUB_KEY, "left").select(
            *CLUB_KEY,
            *("block", "blocks", "points", "gd", "seed", "at_home"),
            F.hash(*CLUB_KEY).alias("lot"),
            (F.col("attack") * F.col("other.defence") / F.col("mean")).alias("scoring"),
            (F.col("other.attack") * F.col("defence") / F.col("mean")).alias(
                "conceding"
            ),
        )
        # The data is small but CPU-intensive, so set the partition count regardless of its size.
        games = games.repartition(
            fixtures.sparkSession.sparkContext.defaultParallelism, *CLUB_KEY
        )
        base_schema = "league string, team string, expected_points double"
        schema = f"{base_schema}, block long, blocks long, points long, gd long, lot int, gains binary"
        simulated = materialize(
            games.groupBy(CLUB_KEY).applyInPandas(_simulate_games, schema)
        )

        with_cutoffs = simulated.groupBy(BLOCK_KEY).cogroup(
            _compute_cutoff_scores(simulated, leagues).groupBy(BLOCK_KEY)
        )
        probabilities = with_cutoffs.applyInPandas(
            _finish_probabilities, f"{base_schema}, p_title double, p_top_five double"
        )
        output_cols = [
            "played",
            "points",
            "open_games",
            "expected_points",
            "p_title",
            "p_top_five",
        ]
        return materialize(
            clubs.join(probabilities, CLUB_KEY).select(*CLUB_KEY, *output_cols),
            lasting=True,
        )
