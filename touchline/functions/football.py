"""Column expressions for starter status, league points and match outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIN_POINTS = 3
DRAW_POINTS = 1
BENCH_POSITION = "Substitute"


def is_starter(position: Column) -> Column:
    """Return true unless the position is exactly ``BENCH_POSITION``. Null counts as a starter."""
    return ~position.eqNullSafe(BENCH_POSITION)


def points(scored: Column, conceded: Column) -> Column:
    """Return the league points for a result, or 0 if either score is null."""
    return (
        F.when(scored > conceded, WIN_POINTS)
        .when(scored == conceded, DRAW_POINTS)
        .otherwise(0)
    )


def has_result() -> Column:
    """Return whether both scores of a match are non-null."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def outcome() -> Column:
    """Return the match outcome ('home', 'draw' or 'away'), or null if either score is null."""
    home = F.col("home_score")
    away = F.col("away_score")
    return (
        F.when(home > away, "home").when(home == away, "draw").when(home < away, "away")
    )


def poisson_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Return a struct with ``home`` win and ``draw`` probabilities for independent Poisson scores.

    The sum over scores is truncated with a remaining tail probability below 1e-12. Probability
    masses are tracked in log space to avoid underflow for large means.
    """

    def log_ratio(mean: Column, goals: Column) -> Column:
        return F.coalesce(F.log(mean / (goals + 1)), F.lit(float("-inf")))

    def accumulate(acc: Column, goals: Column) -> Column:
        home_pmf = F.exp(acc["log_home"])
        away_pmf = F.exp(acc["log_away"])
        return F.struct(
            (acc["home"] + home_pmf * acc["away_fewer"]).alias("home"),
            (acc["draw"] + home_pmf * away_pmf).alias("draw"),
            (acc["away_fewer"] + away_pmf).alias("away_fewer"),
            (acc["log_home"] + log_ratio(home_mean, goals)).alias("log_home"),
            (acc["log_away"] + log_ratio(away_mean, goals)).alias("log_away"),
        )

    initial = F.struct(
        *(F.lit(0.0).alias(name) for name in ("home", "draw", "away_fewer")),
        (-home_mean).alias("log_home"),
        (-away_mean).alias("log_away"),
    )
    max_goals = F.ceil(home_mean + 8 * F.sqrt(home_mean) + 8).cast("int")
    return F.aggregate(F.sequence(F.lit(0), max_goals), initial, accumulate)
