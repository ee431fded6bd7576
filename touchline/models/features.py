"""Point-in-time pre-match features for the home and away sides.

Every feature uses strictly earlier days only. Club history is aggregated per day before windowing.
Player history is deduplicated to one row per match and name spelling.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.bundles import Tables
from touchline.functions.names import fold, abbreviate_name
from touchline.operators.clubs import with_canonical_name
from touchline.operators.form import CLUB_KEY, CLUB_DAY_KEY
from touchline.operators.match_detail import (
    POSITION_PATTERNS,
    SIDE_KEY,
    count_starters_by_position,
)
from touchline.operators.stacking import union_with_tag
from touchline.operators.standings import explode_sides
from touchline.runtime import materialize, tune_shuffle_partitions

# Rates are smoothed with this many pseudo-matches at the prior mean, so no history means average.
PRIOR_MATCHES = 5
PRIOR_GOALS = 1.35
# Values well above this are scaled logarithmically, so an outlier cannot dominate an average.
COMPRESSION_SCALE = 10
# Lookback window for each club feature horizon. None means unbounded.
HORIZON_DAYS = {"lately": 90, "overall": None}
CLUB_METRICS = ["gf", "ga", "xg_for", "xg_against"]
CLUB_FEATURES = [
    f"{metric}_{horizon}" for metric in CLUB_METRICS for horizon in HORIZON_DAYS
]

# Per-match prior means for a starter, for the statistics provider's and lineup provider's metrics.
METRIC_PRIORS = {"xg": 0.11, "xa": 0.08, "xg_chain": 0.3}
ACTION_PRIORS = {"shots_on_target": 0.4, "goals_conceded": PRIOR_GOALS}
STARTER_FEATURES = [
    *(f"starters_{name}" for name in METRIC_PRIORS | ACTION_PRIORS),
    *POSITION_PATTERNS,
]


def _compress_outliers(col_name: str) -> Column:
    """Apply a smooth, monotonic asinh transform, clipping negative values to zero."""
    value = F.col(col_name).cast("double")
    compressed = F.when(value < 0, 0).otherwise(
        COMPRESSION_SCALE * F.asinh(value / COMPRESSION_SCALE)
    )
    # Fixed-precision decimals sum exactly, so features do not depend on row order.
    return compressed.cast("decimal(9,6)")


def _aggregate_daily(df: DataFrame, key: list[str], metrics: list[str]) -> DataFrame:
    return df.groupBy(*key, "date").agg(
        *(
            F.sum(_compress_outliers(name)).cast("double").alias(f"{name}_sum")
            for name in metrics
        ),
        *(F.count(name).alias(f"{name}_count") for name in metrics),
    )


def _lookback_window(key: list[str], days: int | None = None) -> WindowSpec:
    start = Window.unboundedPreceding if days is None else -days
    return Window.partitionBy(*key).orderBy(F.unix_date("date")).rangeBetween(start, -1)


def _smoothed_rate(total: Column, match_count: Column, prior: float) -> Column:
    return (F.zeroifnull(total) / prior + PRIOR_MATCHES) / (
        F.zeroifnull(match_count) + PRIOR_MATCHES
    )


def _trailing_rate(
    key: list[str], metric: str, prior: float, days: int | None = None
) -> Column:
    """Return the smoothed mean over the preceding ``days`` (all if None), relative to ``prior``."""
    sums = (
        F.sum(f"{metric}_{suffix}").over(_lookback_window(key, days))
        for suffix in ("sum", "count")
    )
    return _smoothed_rate(*sums, prior)


def _join_home_away_features(
    matches: DataFrame,
    side_features: DataFrame,
    join_key: list[str],
    features: list[str],
) -> DataFrame:
    """Join features as ``home_...`` and ``away_...``, filling missing values with 0 (average)."""
    for venue in ("home", "away"):
        renames = {name: f"{venue}_{name}" for name in ("team", *features)}
        matches = matches.join(
            side_features.withColumnsRenamed(renames),
            [*join_key, renames["team"]],
            "left",
        )
        matches = matches.fillna(0, [renames[name] for name in features])
    return matches


def with_club_features(matches: DataFrame) -> DataFrame:
    """Add ``CLUB_FEATURES`` for both clubs: the log of their trailing goal and xG rates."""
    log_rates = (
        F.log(_trailing_rate(CLUB_KEY, metric, PRIOR_GOALS, days)).alias(
            f"{metric}_{horizon}"
        )
        for metric in CLUB_METRICS
        for horizon, days in HORIZON_DAYS.items()
    )
    club_features = materialize(
        _aggregate_daily(explode_sides(matches), CLUB_KEY, CLUB_METRICS).select(
            *CLUB_DAY_KEY, *log_rates
        )
    )
    return _join_home_away_features(
        matches, club_features, ["league", "date"], CLUB_FEATURES
    )


def _build_appearances(tables: Tables, aliases: DataFrame) -> DataFrame:
    """Combine both providers' outlier-compressed metrics, deduplicated per player and match.

    Players are matched across providers with ``abbreviate_name``. Unlike record linkage over whole
    squads, it depends only on the name, so later rows cannot change the match. The join that adds
    dates also co-locates duplicates, so the rows are shuffled only once.
    """
    key = [*SIDE_KEY, "player_name"]
    metrics = [*METRIC_PRIORS, *ACTION_PRIORS]
    stats = with_canonical_name(tables.player_stats, aliases)
    combined = stats.unionByName(
        tables.lineups.filter("is_starter"), allowMissingColumns=True
    )
    match_dates = tables.matches.select(F.col("id").alias("match_id"), "league", "date")
    return (
        combined.select(
            *key,
            "is_starter",
            *(_compress_outliers(name).alias(name) for name in metrics),
        )
        .join(match_dates.hint("shuffle_hash"), "match_id")
        .dropna(subset=[*key, "league", "date"])
        .groupBy(*key, "league", "date")
        .agg(*(F.max(name).alias(name) for name in (*metrics, "is_starter")))
        .withColumn("player", abbreviate_name(fold(F.col("player_name"))))
        .drop("player_name")
    )


def with_starter_features(
    matches: DataFrame, tables: Tables, aliases: DataFrame
) -> DataFrame:
    """Add ``STARTER_FEATURES`` for both sides: the starters' trailing rates and the formation.

    Club names in ``matches`` must already be canonical.
    """
    tune_shuffle_partitions(union_with_tag(tables.children(), "source"))
    priors = METRIC_PRIORS | ACTION_PRIORS
    window = _lookback_window(["player", *CLUB_KEY])

    def compute_rate(metric: str) -> Column:
        total = F.sum(metric).over(window).cast("double")
        match_count = F.count(metric).over(window)
        return _smoothed_rate(total, match_count, priors[metric]).alias(metric)

    outfield_count = F.greatest(sum(map(F.col, POSITION_PATTERNS)), F.lit(1))
    side_features = (
        _build_appearances(tables, aliases)
        .select(*SIDE_KEY, "is_starter", *map(compute_rate, priors))
        .filter("is_starter")
        .groupBy(SIDE_KEY)
        .agg(
            *(
                F.log(F.avg(_compress_outliers(name))).alias(f"starters_{name}")
                for name in priors
            )
        )
        .join(count_starters_by_position(tables.lineups), SIDE_KEY)
        .withColumns(
            {
                position: F.col(position) / outfield_count - 1 / len(POSITION_PATTERNS)
                for position in POSITION_PATTERNS
            }
        )
    )
    side_features = materialize(side_features.withColumnRenamed("match_id", "id"))
    return _join_home_away_features(matches, side_features, ["id"], STARTER_FEATURES)
