"""K-means clustering of playing styles by xG, xA and xG buildup per 90 minutes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import total
from touchline.operators.leaderboards import PLAYER_KEY
from touchline.runtime import materialize

RATES = {"xg_90": "xg", "xa_90": "xa", "buildup_90": "xg_buildup"}
PLAYERS_PER_TASK = 100_000
MIN_TASKS = 4
# A rate with a standard deviation below this is constant apart from floating-point error.
MIN_STDDEV = 1e-12


def rates_per_90(player_stats: DataFrame, minutes_threshold: int = 900) -> DataFrame:
    """Compute per-90 ``RATES`` across all seasons for players above ``minutes_threshold``."""
    minutes = total("minutes")
    rates = (
        F.try_divide(90 * total(metric).cast("double"), minutes).alias(rate)
        for rate, metric in RATES.items()
    )
    players = player_stats.groupBy(PLAYER_KEY).agg(minutes.alias("minutes"), *rates)
    return players.filter(F.col("minutes") > minutes_threshold).drop("minutes")


def cluster_player_styles(
    player_stats: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each regular player's rates and ``cluster``, fit on rates scaled to unit variance."""
    players = materialize(rates_per_90(player_stats))
    num_players, *stddevs = players.agg(F.count("*"), *map(F.stddev_pop, RATES)).first()
    scaled = [
        F.col(rate) / stddev
        for rate, stddev in zip(RATES, stddevs, strict=True)
        if num_players and stddev > MIN_STDDEV
    ]
    if not scaled:
        return players.withColumn("cluster", F.lit(0))
    features_df = players.withColumn("features", array_to_vector(F.array(*scaled)))
    # K-means initialization samples per partition, so partitioning and order must be deterministic.
    num_partitions = max(MIN_TASKS, num_players // PLAYERS_PER_TASK)
    training_df = features_df.repartition(
        num_partitions, *PLAYER_KEY
    ).sortWithinPartitions(PLAYER_KEY)
    estimator = KMeans(
        k=num_clusters, seed=seed, maxIter=200, tol=3e-3, predictionCol="cluster"
    )
    model = estimator.fit(training_df)
    return model.transform(features_df).drop("features")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the player count and mean rates for each cluster."""
    means = (F.avg(rate).alias(rate) for rate in RATES)
    return clustered.groupBy("cluster").agg(F.count("*").alias("players"), *means)
