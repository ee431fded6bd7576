"""For each set, the set of another collection that shares the most members with it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import keep_first
from touchline.runtime import SKEW_SETTINGS, apply_defaults, materialize


def best_overlap(
    seekers: DataFrame, candidates: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add to each seeker the ``best`` candidate of its group and the number of ``shared`` members.

    Both inputs hold sorted arrays in ``members``; candidates also have a ``name``, the lowest of
    which wins a tie. A seeker that shares nothing gets null and 0.

    The answer is exact without comparing all pairs. Equal sets are looked at once. A set first
    meets only the holders of its rarest member. If the best of those shares all but k members,
    whoever is as good must hold one of the k + 1 rarest, so only those are followed up.
    """
    # One large group makes its members hot keys. Joins of written tables can be split on them.
    apply_defaults(seekers.sparkSession, SKEW_SETTINGS)
    seeker_key = [*group, "members"]
    holders = materialize(
        candidates.groupBy(*group, F.col("members").alias("held"))
        .agg(F.min("name").alias("best"))
        .withColumn("member", F.explode("held"))
    )
    rarity = materialize(holders.groupBy(*group, "member").count())
    own = Window.partitionBy(*seeker_key)
    probes = materialize(
        seekers.select(seeker_key)
        .distinct()
        .withColumn("member", F.explode("members"))
        .join(rarity, [*group, "member"])
        .withColumn("rank", F.row_number().over(own.orderBy("count", "member")))
        .withColumn("still_possible", F.count("*").over(own) - F.col("rank") + 1)
    )

    def best_of(pairs: DataFrame) -> DataFrame:
        return keep_first(pairs, seeker_key, [-F.col("shared"), "best"])

    def meet(some_probes: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("members", "held")).cast("long")
        pairs = some_probes.select(*seeker_key, "member").join(
            holders, [*group, "member"]
        )
        return pairs.select(*seeker_key, "best", shared.alias("shared"))

    first = best_of(meet(probes.filter(F.col("rank") == 1)))
    open_probes = probes.join(first, seeker_key).filter(
        (F.col("rank") > 1) & (F.col("still_possible") >= F.col("shared"))
    )
    best = best_of(first.unionByName(meet(open_probes)))
    return seekers.join(best, seeker_key, "left").fillna(0, "shared")
