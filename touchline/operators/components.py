"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.runtime import materialize


def _node_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias("holder")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. On
    average this removes a constant fraction of the nodes regardless of topology, so the graph keeps
    shrinking and the iteration count is logarithmic. Hashes are seeded, so labels are deterministic.
    """
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    edges = materialize(
        edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge))).distinct()
    )
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        seed = len(mappings)
        representative = F.least(
            F.min(_node_priority("b", seed)), _node_priority("a", seed)
        )["holder"]
        mapping = materialize(
            edges.groupBy("a").agg(representative).toDF("node", "component")
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
        contracted = edges.select("new_a", "new_b").toDF("a", "b")
        edges = materialize(contracted.filter(F.col("a") != F.col("b")).distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
