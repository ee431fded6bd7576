"""Detect dense clusters: stories with enough articles to skew their LSH buckets.

The embeddings in a dense cluster point in nearly the same direction, so hashing cannot separate
them. Subtracting the cluster centroid spreads them over the sphere again, so that subtopics hash
to different buckets (Andoni and Razenshteyn, 2015).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.signatures import Signatures
from touchline.models.vectors import unit, unpacked
from touchline.operators.components import connected_components
from touchline.operators.ranking import top_n_per_group
from touchline.runtime import materialize, runs_in_tasks

# A subcluster is dense if it holds at least this fraction of a random shard of an oversized bucket.
DENSE_CLUSTER_FRACTION = 1 / 8
# Articles sampled per centroid. Affects performance only: any centroid gives correct results.
CENTROID_SAMPLE_SIZE = 512


@runs_in_tasks
def _find_large_subclusters(shard: pa.Table, signatures: Signatures) -> pa.Table:
    shard = shard.sort_by("src_order")
    ids = shard["src_order"].to_numpy()
    first_idx = signatures.clumps(shard["signature"].to_pylist())
    is_large = np.bincount(first_idx + 1)[
        first_idx + 1
    ] >= DENSE_CLUSTER_FRACTION * len(shard)
    return pa.table({"a": ids, "b": ids[first_idx]}).filter(is_large & (first_idx >= 0))


def _compute_centroid(members: pa.Table) -> pa.Table:
    centroid = unit(unpacked(members.sort_by("src_order")["vector"])).mean(axis=0)
    return pa.table(
        {
            "crowd": members["crowd"][:1],
            "centre": [centroid.astype(np.float32).tobytes()],
        }
    )


def find_dense_clusters(
    hashed: DataFrame, signatures: Signatures, rows_per_shard: int
) -> DataFrame | None:
    """Map each clustered ``src_order`` to its cluster ID (``crowd``), or return None if there are none.

    Buckets spanning more than two shards are subclustered per shard. Large subclusters that share
    an article are merged into one dense cluster, identified by a member's ID. Shards are never
    compared with each other, so the cost is linear.
    """
    bucketed = hashed.select("src_order", "signature", F.explode("cells").alias("cell"))
    num_shards = F.ceil(F.count("*") / rows_per_shard).alias("strips")
    oversized_buckets = (
        bucketed.groupBy("cell").agg(num_shards).filter(F.col("strips") > 2)
    )
    if oversized_buckets.isEmpty():
        return None
    edges = (
        bucketed.join(materialize(oversized_buckets), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("cell", "src_order"), "strips"))
        .applyInArrow(
            lambda shard: _find_large_subclusters(shard, signatures),
            "a bigint, b bigint",
        )
    )
    clusters = materialize(connected_components(edges).toDF("src_order", "crowd"))
    return None if clusters.isEmpty() else clusters


def with_centroids(
    clusters: DataFrame, vectors: DataFrame, rows_per_shard: int
) -> DataFrame:
    """Add each member's ``vector`` and, via a salted join, its cluster centroid (``centre``)."""
    id_hash = F.xxhash64("src_order")
    sample = top_n_per_group(
        clusters, ["crowd"], [id_hash, "src_order"], CENTROID_SAMPLE_SIZE
    )
    by_cluster = sample.join(vectors, "src_order").groupBy("crowd")
    centroids = by_cluster.applyInArrow(
        _compute_centroid, "crowd bigint, centre binary"
    )
    num_shards = F.ceil(F.count("*") / rows_per_shard).alias("strips")
    shard_counts = materialize(clusters.groupBy("crowd").agg(num_shards))
    salts = F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("strip")
    replicated_centroids = materialize(
        centroids.join(shard_counts, "crowd").select("crowd", "centre", salts)
    )
    salted = clusters.join(shard_counts, "crowd").withColumn(
        "strip", F.pmod(id_hash, "strips")
    )
    members = salted.join(vectors, "src_order").join(
        replicated_centroids, ["crowd", "strip"]
    )
    return members.select("src_order", "crowd", "vector", "centre")
