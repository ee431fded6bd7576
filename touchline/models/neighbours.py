"""Approximate nearest neighbour search over article embeddings by cosine similarity.

1. ``CrossPolytopeLSH`` hashes articles into buckets (``cells``). Each article lands in many buckets,
   more as the corpus grows, so only its ID and a 64-byte signature are shuffled.
2. Within a bucket, articles with similar signatures form a *subcluster* (``clump``), identified by
   its first article. The same story appears in many buckets, so subclusters are merged by ID.
3. Full vectors are joined once per subcluster and compared exactly. How often a vector is shuffled
   therefore depends on the size of its story, not on the size of the table.

These steps skip pairs within the same *dense cluster* (``crowd``). Its members go through a second
pass using their residuals from the cluster centroid. This resolves each article whose neighbours
are much closer to it than the centroid is. Only the rest are compared with their whole cluster.

Oversized buckets and subclusters are split into tiles, each emitting only a few rows per article.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.payloads import EMBEDDING_SIZE, is_embedding
from touchline.models.cells import CrossPolytopeLSH, plan_lsh
from touchline.models.crowds import find_dense_clusters, with_centroids
from touchline.models.signatures import Signatures, plan_signatures
from touchline.models.vectors import unit, unpacked
from touchline.operators.ranking import top_n_per_group
from touchline.runtime import apply_defaults, materialize, runs_in_tasks

# Fraction of the false negative budget allocated to signatures. The rest goes to LSH bucketing.
SIGNATURE_MISS_RATE = 0.02
# Hashing needs about 10x a vector's memory, so Arrow batches are kept small and sliced further.
VECTOR_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
VECTOR_BATCH_SIZE = 512

_HASHED_SCHEMA = "src_order bigint, signature binary, cells array<bigint>"
_SUBCLUSTERS_SCHEMA = (
    "src_order bigint, crowd bigint,"
    " clump struct<first: bigint, strips: bigint, low: bigint, high: bigint>"
)
_TILE_KEY = ["group", "strips", "low", "high"]
_PAIRS_SCHEMA = "src_order bigint, related_src_order bigint, similarity double"


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), VECTOR_BATCH_SIZE):
            yield batch.slice(start, VECTOR_BATCH_SIZE)


def _find_subclusters_in_tile(tile: pa.Table, signatures: Signatures) -> pa.Table:
    tile = tile.sort_by("src_order")
    cluster_ids = pc.coalesce(tile["crowd"], tile["src_order"]).to_numpy()
    first_idx = signatures.clumps(tile["signature"].to_pylist(), cluster_ids)
    members = tile.append_column("first", [tile["src_order"].to_numpy()[first_idx]])
    subcluster_ids = members.select(
        ["first", "strips", "low", "high"]
    ).to_struct_array()
    return (
        tile.select(["src_order", "crowd"])
        .append_column("clump", subcluster_ids)
        .filter(first_idx >= 0)
    )


def _find_nearest_in_tile(
    tile: pa.Table, count: int, min_similarity: float
) -> pa.Table:
    tile = tile.sort_by("src_order")
    ids = tile["src_order"].to_numpy()
    vectors = unit(unpacked(tile["vector"]))
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    row_idx = np.arange(len(ids))
    neighbours = []
    for _ in range(count):
        nearest_idx = cosines.argmax(axis=1)
        similarity = cosines[row_idx, nearest_idx]
        pairs = {
            "src_order": ids,
            "related_src_order": ids[nearest_idx],
            "similarity": similarity,
        }
        neighbours.append(pa.table(pairs).filter(similarity >= min_similarity))
        cosines[row_idx, nearest_idx] = -np.inf
    return pa.concat_tables(neighbours)


def _plan_oversized_groups(members: DataFrame, per_tile: int) -> DataFrame:
    """Compute the number of shards (``strips``) for each oversized group.

    The first ``loose`` shards hold the rows outside the group's largest dense cluster (``main``),
    and the remaining shards hold that cluster.
    """
    main_cluster = F.max(F.when(F.isnotnull("crowd"), F.struct("count", "crowd")))
    size = F.sum("count")
    main_size = F.coalesce(main_cluster["count"], F.lit(0))
    non_main_shards = F.ceil((size - main_size) / per_tile)
    num_shards = non_main_shards + F.ceil(main_size / per_tile)
    aggregations = {
        "size": size,
        "main": main_cluster["crowd"],
        "loose": non_main_shards,
        "strips": num_shards,
    }
    cluster_counts = members.groupBy("group", "crowd").count()
    groups = cluster_counts.groupBy("group").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return materialize(groups.filter(F.col("size") > per_tile).drop("size"))


def _tiles(members: DataFrame, per_tile: int) -> DataFrame:
    """Split each ``group`` into tiles, one per shard pair, skipping pairs within the main cluster."""
    in_main = F.col("crowd") == F.col("main")
    id_hash = F.xxhash64("strips", "src_order")
    non_main_shards = F.col("loose")
    num_shards = F.col("strips")
    shard_id = F.when(
        in_main, non_main_shards + F.pmod(id_hash, num_shards - non_main_shards)
    ).otherwise(F.pmod(id_hash, non_main_shards))
    num_paired_shards = F.when(in_main, non_main_shards).otherwise(num_shards)
    return (
        members.join(_plan_oversized_groups(members, per_tile), "group", "left")
        .fillna(1, ["loose", "strips"])
        .filter(non_main_shards > 0)
        .withColumn("own", shard_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_shards - 1)))
        .filter((num_shards == 1) | (F.col("own") != F.col("other")))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .drop("own", "other", "main", "loose")
    )


def _with_null_cluster(hashed: DataFrame) -> DataFrame:
    return hashed.withColumn("crowd", F.lit(None).cast("long"))


def clump_members(
    hashed: DataFrame, signatures: Signatures, per_tile: int
) -> DataFrame:
    """Return one row of ``src_order``, ``crowd`` and ``group`` per article and subcluster."""
    bucketed = hashed.select(
        "src_order", "crowd", "signature", F.explode("cells").alias("group")
    )
    subclusters = (
        _tiles(bucketed, per_tile)
        .groupBy(_TILE_KEY)
        .applyInArrow(
            lambda tile: _find_subclusters_in_tile(tile, signatures),
            _SUBCLUSTERS_SCHEMA,
        )
    )
    memberships = subclusters.select(
        "src_order", "crowd", F.xxhash64("clump").alias("group")
    )
    return materialize(memberships.distinct())


@runs_in_tasks
@dataclass(frozen=True)
class _NeighbourSearch:
    """The stages of a neighbour search, configured by ``find_related_articles``."""

    count: int
    least: float
    recall: float
    size: int
    per_tile: int

    @cached_property
    def signatures(self) -> Signatures:
        return plan_signatures(self.least, 1 - SIGNATURE_MISS_RATE * (1 - self.recall))

    def place(self, articles: DataFrame, num_articles: int) -> DataFrame:
        """Compute each article's ``signature``, LSH buckets (``cells``) and packed ``vector``."""
        hash_batches = partial(self._place, self._cells(num_articles))
        return materialize(
            articles.mapInArrow(hash_batches, f"{_HASHED_SCHEMA}, vector binary")
        )

    def closest(self, hashed: DataFrame) -> DataFrame:
        """Return each article's nearest neighbours, with their rank in the ``place`` column."""
        vectors = hashed.select("src_order", "vector")
        clusters = find_dense_clusters(hashed, self.signatures, self.per_tile)
        if clusters is None:
            return self._best(
                self._compare(self._clumps(_with_null_cluster(hashed)), vectors)
            )

        centred = self._centred(clusters, vectors)
        inter_cluster = self._clumps(hashed.join(clusters, "src_order", "left"))
        intra_cluster = self._clumps(_with_null_cluster(centred)).withColumn(
            "group", F.xxhash64("group")
        )
        neighbours = materialize(
            self._best(self._compare(inter_cluster.union(intra_cluster), vectors))
        )
        fallback_pairs = self._compare(self._unsettled(centred, neighbours), vectors)
        return self._best(neighbours.drop("place").union(fallback_pairs))

    def _cells(self, num_articles: int) -> CrossPolytopeLSH:
        recall = self.recall + SIGNATURE_MISS_RATE * (1 - self.recall)
        return plan_lsh(num_articles, self.per_tile // 2, self.least, recall)

    def _hashed(
        self,
        ids: pa.Array,
        vectors: np.ndarray,
        cells: CrossPolytopeLSH,
        axes: np.ndarray,
    ) -> dict:
        directions = vectors.astype(np.float32)
        signatures = self.signatures.of(directions)
        buckets = list(cells.of(directions, axes))
        return {"src_order": ids, "signature": signatures, "cells": buckets}

    def _place(
        self, cells: CrossPolytopeLSH, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        axes = cells.axes(self.size)
        for batch in _slice_batches(batches):
            vectors = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
            hashed = self._hashed(batch["src_order"], unit(vectors), cells, axes)
            yield pa.record_batch(
                hashed | {"vector": [vector.tobytes() for vector in vectors]}
            )

    def _place_by_offset(
        self, cells: CrossPolytopeLSH, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        axes = cells.axes(self.size)
        for batch in _slice_batches(batches):
            residuals = unit(unpacked(batch["vector"])) - unpacked(batch["centre"])
            hashed = self._hashed(batch["src_order"], residuals, cells, axes)
            distance = np.linalg.norm(residuals, axis=1)
            yield pa.record_batch(
                hashed | {"crowd": batch["crowd"], "distance": distance}
            )

    def _centred(self, clusters: DataFrame, vectors: DataFrame) -> DataFrame:
        """Hash members' residuals into per-cluster buckets and add their centroid ``distance``."""
        [max_cluster_size] = (
            clusters.groupBy("crowd").count().agg(F.max("count")).first()
        )
        hash_batches = partial(self._place_by_offset, self._cells(max_cluster_size))
        members = with_centroids(clusters, vectors, self.per_tile)
        hashed = members.mapInArrow(
            hash_batches, f"{_HASHED_SCHEMA}, crowd bigint, distance double"
        )
        cluster_buckets = F.transform(
            "cells", lambda bucket: F.xxhash64("crowd", bucket)
        )
        return materialize(hashed.withColumn("cells", cluster_buckets))

    def _unsettled(self, centred: DataFrame, neighbours: DataFrame) -> DataFrame:
        """Build one group per dense cluster, in which only pairs of resolved articles can be skipped.

        Any point within ``distance * sin(angle)`` of an article is within that angle of it, measured
        from the centroid. LSH covers the angle of the similarity threshold ``least``, so an article
        is resolved if only a candidate within that radius could displace a current neighbour.
        """
        kth_neighbour = neighbours.filter(F.col("place") == self.count).select(
            "src_order", "similarity"
        )
        similarity_bound = 1 - (1 - self.least**2) * F.col("distance") ** 2 / 2
        is_resolved = F.coalesce("similarity", F.lit(self.least)) >= similarity_bound
        group_cols = F.when(is_resolved, F.col("crowd")).alias("crowd"), F.col(
            "crowd"
        ).alias("group")
        return materialize(
            centred.join(kth_neighbour, "src_order", "left").select(
                "src_order", *group_cols
            )
        )

    def _clumps(self, hashed: DataFrame) -> DataFrame:
        return clump_members(hashed, self.signatures, self.per_tile)

    def _compare(self, members: DataFrame, vectors: DataFrame) -> DataFrame:
        tiles = (
            _tiles(members, self.per_tile).join(vectors, "src_order").groupBy(_TILE_KEY)
        )
        count, min_similarity = self.count, self.least
        return tiles.applyInArrow(
            lambda tile: _find_nearest_in_tile(tile, count, min_similarity),
            _PAIRS_SCHEMA,
        )

    def _best(self, pairs: DataFrame) -> DataFrame:
        similarity = F.least(F.max("similarity"), F.lit(1.0)).alias("similarity")
        distinct_pairs = pairs.groupBy("src_order", "related_src_order").agg(similarity)
        order_by = [F.desc("similarity"), "related_src_order"]
        return top_n_per_group(distinct_pairs, ["src_order"], order_by, self.count)


def find_related_articles(
    news: DataFrame,
    count: int = 5,
    min_similarity: float = 0.6,
    recall: float = 0.95,
    size: int = EMBEDDING_SIZE,
    per_tile: int = 2048,
) -> DataFrame:
    """Return up to ``count`` neighbours per article with exact cosine at least ``min_similarity``.

    A pair at the threshold is found with probability ``recall``, and closer pairs with higher
    probability. Among duplicate embeddings, only the first few are searched, and these are returned
    as the neighbours of the remaining duplicates.
    """
    apply_defaults(news.sparkSession, VECTOR_SETTINGS)
    embedding = F.col("embedding")
    is_nonzero = (F.array_max(embedding) != 0) | (F.array_min(embedding) != 0)
    digest = F.struct(
        F.xxhash64(embedding).alias("high"), F.hash(embedding).alias("low")
    )
    articles = materialize(
        news.filter(is_embedding(embedding, size) & is_nonzero)
        .select("src_order", "embedding")
        .dropDuplicates(["src_order"])
        .withColumn("digest", digest)
    )
    digests = articles.select("src_order", "digest")
    representatives = materialize(
        top_n_per_group(digests, ["digest"], ["src_order"], count + 1)
    )
    duplicate_neighbours = representatives.filter(
        F.col("place") <= count
    ).withColumnRenamed("src_order", "related")
    duplicate_pairs = digests.join(representatives, "src_order", "left_anti").join(
        duplicate_neighbours, "digest"
    )

    search = _NeighbourSearch(count, min_similarity, recall, size, per_tile)
    candidates = articles.join(representatives, "src_order", "left_semi").drop("digest")
    neighbours = search.closest(search.place(candidates, representatives.count()))
    return neighbours.drop("place").union(
        duplicate_pairs.select("src_order", "related", F.lit(1.0))
    )
