"""Test the error bounds of sketches, clustering and approximate nearest neighbour search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_folder, make_df, values
from touchline.models import neighbours
from touchline.models.cells import plan_lsh
from touchline.models.neighbours import clump_members, find_related_articles
from touchline.models.signatures import plan_signatures
from touchline.models.styles import RATES, cluster_player_styles
from touchline.operators.feed_profile import approximate_volume
from touchline.operators.match_detail import QUANTILES, metric_percentiles
from touchline.sources.dataset import Dataset


@pytest.fixture
def data(spark):
    return Dataset(spark, data_folder("sf0.01"))


def test_distinct_counts_are_within_three_percent_at_every_rollup_level(spark):
    feed_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS league",
        "string(id % 3) AS season",
        "nullif(id div 7, 0) AS game_id",
        "string(id % 30011) AS player",
    )
    exact_df = feed_df.rollup("league", "season").agg(
        F.count("*"), F.count_distinct("game_id"), F.count_distinct("player")
    )
    estimates = values(approximate_volume(feed_df).drop("level"))
    for actual, expected in zip(estimates, values(exact_df.fillna("")), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_player_count_includes_empty_string_and_excludes_null(spark):
    rows = [{"player": name, "game_id": None} for name in ("", "", None)]
    volume_df = approximate_volume(make_df(spark, "player_feed", *rows))
    assert values(volume_df, "feed_rows", "games", "players") == [(3, 0, 1)] * 3


def test_quantiles_are_within_rank_error_bound(data):
    stats_df = data.read("stored_player_stats")
    groups = stats_df.toPandas().groupby(["league", "season"])
    summaries = metric_percentiles(stats_df.repartition(8)).collect()
    assert len(summaries) == 4 * len(groups)
    for row in summaries:
        sample = (
            groups.get_group((row.league, row.season))[row.metric]
            .dropna()
            .astype(float)
        )
        assert row.value_count == len(sample)
        for name, quantile in QUANTILES.items():
            rank = quantile * len(sample)
            tolerance = 0.005 * len(sample) + 1
            assert (
                (sample < row[name]).sum() - tolerance
                <= rank
                <= (sample <= row[name]).sum() + tolerance
            )


def test_style_clusters_are_compact_converged_and_deterministic(data):
    stats_df = data.read("stored_player_stats")
    clustered_df = cluster_player_styles(stats_df)
    players = clustered_df.toPandas()
    rates = players[list(RATES)]
    features = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = features.groupby(players["cluster"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == players["cluster"]).mean() >= 0.97
    assert distances[players.index, players["cluster"]].sum() <= 0.35 * features.size
    assert_same_rows(cluster_player_styles(stats_df.repartition(5)), clustered_df)


@pytest.mark.parametrize(("xg", "clusters"), [(["1", "1"], 1), (["1", "2", None], 3)])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, xg, clusters):
    rows = [
        {"player_name": str(i), "minutes": 901, "xg": value}
        for i, value in enumerate(xg)
    ]
    clustered_df = cluster_player_styles(
        make_df(spark, "stored_player_stats", *rows, {"minutes": 900})
    )
    assert clustered_df.count() == len(xg)
    assert len(set(values(clustered_df, "cluster"))) == clusters


def assert_neighbour_recall(related_df, vectors):
    ids = sorted(vectors)
    unit_vectors = np.array([vectors[query_id] for query_id in ids], dtype=np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = dict(
        zip(
            ids,
            (dict(zip(ids, row)) for row in (unit_vectors @ unit_vectors.T).round(12)),
        )
    )
    true_pairs = set()
    for query_id, row in cosines.items():
        ranked = sorted(
            (-cosine, other_id)
            for other_id, cosine in row.items()
            if other_id != query_id
        )
        true_pairs |= {
            (query_id, other_id)
            for neg_cosine, other_id in ranked[:5]
            if -neg_cosine >= 0.6
        }
    related_ids = defaultdict(list)
    for query_id, other_id, similarity in values(related_df):
        assert query_id != other_id and 0.6 <= similarity == pytest.approx(
            cosines[query_id][other_id], abs=1e-9
        )
        related_ids[query_id].append(other_id)
    assert all(
        len(set(other_ids)) == len(other_ids) <= 5 for other_ids in related_ids.values()
    )
    assert (
        sum(other_id in related_ids[query_id] for query_id, other_id in true_pairs)
        >= 0.9 * len(true_pairs)
        > 0
    )


def test_related_articles_recall_on_news_feed(data):
    news_df = data.read("news_feed")
    rows = (
        news_df.where(F.size("embedding") == 1536)
        .select("src_order", "embedding")
        .collect()
    )
    assert_neighbour_recall(
        find_related_articles(news_df), {k: v for k, v in rows if any(v)}
    )


@pytest.mark.parametrize(
    "kind", ["barely related", "one crowded story", "exact copies"]
)
def test_related_articles_recall_on_edge_cases(spark, kind):
    base, noise = np.random.default_rng(1).standard_normal((2, 200, 64))
    noise -= base * ((base * noise).sum(axis=1) / (base * base).sum(axis=1))[:, None]
    base, noise = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (base, noise)
    )
    variants = {
        "barely related": 0.61 * base + 0.79 * noise,
        "one crowded story": base[0] + 0.1 * noise,
        "exact copies": base[0] + 0 * noise,
    }[kind]
    vectors = dict(
        enumerate(np.concatenate([base, variants]).astype(np.float32).tolist())
    )
    rows = [{"src_order": key, "embedding": vector} for key, vector in vectors.items()]
    invalid_rows = [
        {"embedding": vector} for vector in (None, [], [0.0] * 64, [float("nan")] * 64)
    ]
    news_df = make_df(spark, "news_feed", *rows, *rows[:9], *invalid_rows)
    assert_neighbour_recall(
        find_related_articles(news_df, size=64, per_tile=64), vectors
    )


def test_dense_cluster_is_searched_by_subcluster_without_missing_outliers(
    spark, monkeypatch
):
    def sample_noise(count):
        return rng.standard_normal((count, 256))

    def spy_on_tiles(members, per_tile):
        tiles_df = original_tiles(members, per_tile)
        tile_row_counts["signature" in tiles_df.columns].append(tiles_df.count())
        return tiles_df

    rng = np.random.default_rng(5)
    original_tiles = neighbours._tiles
    tile_row_counts = defaultdict(list)
    monkeypatch.setattr(neighbours, "_tiles", spy_on_tiles)
    centroid = sample_noise(1)
    subclusters = (
        centroid + 0.3 * sample_noise(150).repeat(8, axis=0) + 0.08 * sample_noise(1200)
    )
    outliers = centroid + 0.3 * sample_noise(10)
    far_outliers = centroid + 1.1 * sample_noise(10)
    vectors = np.concatenate(
        [outliers, far_outliers, subclusters, sample_noise(100)]
    ).astype(np.float32)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    rows = (
        {"src_order": key, "embedding": vector} for key, vector in vectors_by_id.items()
    )
    related_df = find_related_articles(
        make_df(spark, "news_feed", *rows), size=256, per_tile=64
    ).cache()
    assert_neighbour_recall(related_df, vectors_by_id)

    pairs = values(related_df, "src_order", "related_src_order")
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    for outlier_id in range(len(outliers)):
        nearest_ids = np.argsort(unit_vectors @ unit_vectors[outlier_id])[-6:-1]
        assert {
            other_id for query_id, other_id in pairs if query_id == outlier_id
        } == set(nearest_ids)
    # An all-pairs comparison within the cluster would replicate each vector to 19 tiles.
    assert sum(tile_row_counts[False]) < 10 * len(vectors), tile_row_counts


def test_lsh_replication_grows_sublinearly_with_article_count():
    small_plan, large_plan = (
        plan_lsh(count, 1024, 0.6, 0.95) for count in (10_000, 1_000_000)
    )
    assert large_plan.copies < 7 * small_plan.copies
    assert 1_000_000 / large_plan.directions**large_plan.sets <= 1024


def test_signatures_group_pairs_at_threshold_and_exclude_unrelated_vectors():
    orthonormal_basis, _ = np.linalg.qr(
        np.random.default_rng(3).standard_normal((1200, 1200))
    )
    base, noise = orthonormal_basis.reshape(2, 600, -1)
    signatures = plan_signatures(0.6, 0.999)
    vectors = np.concatenate([base, 0.6 * base[:500] + 0.8 * noise[:500]])
    cluster_ids = signatures.clumps(signatures.of(vectors))
    assert (cluster_ids[600:] == np.arange(500)).mean() >= 0.99
    assert (cluster_ids[500:600] == -1).all()


def test_fetches_matched_vectors_once_and_skips_unmatched(spark, monkeypatch):
    base, noise = np.random.default_rng(4).standard_normal((2, 300, 512))
    vectors = np.concatenate([base, base[:100] + 0.3 * noise[:100]]).astype(np.float32)
    vectors, fetched_ids = dict(enumerate(vectors.tolist())), []

    def spy_on_clump_members(*args):
        members_df = clump_members(*args)
        fetched_ids.extend(values(members_df, "src_order"))
        return members_df

    monkeypatch.setattr(
        "touchline.models.neighbours.clump_members", spy_on_clump_members
    )
    rows = ({"src_order": key, "embedding": vector} for key, vector in vectors.items())
    related_df = find_related_articles(make_df(spark, "news_feed", *rows), size=512)
    assert_neighbour_recall(related_df, vectors)
    assert fetched_ids == [*range(100), *range(300, 400)]


def test_empty_feed_returns_no_related_articles(spark):
    assert find_related_articles(make_df(spark, "news_feed")).count() == 0


def test_large_batch_is_hashed_in_chunks_without_dropping_rows():
    vectors = np.random.default_rng(6).standard_normal((1500, 16), np.float32)
    batch = pa.record_batch({"src_order": range(1500), "embedding": list(vectors)})
    search = neighbours._NeighbourSearch(5, 0.6, 0.95, 16, 2048)
    hashed_batches = list(search._place(search._cells(1500), iter([batch])))
    assert max(map(len, hashed_batches)) <= 512
    assert (
        b"".join(pa.Table.from_batches(hashed_batches)["vector"].to_pylist())
        == vectors.tobytes()
    )
