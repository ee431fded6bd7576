"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    brute_force_components,
    make_documents,
    replace_words,
    sorted_rows,
    random_text,
    shingles,
    stated,
)
from tests.support import data_folder
from touchline.llm import clusters, collisions, jobs, steps
from touchline.llm.alignment import meets_lcs_similarity, banded_lcs_length
from touchline.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from touchline.llm.paragraph_dedup import remove_repeated_paragraphs
from touchline.llm.shingles import WORD_PATTERN, hash_shingles, words_of


def lcs_length(one, other):
    dp_row = np.zeros(len(other) + 1, int)
    for item in one:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (other == item))
        )
    return dp_row[-1]


def edit_similarity(one, other):
    word_hashes = [np.array([*map(hash, shingles(text, 1))]) for text in (one, other)]
    return lcs_length(*word_hashes) / max(map(len, word_hashes))


def alike(one, other):
    max_length = max(len(shingles(text, 1)) for text in (one, other))
    shared_shingles = set(shingles(one)) & set(shingles(other))
    for text in (one, other):
        matches = [
            (start, shingle)
            for start, shingle in enumerate(shingles(text))
            if shingle in shared_shingles
        ]
        covered = {
            start + offset
            for start, shingle in matches
            for offset in range(len(shingle))
        }
        if 5 * len(covered) < 4 * max_length:
            return False
    return edit_similarity(one, other) >= 0.8


@pytest.mark.parametrize("seed", range(12))
def test_banded_lcs_matches_full_lcs(seed):
    rng = np.random.default_rng(seed)
    original = rng.integers(0, [2, 30, 5000][seed % 3], 1400)
    num_deleted, num_inserted = rng.integers(0, 160, 2)
    edited = np.r_[
        rng.integers(0, 30, num_inserted), original[:700], original[700 + num_deleted :]
    ]
    edited[rng.integers(0, len(edited), 40)] = 1
    num_matches = lcs_length(original, edited)
    assert (
        banded_lcs_length(
            original, edited, min(len(original), len(edited)) - int(num_matches)
        )
        == num_matches
    )
    similarity = num_matches / max(len(original), len(edited))
    assert meets_lcs_similarity(
        original, edited, similarity
    ) and not meets_lcs_similarity(original, edited, similarity + 1e-4)


def test_sketches_are_sensitive_to_order_and_repetition():
    a = random_text("a", 300)
    b = random_text("b", 300)
    texts = [
        f"{a} {b}",
        replace_words(f"{a} {b}", 0, 1),
        f"{b} {a}",
        f"{a} {b} {a} {b}",
    ]
    keys = OrderMinHash(sampled=5).band_keys(*hash_shingles([*map(words_of, texts)], 5))
    edited_overlap, swapped_overlap, doubled_overlap = (keys[1:] == keys[0]).mean(
        axis=1
    )
    assert edited_overlap > 0.7 and swapped_overlap < 0.25 and doubled_overlap < 0.25


@pytest.mark.parametrize(("words", "added"), [(5, 1), (8, 1), (9, 1), (12, 2), (32, 7)])
def test_short_texts_share_a_band_key_with_their_extensions(words, added):
    texts = [
        random_text(seed, size)
        for seed in range(2000)
        for size in (words, words + added)
    ]
    keys = OrderMinHash().band_keys(*hash_shingles([*map(words_of, texts)], 5))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()


@pytest.mark.parametrize("block_nodes", [512, 6])
def test_clusters_match_brute_force_across_block_sizes(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(collisions, "BLOCK_NODES", block_nodes)
    monkeypatch.setattr(steps, "HOT_ROWS", block_nodes)
    texts = [
        replace_words(random_text("crowd", 150), n, [1, 3, 5, 7, 32][n % 5])
        for n in range(50)
    ]
    texts += [
        replace_words(random_text(n // 2, 120), n, n % 2 * [0, 3, 6, 8, 30][n // 8])
        for n in range(40)
    ]
    chain = [random_text("chain", 100)]
    for step in range(15):
        chain.append(replace_words(chain[-1], step, 6))
    texts += chain + [
        f"{random_text(1, 90)} {random_text(2, 90)}",
        f"{random_text(2, 90)} {random_text(1, 90)}",
    ]
    texts += [random_text("tiny", 8), random_text("tiny", 9)]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    expected = brute_force_components(dict(rows), alike)
    actual = near_duplicate_classes(make_documents(spark, rows)).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert 30 < len(set(expected.values())) < 70
    assert all(
        row.class_size == [*expected.values()].count(row.class_id) for row in actual
    )


@pytest.mark.parametrize("search", [near_duplicate_classes, remove_repeated_paragraphs])
def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch, search):
    monkeypatch.setattr(collisions, "BLOCK_NODES", 20)
    tile_row_counts = []
    original_links = collisions._links

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(collisions, "_links", links_spy)
    rows = [
        (n, f"{random_text('template', 78)} {random_text(n, 22)}") for n in range(600)
    ]
    rows += [(600 + n, f"{text} too") for n, text in rows[:5]]
    actual = search(make_documents(spark, rows))
    duplicate_filter = (
        "NOT kept" if "kept" in actual.columns else "n_removed_paragraphs > 0"
    )
    assert sorted(row.doc_id for row in actual.filter(duplicate_filter).collect()) == [
        *range(600, 605)
    ]
    assert (
        tile_row_counts[0] <= OrderMinHash().sketches * len(rows)
        and sum(tile_row_counts[1:]) <= 100
    )


def test_job_recalls_near_duplicates_found_by_pairwise_alignment(spark):
    data_dir = data_folder("sf0.01")
    inverted_index = defaultdict(list)
    distinct_docs = stated(
        data_dir, "SELECT min(doc_id), text FROM documents GROUP BY text ORDER BY 1"
    )
    texts = dict(zip(*distinct_docs.to_pydict().values()))
    shingle_sets = {doc_id: set(shingles(text)) for doc_id, text in texts.items()}
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidate_pairs = [
        pair
        for pair, n in overlap_counts.items()
        if 10 * n >= max(len(shingle_sets[d]) for d in pair)
    ]
    duplicate_pairs = [
        pair
        for pair in candidate_pairs
        if edit_similarity(*map(texts.get, pair)) >= 0.8
    ]
    class_ids = dict(
        jobs.near_duplicates(spark, data_dir).select("doc_id", "class_id").collect()
    )
    assert (
        len(duplicate_pairs) > 30
        and np.mean([class_ids[a] == class_ids[b] for a, b in duplicate_pairs]) >= 0.9
    )
    assert {n for n in texts if class_ids[n] != n} <= {
        n for pair in duplicate_pairs for n in pair
    }


LONG = random_text("long", 60_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "?"),
    (4, "!"),
    (5, "Two words"),
    (6, "two, WORDS!"),
    (7, "two"),
]
EDGE_CASE_DOCS += [
    (8, LONG),
    (9, replace_words(LONG, 0, 500)),
    (10, "again"),
    (10, "again"),
    (None, "again"),
]
EDGE_CASE_DOCS += [(11, f"{LONG[:200_000]} {random_text('other', 30_000)}")]


def test_handles_edge_case_rows(spark):
    actual = near_duplicate_classes(make_documents(spark, EDGE_CASE_DOCS)).select(
        "doc_id", "class_id", "kept"
    )
    class_ids = [1, 1, 3, 4, 5, 5, 7, 8, 8, 10, 10, None, 11]
    expected = [
        (doc_id, class_id, doc_id == class_id)
        for (doc_id, _), class_id in zip(EDGE_CASE_DOCS, class_ids)
    ]
    assert sorted_rows(actual.collect()) == sorted_rows(expected)


def test_keeps_one_row_per_cluster_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", 0)
    docs = make_documents(spark, EDGE_CASE_DOCS)
    expected = {row for row in docs.collect() if row.doc_id not in (2, 6, 9)}
    assert sorted_rows(drop_near_duplicates(docs).collect()) == sorted_rows(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("task_links", [1000, 0])
def test_single_task_and_distributed_components_match(spark, monkeypatch, task_links):
    monkeypatch.setattr(clusters, "TASK_LINKS", task_links)
    nodes = [bytes([node]) for node in random.Random(0).sample(range(256), 12)]
    edges = spark.createDataFrame(zip(nodes, nodes[2:]), "a binary, b binary")
    labels = dict(clusters.components(edges).collect())
    assert [labels[node] == labels[nodes[0]] for node in nodes] == [True, False] * 6
    assert len(set(labels.values())) == 2


def test_small_graph_is_contracted_per_partition_then_merged(spark, monkeypatch):
    edge_counts = []
    original_components = clusters.connected_components

    def components_spy(boundary_edges):
        edge_counts.append(boundary_edges.count())
        return original_components(boundary_edges)

    monkeypatch.setattr(clusters, "connected_components", components_spy)
    endpoint_exprs = ["binary(string(id)) AS a", "binary(string(id + 2)) AS b"]
    edges = spark.range(0, 400, numPartitions=4).selectExpr(*endpoint_exprs)
    labels = {
        int(node): int(label) for node, label in clusters.components(edges).collect()
    }
    assert labels == {node: labels[node % 2] for node in range(402)}
    assert (labels[0] % 2, labels[1] % 2) == (0, 1)
    # Each of the two chains crosses three partition boundaries.
    assert edge_counts == [6]


def test_word_splitting_matches_word_pattern_for_all_unicode():
    all_characters = [
        chr(codepoint)
        for codepoint in range(0x110000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    for text in ("", "a".join(all_characters), "ΟΔΟΣ.Α Σ'Σ İ_x—É"):
        assert words_of(text) == [
            word.lower().encode() for word in WORD_PATTERN.findall(text)
        ]
