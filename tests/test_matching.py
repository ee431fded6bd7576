"""Tests that optimized matching returns the same results as a brute-force pairwise comparison."""

import random
from itertools import product

import pytest

from tests.support import data_folder, make_df, values
from touchline.operators import players
from touchline.operators.components import connected_components
from touchline.operators.overlap import best_overlap
from touchline.operators.similar_names import (
    LONG_NGRAM_SIZES,
    candidates,
    nearest_names,
    ngram_candidate_pairs,
    similar_names,
)
from touchline.sources.dataset import Dataset


def similarity(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return 1 - row[-1] / max(len(left), len(right))


@pytest.fixture(scope="module")
def scored_pairs():
    """Score every pair from two lists of random strings, including a few very long ones."""
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("ab 𝒜", k=rng.randint(1, 12))) for _ in range(500)}
    )
    words += ["".join(rng.choices("abc", k=length // 2)) for length in range(30, 80)]
    words += ["ab " * 30, "ab " * 40, "é" * 90, "é" * 89 + "a"]
    return sorted(
        (*pair, similarity(*pair)) for pair in product(words[::2], words[1::2])
    )


def make_name_dfs(spark, pairs):
    return [
        spark.createDataFrame(
            {(1, pair[side]) for pair in pairs}, f"squad int, {column} string"
        )
        for side, column in enumerate(["name", "other"])
    ]


@pytest.mark.parametrize("piece", [2, *LONG_NGRAM_SIZES])
def test_ngram_filter_has_no_false_negatives(spark, scored_pairs, piece):
    result_df = similar_names(*make_name_dfs(spark, scored_pairs), ["squad"], piece)
    expected = []
    for left, right, score in scored_pairs:
        length = max(len(left), len(right))
        max_edits = (length + 2) // piece - 1
        if score >= (0.5 if piece == 2 else 1 - max_edits / length):
            expected.append((left, right, score))
    assert values(result_df.drop("squad")) == expected


@pytest.mark.parametrize("crowd", [10, 1000])
def test_staged_search_of_large_groups_matches_brute_force(spark, scored_pairs, crowd):
    best_scores = {
        name: score for name, _, score in sorted(scored_pairs, key=lambda pair: pair[2])
    }
    expected = [pair for pair in scored_pairs if pair[2] == best_scores[pair[0]] >= 0.5]
    result_df = nearest_names(*make_name_dfs(spark, scored_pairs), ["squad"], crowd)
    assert values(result_df, "name", "other", "similarity") == expected


def test_prunes_most_pairs_in_large_group_of_unrelated_names(spark, monkeypatch):
    stored = Dataset(spark, data_folder("sf0.1")).read("stored_player_stats")
    names = stored.selectExpr("lower(player_name) AS name").filter(
        "length(name) BETWEEN 1 AND 64"
    )
    sample = random.Random(1).sample(values(names.distinct(), "name"), 2000)
    joined_counts, scored_counts = [], []

    def candidates_spy(*args):
        joined_counts.append(ngram_candidate_pairs(*args).count())
        scored_counts.append(candidates(*args).count())
        return candidates(*args)

    monkeypatch.setattr("touchline.operators.similar_names.candidates", candidates_spy)
    nearest_names(*make_name_dfs(spark, [*zip(sample[::2], sample[1::2])]), ["squad"])
    assert len(scored_counts) == 3 and sum(scored_counts) < 0.25 * 1000**2
    assert sum(joined_counts) < 0.55 * 1000**2


def test_links_only_unique_mutual_best_matches(spark):
    stats = ["José Vega", "Ana Ruiz", "Ana Ruis", "Tomas Kern", "abcd", " "]
    lineups = ["JOSE  VEGA", "Ana Ruiz", "T. Kern", "abcx", "abcy", " "]
    links = players.link_players(
        make_df(
            spark, "stored_player_stats", *({"player_name": name} for name in stats)
        ),
        make_df(spark, "stored_lineups", *({"player_name": name} for name in lineups)),
        make_df(spark, "team_aliases"),
    )
    assert dict(values(links, "stats_name", "lineup_name")) == {
        "José Vega": "JOSE  VEGA",
        "Ana Ruiz": "Ana Ruiz",
        "Ana Ruis": None,
        "Tomas Kern": "T. Kern",
        "abcd": None,
        " ": None,
    }


def test_best_overlap_matches_brute_force(spark):
    rng = random.Random(2)

    def make_random_sets(num_groups):
        return [
            (
                rng.randrange(num_groups),
                f"{n:03d}",
                sorted(rng.sample(range(25), rng.randint(1, 8))),
            )
            for n in range(150)
        ]

    queries = make_random_sets(num_groups=4)
    candidates = make_random_sets(num_groups=3)
    expected = []
    for group, name, members in queries:
        group_candidates = (
            candidate for candidate in candidates if candidate[0] == group
        )
        scores = [
            (-len({*members} & {*other_members}), other)
            for _, other, other_members in group_candidates
        ]
        score, best = min(scores, default=(0, None))
        expected.append((name, best if score else None, -score))
    schema = "league int, name string, members array<int>"
    inputs = (spark.createDataFrame(rows, schema) for rows in (queries, candidates))
    assert (
        values(best_overlap(*inputs, ["league"]), "name", "best", "shared") == expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = spark.createDataFrame(
        [*chain, *star, *star[:5], (2000, 2000)], "a int, b int"
    )
    groups = {}
    for node, component in values(connected_components(edges)):
        groups.setdefault(component, []).append(node)
    assert sorted(groups.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000],
    ]
