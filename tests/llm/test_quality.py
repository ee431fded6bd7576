"""Tests rule statistics against manual and brute-force results, and the isolation forest on held-out labels."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    sorted_rows,
    random_text,
    stated,
)
from tests.support import data_folder
from touchline.llm import jobs, quality
from touchline.llm.isolation_forest import fit_forest

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def make_labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def counted(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = [len(words), len("".join(words)), n_symbols, n_dup_lines, n_repeat_words]
    return (doc_id, *counts, len(words) < 50 or 2 * n_repeat_words > len(words))


def test_rule_statistics_match_hand_computed_values(spark):
    rows = [(1, None), (2, ""), (None, "a b c\n \na b c\n \na b c\r"), (3, "x x x x")]
    rows += [(4, "é\xa0🙂\x1c <#>\v$"), (3, "x x x x"), (5, "go " * 200_000)]
    assert sorted_rows(
        quality.compute_rule_statistics(make_documents(spark, rows))
        .select(BASE_COLUMNS)
        .collect()
    ) == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
        (3, 4, 4, 0, 0, 4),
        (3, 4, 4, 0, 0, 4),
        (4, 3, 8, 4, 0, 0),
        (5, 200_000, 400_000, 0, 0, 200_000),
        (None, 9, 9, 0, 1, 9),
    ]


def test_base_rules_at_boundary_values(spark):
    repeated_prefix = "x " * 25
    rows = [
        (1, random_text(1, 49)),
        (2, random_text(2, 50)),
        (3, repeated_prefix + random_text(3, 25)),
    ]
    rows += [(4, repeated_prefix + "x " + random_text(4, 25))]
    result_df = quality.compute_rule_statistics(make_documents(spark, rows)).select(
        "doc_id", "base_failed"
    )
    assert dict(result_df.collect()) == {1: True, 2: False, 3: False, 4: True}


def test_job_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    rows = stated(folder, "SELECT doc_id, text FROM documents").to_pylist()
    actual = jobs.quality_results(spark, folder).collect()
    assert sorted_rows(row[:7] for row in actual) == sorted_rows(
        counted(**row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_held_out_accuracy(spark):
    folder = data_folder("sf0.1")
    docs_df, labels_df = (
        jobs.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    scored_df = quality.assess_quality(docs_df, labels_df.filter(~is_held_out)).filter(
        "NOT base_failed"
    )
    grouped_by_label = scored_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    retention_rates = dict(
        grouped_by_label.agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


@pytest.mark.parametrize(
    "known", [[], [(0, 1), (1, 1), (2, None), (None, 0), (90, 1), (90, 0)]]
)
def test_drops_low_quality_documents_with_sparse_noisy_or_missing_labels(spark, known):
    clean_rows = [(doc_id, random_text(doc_id, 80)) for doc_id in range(60)] + [
        (None, random_text("n", 80))
    ]
    low_quality_rows = [
        (90, random_text(90, 80).upper().replace(" ", "### ")),
        (91, None),
        (None, "short"),
    ]
    docs_df = make_documents(spark, clean_rows + low_quality_rows)
    filtered_df = quality.drop_low_quality(docs_df, make_labels(spark, known))
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        clean_rows
    )


def test_handles_empty_input(spark):
    assert (
        quality.assess_quality(
            make_documents(spark, []), make_labels(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_forest_detects_outliers_in_zero_variance_feature():
    features = np.c_[np.random.default_rng(0).uniform(0.2, 0.3, 500), np.zeros(500)]
    inlier_score, perturbed_score, outlier_score = fit_forest(features).scores(
        np.c_[[0.25] * 3, [0, 0.01, 0.5]]
    )
    assert inlier_score < perturbed_score < quality.DEFAULT_THRESHOLD < outlier_score


def test_best_threshold_is_midpoint_between_classes():
    good_hist, bad_hist, empty_hist = np.zeros((3, quality.SCORE_BINS + 1), int)
    good_hist[200], good_hist[900], bad_hist[600] = 50, 1, 20
    assert quality.find_best_threshold(good_hist, bad_hist) == pytest.approx(
        0.4, abs=0.002
    )
    assert quality.find_best_threshold(good_hist, empty_hist) == 0.9
