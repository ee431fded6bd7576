"""Tests sparse suffix array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from bisect import bisect_left

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents,
    replace_words,
    sorted_rows,
    random_text,
    stated,
)
from tests.support import data_folder
from touchline.llm import jobs, suffix_dedup
from touchline.llm.multikey import sort_ranks
from touchline.llm.suffix_dedup import remove_repeated_strings


def brute_force(rows, length=50):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def run_dedup(spark, rows, **options):
    result_rows = remove_repeated_strings(
        make_documents(spark, rows), **options
    ).collect()
    return sorted_rows(
        (*row[:2], [*map(tuple, row.spans)], bytes(row.kept)) for row in result_rows
    )


@pytest.mark.parametrize("length", [8, 13, 50])
def test_multikey_quicksort_ranks_match_builtin_sort(length):
    rng = np.random.default_rng(length)
    data = rng.choice(np.array([0, 255], np.uint8), 3000, p=[0.93, 0.07])
    starts = rng.integers(0, len(data) - length + 1, 2000)
    groups = np.sort(rng.integers(0, 5, len(starts)))
    keys = [
        (g, data[start : start + length].tobytes()) for g, start in zip(groups, starts)
    ]
    sorted_keys = sorted(keys)
    expected = [bisect_left(sorted_keys, key) for key in keys]
    assert sort_ranks(data, starts, length, groups).tolist() == expected


@pytest.mark.parametrize("bucket_size", [200_000, 100])
def test_handles_edge_cases_and_frequent_passage_spanning_buckets(spark, bucket_size):
    frequent_text = random_text("hot", 30)
    long_text = random_text("long", 15_000)
    min_length_text = random_text(1, 20).replace("é", "e")[:50]
    rows = [
        (
            n,
            f"{random_text(n, 5)} {replace_words(frequent_text, n, n % 3)} {random_text(-n, 5)}",
        )
        for n in range(10, 260)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, frequent_text),
        (3, long_text),
        (3, long_text),
        (4, replace_words(long_text, 0, 900)),
    ]
    rows += [
        (-9, min_length_text),
        (5, min_length_text[:49]),
        (6, min_length_text[49:] + "#"),
        (7, f"#{min_length_text}{min_length_text}#"),
    ]
    rows += [
        (8, "ab" * 400),
        (9, "ba" * 30),
        (300, "\0" * 90),
        (301, "\0" * 51),
        (301, frequent_text),
    ]
    assert run_dedup(spark, rows, bucket_size=bucket_size, passes=3) == sorted_rows(
        brute_force(rows)
    )


def test_multilevel_partitioning_respects_fan_out_limit(spark, monkeypatch):
    original_pack = suffix_dedup._parcels

    def pack_with_fan_out_check(windows, boundaries, *args):
        if len(boundaries) >= 4:
            raise ValueError("a task deals into too many ranges")
        return original_pack(windows, boundaries, *args)

    monkeypatch.setattr(suffix_dedup, "FAN_OUT", 4)
    monkeypatch.setattr(suffix_dedup, "_parcels", pack_with_fan_out_check)
    rows = [
        (n, f"{random_text(n, 20)} {replace_words(random_text(n % 2, 30), n, n % 3)}")
        for n in range(200)
    ]
    assert run_dedup(spark, rows, bucket_size=64) == sorted_rows(brute_force(rows))


@pytest.mark.parametrize("length", [9, 24])
def test_overlapping_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("\0a", [1, 6], k=rng.randint(0, 90))))
        for n in range(80)
    ]
    actual = run_dedup(spark, rows, length=length, bucket_size=64)
    assert actual == sorted_rows(brute_force(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]], ids=len)
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert run_dedup(spark, rows) == sorted_rows(brute_force(rows))


def test_job_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    rows = zip(
        *stated(folder, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(rows)
    ]
    assert sorted_rows(jobs.repeated_strings(spark, folder).collect()) == sorted_rows(
        expected
    )
