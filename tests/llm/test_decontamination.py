"""Test benchmark contamination detection against a brute-force pairwise comparison."""

import pytest

from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    replace_words,
    sorted_rows,
    random_text,
    shingles,
    stated,
)
from tests.support import assert_same_rows, data_folder
from touchline.llm import jobs, statements, steps
from touchline.llm.decontamination import find_contained_items, drop_contaminated

TEMPLATE = "which of the following statements about this passage is true"
ITEMS = [(size, random_text(size, size)) for size in (2, 5, 6, 14, 21, 37, 70, 300)]
ITEMS += [
    (400 + index, f"{TEMPLATE} {random_text(400 + index, 12)}") for index in range(4)
]
ITEMS += [
    (500, None),
    (501, "?!"),
    (None, random_text("nameless", 9)),
    ITEMS[3],
    (502, ITEMS[3][1]),
]

DOCS = [
    (
        100 * index + num_edits,
        f"{random_text('a', 40)} {replace_words(text, index, num_edits)} {random_text('b', 40)}",
    )
    for index, (_, text) in enumerate(ITEMS[:12])
    for num_edits in (0, 1, 2, 3, 11, 13, 15)
    if num_edits < len(text.split())
]
DOCS += [
    (-1, None),
    (-2, ""),
    (-3, TEMPLATE),
    (-4, random_text("nameless", 9)),
    (None, ITEMS[4][1]),
]
DOCS += [(-5, ITEMS[5][1].upper().replace(" ", ",\n")), DOCS[0], (-6, ITEMS[0][1])]
DOCS += [
    (-7, f"{random_text('long', 60_000)} {ITEMS[3][1]}"),
    (-8, " ".join(ITEMS[3][1].split()[:12])),
]


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def expected():
    matches = set()
    for doc_id, text in DOCS:
        doc_shingles = {*shingles(text), *shingles(text, 2)}
        for item_id, item_text in ITEMS:
            item_shingles = set(shingles(item_text))
            if item_shingles and 5 * len(item_shingles & doc_shingles) >= 4 * len(
                item_shingles
            ):
                matches.add(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles) / len(item_shingles),
                    )
                )
    return matches


def test_containment_search_matches_brute_force(spark, expected):
    actual = find_contained_items(
        make_documents(spark, DOCS), items(spark, ITEMS)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
    assert {(-7, 14, 1.0), (-8, 14, 0.8), (None, 21, 1.0), (-4, None, 1.0)} <= expected


def test_large_skewed_benchmark_matches_brute_force(spark, expected, monkeypatch):
    for name, value in {"BROADCAST_ROWS": 0, "HOT_ROWS": 1, "SIEVE_WORDS": 16}.items():
        monkeypatch.setattr(steps, name, value)
    actual = find_contained_items(
        make_documents(spark, DOCS), items(spark, ITEMS)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_keeps_clean_documents_with_all_columns(spark, expected):
    docs = make_documents(spark, DOCS)
    contaminated_ids = {doc_id for doc_id, _, _ in expected}
    clean_rows = [row for row in docs.collect() if row.doc_id not in contaminated_ids]
    assert sorted_rows(
        drop_contaminated(docs, items(spark, ITEMS)).collect()
    ) == sorted_rows(clean_rows)


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(make_documents(spark, DOCS[:3]), items(spark, [])).count()
        == 3
    )
    assert find_contained_items(
        make_documents(spark, []), items(spark, ITEMS)
    ).isEmpty()


def test_job_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    expected = stated(data_dir, statements.BENCHMARK_LEAKS_SQL)
    assert len(expected) > 0
    assert_same_rows(jobs.benchmark_leaks(spark, data_dir), expected)
