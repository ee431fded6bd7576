"""Tests that duplicate paragraphs and passages are removed and first occurrences are kept."""

import random
from collections import Counter, defaultdict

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
from touchline.llm import jobs
from touchline.llm.paragraph_dedup import (
    ParagraphMinHash,
    remove_repeated_paragraphs,
    tune_bands,
)
from touchline.llm.shingles import WORD_PATTERN, hash_shingles, word_spans, words_of


def test_tune_bands_maximizes_band_size_for_target_recall():
    assert tune_bands(0.8, 0.99, 64) == (12, 5)
    assert tune_bands(0.5, 0.99, 64) == (17, 2)
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.99, 8)


def test_default_bands_meet_recall_at_similarity_threshold():
    lines = [random_text(seed, size) for seed in range(3000) for size in (44, 54)]
    keys = ParagraphMinHash().band_keys(*hash_shingles([*map(words_of, lines)], 5))
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() > 0.985


@pytest.mark.parametrize("text", ["", " _ ", "a", "İs é🙂x_y—٣ 字\u00a0e\u0301 end"])
def test_word_spans_returns_byte_offsets(text):
    actual = [text.encode()[start:end].decode() for start, end in word_spans(text)]
    assert actual == WORD_PATTERN.findall(text)


def test_paragraph_dedup_matches_brute_force(spark):
    lines = {
        (doc_id, line_no): replace_words(
            random_text((doc_id + line_no) % 9, 70),
            (doc_id, line_no),
            doc_id * line_no % 4,
        )
        for doc_id in range(30)
        for line_no in range(5)
    }
    shingle_sets = {key: set(shingles(text)) for key, text in lines.items()}
    components = brute_force_components(
        shingle_sets, lambda left, right: 5 * len(left & right) >= 4 * len(left | right)
    )

    def build_rows(line_keys):
        return [
            (n, "\n".join(lines[key] for key in sorted(line_keys) if key[0] == n))
            for n in range(30)
        ]

    minhash = ParagraphMinHash(recall=0.9999)
    result_df = remove_repeated_paragraphs(
        make_documents(spark, build_rows(lines)), minhash, passage_words=999
    )
    assert sorted(row[:2] for row in result_df.collect()) == build_rows(
        set(components.values())
    )


def test_removes_duplicate_passages_and_handles_edge_cases(spark):
    passage = random_text("passage", 50)
    short_passage = random_text("short", 49)
    line = random_text("line", 25)
    a, b, c, d = (random_text(seed, 80) for seed in "abcd")
    long_text = random_text("long", 60_000)
    multiline_passage = passage.replace(" ", "\n", 30)
    changed_cases = {
        (2, f"{c} 🙂 {passage.upper()}. {d} {short_passage}"): (
            f"{c} 🙂 . {d} {short_passage}",
            0,
            1,
        ),
        (3, f"{line}\nAll rights reserved\n\n{line}"): (
            f"{line}\nAll rights reserved\n",
            1,
            0,
        ),
        (4, f"{line}!"): ("", 1, 0),
        (5, f"{long_text} {multiline_passage} end"): (f"{long_text}  end", 0, 1),
        (5, f"{random_text(5, 90)} {passage} too"): (
            f"{random_text(5, 90)}  too",
            0,
            1,
        ),
    }
    unchanged_rows = [
        (1, f"{a} {passage} {b} {short_passage}\nAll rights reserved"),
        (6, None),
        (7, ""),
    ]
    unchanged_rows += [
        (None, f"{line}\n{passage}"),
        (8, random_text(8, 90)),
        (8, random_text(8, 90)),
    ]
    expected = [(doc_id, text or "", 0, 0, 0) for doc_id, text in unchanged_rows]
    for (doc_id, text), (deduped_text, *counts) in changed_cases.items():
        expected.append((doc_id, deduped_text, len(text) - len(deduped_text), *counts))
    actual = remove_repeated_paragraphs(
        make_documents(spark, [*changed_cases, *unchanged_rows])
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_removes_entire_passage_with_mixed_line_lengths(spark):
    passage = "\n".join(
        random_text(("line", n), size) for n, size in enumerate([8, 4, 22, 3, 21, 6])
    )
    prefix = passage.rsplit("\n", 1)[0]
    unique_text = random_text("own", 6)
    line = random_text("one line", 60)
    rows = [
        (1, passage),
        (2, passage),
        (3, f"{unique_text} {passage} after"),
        (4, f"my own {prefix}\nend"),
    ]
    rows += [(5, line), (6, f"{line}\nend")]
    actual = (
        remove_repeated_paragraphs(make_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    expected = [passage, "", f"{unique_text}  after", "my own \nend", line, "end"]
    assert [row.text for row in actual] == expected
    assert [row.n_removed_passages for row in actual] == [0, 1, 1, 1, 0, 0]


def test_overlapping_excerpts_match_brute_force(spark):
    source = random_text("source", 1500).split()
    rng = random.Random(0)
    excerpts = [
        source[rng.randrange(1400) :][: rng.randint(45, 160)] for _ in range(60)
    ]
    line_counts = Counter(word for words in excerpts for word in words)
    rows, expected, seen = [], [], set()
    for doc_id, words in enumerate(excerpts):
        windows = shingles(" ".join(words), 50)
        removed_positions = {
            n + offset
            for n, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        for position, line in enumerate(words):
            if line in seen and line_counts[line] >= ParagraphMinHash().short_copies:
                removed_positions.add(position)
            seen.add(line)
        seen.update(windows)
        rows.append((doc_id, "\n".join(words)))
        expected.append(
            [word for n, word in enumerate(words) if n not in removed_positions]
        )
    actual = (
        remove_repeated_paragraphs(make_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in actual] == expected


def test_deduplicates_short_paragraphs_with_at_least_one_full_shingle(spark):
    lines = [random_text(("short", size), size) for size in range(4, 20)]
    rows = [(0, "\n".join(lines)), (99, f"{lines[8]} more\nend")]
    rows += [(n, f"start {n}\n{line}\nend {n}") for n, line in enumerate(lines, 1)]
    expected = (
        dict(rows) | {n: f"start {n}\nend {n}" for n in range(2, 17)} | {99: "end"}
    )
    actual = remove_repeated_paragraphs(make_documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in actual} == expected


def test_deduplicates_lines_below_shingle_size_only_when_frequent(spark):
    rows = [
        (n, f"{random_text(n, 9)}\nRead more!\n\n---" + "\nYes." * (n > 0))
        for n in range(10)
    ]
    actual = (
        remove_repeated_paragraphs(make_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    expected = [text.replace("Read more!\n", "", n) for n, text in rows]
    assert [row.text for row in actual] == expected


def test_handles_empty_input(spark):
    assert remove_repeated_paragraphs(make_documents(spark, [])).isEmpty()


def test_job_modifies_only_documents_with_duplicate_text(spark):
    folder = data_folder("sf0.01")
    actual = {
        row.doc_id: row.text
        for row in jobs.repeated_paragraphs(spark, folder).collect()
    }
    seen_passages = set()
    seen_shingles = set()
    ids_with_duplicates = set()
    changed_ids = set()
    lines_by_shingle = defaultdict(set)
    rows = stated(
        folder, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    line_counts = Counter(
        frozenset(shingles(line)) for row in rows for line in row["text"].split("\n")
    )
    for row in rows:
        doc_passages = {
            hash(window) for window in shingles(row["text"], 50) if len(window) == 50
        }
        doc_shingles = shingles(row["text"])
        retained_lines = []
        for line in row["text"].split("\n"):
            n_words, line_shingles = len(WORD_PATTERN.findall(line)), frozenset(
                shingles(line)
            )
            candidates = set().union(
                *(lines_by_shingle[shingle] for shingle in line_shingles)
            )
            is_near_duplicate = any(
                5 * len(line_shingles & other) >= 4 * len(line_shingles | other)
                for other in candidates
            )
            is_eligible = (
                n_words >= 5
                or line_counts[line_shingles] >= ParagraphMinHash().short_copies
            )
            if not (is_near_duplicate and is_eligible and n_words < 20):
                retained_lines.append(line)
            if is_eligible and line_shingles in candidates:
                ids_with_duplicates.add(row["doc_id"])
            for shingle in line_shingles:
                lines_by_shingle[shingle].add(line_shingles)
        if actual[row["doc_id"]] != row["text"]:
            changed_ids.add(row["doc_id"])
        # Removing anything other than duplicate short lines requires a longer duplicate span.
        if actual[row["doc_id"]] not in (row["text"], "\n".join(retained_lines)):
            assert len(doc_shingles) - len(set(doc_shingles) - seen_shingles) >= 12
        if not doc_passages.isdisjoint(seen_passages):
            ids_with_duplicates.add(row["doc_id"])
        seen_passages |= doc_passages
        seen_shingles.update(doc_shingles)
    assert ids_with_duplicates and ids_with_duplicates <= changed_ids
