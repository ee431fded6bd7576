"""Test that fill-in-the-middle (FIM) examples match a pure-Python reference and are reversible."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, sorted_rows, random_text, stated
from tests.support import assert_same_rows, data_folder
from touchline.llm import jobs, statements
from touchline.llm.fill_in_middle import (
    MultibyteIndex,
    FimConfig,
    Sentinels,
    restore_text,
    transform,
)

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def example(doc_id, text, config):
    text, sentinels = text or "", config.sentinels
    units = WORDS.findall(text) if config.unit == "word" else list(text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hashes = [
        int(digest.hexdigest()[start : start + 8], 16) for start in range(0, 32, 8)
    ]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hashes[2] % 100 >= config.rate
    ):
        return doc_id, "plain", len(units), None, None, None, None, text, text
    low, high = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    parts = {
        "p": sentinels.prefix + prefix,
        "s": sentinels.suffix + suffix,
        "m": sentinels.middle + middle,
    }
    form = "spm" if hashes[3] % 100 < config.spm_rate else "psm"
    sizes = len(prefix), len(middle), len(prefix.encode()), len(middle.encode())
    return doc_id, form, len(units), *sizes, "".join(map(parts.get, form)), text


@pytest.mark.parametrize(
    "recipe",
    [
        FimConfig(),
        FimConfig(seed=1, rate=100, spm_rate=50),
        FimConfig(
            rate=100, spm_rate=50, unit="char", sentinels=Sentinels("«p»", "«s»", "«m»")
        ),
    ],
)
def test_edge_case_and_random_rows_match_reference(spark, recipe):
    rng = random.Random(0)
    alphabet = "ab<PSM> \t\n\x0b\x1c\x85\xa0é日🙂\0"
    rows = [(n, "".join(rng.choices(alphabet, k=n % 40))) for n in range(-200, 400)]
    rows += [
        (None, "no id here"),
        (500, None),
        (501, ""),
        (502, " \n"),
        (503, "a <M> b"),
    ]
    rows += [(504, "the same twice")] * 2 + [
        (505, random_text(5, 300_000)),
        (506, "x«s»"),
    ]
    examples = transform(make_documents(spark, rows), recipe)
    actual = examples.select(
        "*", restore_text(F.col("output"), F.col("form"), recipe.sentinels)
    )
    assert sorted_rows(actual.collect()) == sorted_rows(
        example(*row, recipe) for row in rows
    )


def test_index_stores_only_multibyte_characters():
    text = "é plain text, 日本🙂 and more of it"
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert len(index) == 4
    assert (index.to_bytes(char_offsets) == byte_offsets).all() and (
        index.to_chars(byte_offsets) == char_offsets
    ).all()


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("||", "s", "m"), ("<p", "p>", "m"), ("",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(sentinels=Sentinels(*marks))


def test_handles_empty_input_and_null_text(spark):
    assert transform(make_documents(spark, [])).collect() == []
    assert transform(make_documents(spark, [(1, None)])).collect() == [
        example(1, "", FimConfig())[:-1]
    ]


def test_job_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    expected = stated(data_dir, statements.FILL_IN_MIDDLE_EXAMPLES_SQL)
    assert_same_rows(jobs.fill_in_middle_examples(spark, data_dir), expected)
