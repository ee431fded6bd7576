"""Tests secret spans against a reference scan, and example/live classification by ownership.

All credentials in this file are synthetic.
"""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import make_documents, sorted_rows, random_text
from touchline.llm import jobs
from touchline.llm.secret_scan import find_secrets, redact_secrets

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
OWN_TOKEN = "q7Zk2Lm9Xv4Rt8Bn3Wc6Yp"
COPIED_TOKEN = "h5Gd1Js8Kq3Vb7Nf2Tz9Ue"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in BASE_RULES]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    ), serialized_spans


def test_base_spans_match_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "=",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "🙂é",
        "AKIA",
        "abc",
    ]
    fragments += ["secret=", "longervalue", ACCESS_KEY, ACCESS_KEY[:15], HEX, HEX[:31]]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(300)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, HEX),
        (None, f"x {ACCESS_KEY}"),
        rows[0],
        (1, HEX),
    ]
    rows += [
        (-3, "token=token = abcdefghij"),
        (-4, random_text(0, 40_000) + f" é {HEX}" * 3000),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.secret_findings(spark, str(tmp_path)).collect()
    expected = [reference_scan(*row) for row in rows]
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(
        summary for summary, _ in expected
    )
    for row in actual:
        assert set(dict(expected)[row[:5]].split(",")) <= {"", *row.spans.split(",")}


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    docs_df = make_documents(spark, [(1, f'🙂 token = "{HEX}"')])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        jobs.secret_findings(spark, str(tmp_path)).first().spans
        == "assign:2:43,hex:11:43"
    )


@pytest.fixture(scope="module")
def owned(spark):
    rows = [
        (n, f"{ACCESS_KEY} and {COPIED_TOKEN}", f"owner{n % 4}") for n in range(300)
    ]
    rows += [(300 + n, f"use {OWN_TOKEN} here", "owner0") for n in range(8)]
    rows += [
        (400, f'é token = "{HEX}" é', None),
        (401, "password: changeme1", "owner1"),
    ]
    rows += [
        (402, "db://ann:s3cr3t!pw@host/x AnOrdinaryLongIdentifier2", "owner1"),
        (403, None),
    ]
    return make_documents(spark, rows)


def test_classifies_secrets_by_ownership(owned):
    secrets_by_doc = {
        row.doc_id: [
            (s.kind, s.verdict, s.n_owners, s.n_repositories) for s in row.secrets
        ]
        for row in find_secrets(owned).collect()
    }
    assert secrets_by_doc[0] == [("access", "example", 4, 300)]
    assert secrets_by_doc[300] == [("token", "live", 1, 8)]
    assert secrets_by_doc[400] == [("assign", "live", 1, 1), ("hex", "live", 1, 1)]
    assert secrets_by_doc[401] == [("assign", "placeholder", 1, 1)]
    assert secrets_by_doc[402] == [("url", "live", 1, 1)]
    assert secrets_by_doc[403] == []


def test_redaction_preserves_columns_rows_and_surrounding_text(owned):
    redacted_df = redact_secrets(owned)
    texts = dict(redacted_df.select("doc_id", "text").collect())
    assert redacted_df.columns == owned.columns and len(texts) == owned.count()
    assert [texts[doc_id] for doc_id in (0, 300, 400, 401, 402, 403)] == [
        f"[EXAMPLE] and {COPIED_TOKEN}",
        "use [SECRET] here",
        'é token = "[SECRET]" é',
        "password: [EXAMPLE]",
        "db://ann:[SECRET]@host/x AnOrdinaryLongIdentifier2",
        None,
    ]


def test_handles_empty_input(spark):
    assert find_secrets(make_documents(spark, [])).isEmpty()
