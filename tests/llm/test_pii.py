"""Tests that pseudonymization is format-preserving, consistent and reversible.

All personal data and keys in this file are synthetic.
"""

import random
import re
from datetime import date
from ipaddress import ip_address
from itertools import combinations

import pytest

from tests.llm.corpus import make_documents, sorted_rows, random_text, stated
from tests.support import data_folder
from touchline.llm import jobs, pii
from touchline.llm.feistel import Feistel

KEY = b"test key"
PII_SAMPLES = {
    "Ann.Lee7@mail.example.com": "email",
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3400-000000-00009": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "192.0.2.41": "ip",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "07/04/2001": "date",
    "25/12/2001": "date",
    "7/4/2001": "date",
    "2001/07/04": "date",
    "202 555 0199": "phone",
    "+1 (017) 555-0142": "phone",
    "202-555-0199": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymize_text(text, key=KEY, inverse=False):
    return pii.rewrite_text(text, Feistel(key), inverse)[0]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_invertible_permutation(size):
    cipher = Feistel(KEY)
    permuted = [cipher.permute(value, size, "t") for value in range(size)]
    assert sorted(permuted) == [*range(size)]
    assert [cipher.permute(value, size, "t", inverse=True) for value in permuted] == [
        *range(size)
    ]


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonym_is_valid_and_preserves_format(value):
    text = f"é🙂\nsee {value}, then"
    pseudonymized, spans = pii.rewrite_text(text, Feistel(KEY))
    assert spans == [(7, 7 + len(value), PII_SAMPLES[value])]
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert pii.rewrite_text(pseudonymized, Feistel(KEY), inverse=True) == (text, spans)
    assert pseudonymize_text(text, b"another key") != pseudonymized


def test_pseudonyms_pass_independent_validation():
    digits = [*map(int, pseudonymize_text("4111111111111111"))]
    assert (sum(digits[1::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[::2])) % 10 == 0
    iban = pseudonymize_text("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert date.fromisoformat(pseudonymize_text("1984-02-29")) and ip_address(
        pseudonymize_text("192.0.2.41")
    )


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymize_text("4111111111111111")
    assert pseudonymize_text("31.12.1999").split(".")[::-1] == pseudonymize_text(
        "1999-12-31"
    ).split("-")
    assert pseudonymize_text("+1 202-555-0199") == "+1 " + pseudonymize_text(
        "202-555-0199"
    )
    assert pseudonymize_text("ANN@example.com").lower() == pseudonymize_text(
        "ann@example.com"
    )


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("", "BE68 5390 0754 7034", " 100 EUR"),
        ("ref 2024 ", "4111 1111 1111 1111", ""),
        ("2024-", "4111-1111-1111-1111", "-12"),
        ("", "1984-02-29", "T10:00:00Z"),
        ("", "+44 20 7946 0958", " 24 hours"),
        ("to ", "Иван.7@example.com", "."),
    ],
)
def test_detects_embedded_pii_and_preserves_surrounding_text(before, value, after):
    assert (
        pseudonymize_text(before + value + after)
        == before + pseudonymize_text(value) + after
    )
    assert (
        pseudonymize_text(value)
        != value
        == pseudonymize_text(pseudonymize_text(value), inverse=True)
    )


def test_variable_length_phone_pseudonym_is_unaffected_by_trailing_digits():
    assert pseudonymize_text("+49 30 1234 567 24 hours").startswith(
        pseudonymize_text("+49 30 1234 567")
    )


def test_date_pseudonyms_are_consistent_across_formats():
    date_formats = [
        "{2:02}/{1:02}/{0}",
        "{1}/{2}/{0}",
        "{2}.{1}.{0}",
        "{0}/{1:02}/{2:02}",
    ]
    for day in map(date.fromordinal, range(730_120, 730_120 + 731)):
        pseudonym = date.fromisoformat(pseudonymize_text(day.isoformat()))
        for date_format in date_formats:
            formatted = (
                date_format.format(*value.timetuple()) for value in (day, pseudonym)
            )
            assert pseudonymize_text(next(formatted)) == next(formatted)


def test_detected_emails_are_pseudonymized_reversibly():
    cipher = Feistel(KEY)
    for character in filter(
        str.isalnum, map(chr, [*range(0x600), *range(0x4E00, 0x4E40)])
    ):
        text = f"{character}@example.com"
        pseudonymized, spans = pii.rewrite_text(text, cipher)
        assert (pseudonymized != text) == bool(spans) and pseudonymize_text(
            pseudonymized, inverse=True
        ) == text
        assert spans or not character.isascii()


def is_card(text):
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return (
        re.fullmatch(r"\d{4}( \d{4}){3}", text)
        and (sum(digits[::2]) + doubled_sum) % 10 == 0
    )


def is_belgian_iban(text):
    digits = text[2:].replace(" ", "")
    number = f"{digits[2:]}1114{digits[:2]}"
    return re.fullmatch(r"BE\d\d( \d{4}){3}", text) and int(number) % 97 == 1


def test_pseudonymizes_all_valid_cards_and_ibans_within_digit_groups(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        groups = [
            str(rng.randrange(10**4)).zfill(rng.choice([4, 4, 1])) for _ in range(7)
        ]
        groups.insert(
            rng.randrange(8), ["BE68 5390 0754 7034", "4111 1111 1111 1111"][doc_id % 2]
        )
        rows.append((doc_id, " ".join(groups)))
    pseudonymized_df = pii.pseudonymize(make_documents(spark, rows), KEY)
    for (_, text), row in zip(rows, sorted(pseudonymized_df.collect()), strict=True):
        spans = [
            slice(a.start(), b.end())
            for a, b in combinations(re.finditer(r"\w+", text), 2)
        ]
        valid_spans = [
            span for span in spans if is_card(text[span]) or is_belgian_iban(text[span])
        ]
        assert valid_spans and all(row.text[span] != text[span] for span in valid_spans)
    assert (
        sorted(
            pii.restore(pseudonymized_df, KEY, "spans")
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )


def test_invalid_values_are_unchanged():
    text = "4111111111111112 2023-02-29 256.1.1.1 1.2.3.4.5 666-12-3456 2.0 a@b"
    text += " DE00370400440532013000"
    assert pii.rewrite_text(text, Feistel(KEY)) == (text, [])


def test_edge_case_rows_round_trip(spark):
    all_samples = ", ".join(PII_SAMPLES)
    rows = [(1, None), (2, ""), (None, all_samples), (3, all_samples), (3, all_samples)]
    rows += [
        (4, f"{'1' * 50_000} {'a.' * 50_000} {random_text(4, 50_000)} {all_samples}")
    ]
    pseudonymized_df = pii.pseudonymize(make_documents(spark, rows), KEY)
    suffixes = {row.text[-len(all_samples) :] for row in pseudonymized_df.collect()}
    assert suffixes == {"", pseudonymize_text(all_samples)}
    restored = pii.restore(pseudonymized_df, KEY).select("doc_id", "text").collect()
    assert sorted_rows(restored) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert pii.pseudonymize(make_documents(spark, []), KEY).isEmpty()


def test_job_uses_key_from_session_config(spark, configure):
    configure({jobs.PSEUDONYM_KEY_SETTING: KEY.decode()})
    folder = data_folder("sf0.01")
    texts = dict(
        zip(*stated(folder, "SELECT doc_id, text FROM documents").to_pydict().values())
    )
    actual = jobs.pseudonymized_texts(spark, folder).collect()
    assert {
        row.doc_id: pseudonymize_text(row.text, inverse=True) for row in actual
    } == texts
    assert all(
        (row.text != texts[row.doc_id]) == (row.n_replaced > 0) for row in actual
    )
    assert all(row.n_replaced for row in actual if "@" in row.text)


def test_job_replaces_only_pii_matched_by_reference_regex(spark):
    def is_pii(value):
        if not re.fullmatch(r"[\d -]{16,19}", value):
            return True
        return is_card(" ".join(re.findall(r"\d{4}", value)))

    patterns = [r"\S+@\S+", r"\(?\b\d{3}\)?[ .-]\d{3}[.-]\d{4}\b", r"(?:\d+\.){3}\d+"]
    patterns += [r"\b\d{4}(?:[ -]?\d{4}){3}\b"]
    folder = data_folder("sf0.01")
    texts = dict(
        zip(*stated(folder, "SELECT doc_id, text FROM documents").to_pydict().values())
    )
    for doc_id, output_text, *_ in jobs.pseudonymized_texts(spark, folder).collect():
        for match in re.finditer("|".join(patterns), texts[doc_id]):
            start, end = match.span()
            assert (output_text[start:end] != match[0]) == bool(is_pii(match[0]))
            output_text = output_text[:start] + match[0] + output_text[end:]
        assert output_text == texts[doc_id]
