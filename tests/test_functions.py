"""Edge-case tests for column-level functions. All invalid inputs are synthetic."""

import csv
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from touchline.functions import delimited
from touchline.functions.dates import format_label_day, label_day, utc_day
from touchline.functions.football import is_starter, poisson_probabilities
from touchline.functions.names import (
    could_abbreviate,
    fold,
    transliterate,
    abbreviate_name,
)
from touchline.functions.numbers import lenient_count, stored_metric
from touchline.functions.payloads import (
    allow_duplicate_keys,
    get_int_field,
    is_embedding,
    is_json,
    get_string_field,
)
from touchline.operators.headers import resolve_source_headers, with_standard_headers


@pytest.fixture
def apply(spark):
    def evaluate(function, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    allow_duplicate_keys(spark)
    return evaluate


def test_lenient_count_truncates_toward_zero(apply):
    expected = {"3": 3, "3.9": 3, "-3.9": -3, " 4\t": 4, "1e2": 100, "+2.": 2, ".5": 0}
    expected |= {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)}
    assert apply(lenient_count, expected) == list(expected.values())


def test_lenient_count_returns_zero_for_invalid_input(apply):
    invalid = [
        None,
        "",
        " ",
        "nan",
        "inf",
        "True",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "90+3",
        "1,5",
        "4\x85",
    ]
    assert set(
        apply(lenient_count, [*invalid, "2147483648", "1e999", "9" * 50_000 + "x"])
    ) == {0}


def test_stored_metric_preserves_precision_of_finite_doubles(apply):
    inputs = [0.23100000619888306, float("nan"), float("-inf"), None]
    stored = apply(stored_metric, inputs, "double")
    assert [str(stored[0]), *stored[1:]] == ["0.23100000619888306000", None, None, None]


def test_label_day_requires_leading_iso_date(apply):
    assert set(apply(label_day, ["2024-02-29 A-B", "2024-02-29"])) == {
        date(2024, 2, 29)
    }
    invalid_labels = [None, "", "2023-8-5 A", "2023-02-29"]
    invalid_labels += [" 2023-08-12", "2023-08-12T20:00", "2023-08-12\n"]
    assert set(apply(label_day, invalid_labels)) == {None}


def test_format_label_day_formats_only_valid_label_dates(apply):
    days = ["2024-2-9", "0987-01-01", "9999-12-31", "0000-01-01", "10000-01-01", None]
    formatted = apply(lambda text: format_label_day(text.cast("date")), days)
    assert formatted == ["2024-02-09", "0987-01-01", "9999-12-31", None, None, None]


def test_utc_day_ignores_session_time_zone(apply):
    timestamps = [
        datetime(2023, 8, 12, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    assert apply(utc_day, timestamps, "timestamp") == [ts.date() for ts in timestamps]


def test_is_starter_is_false_only_for_exact_substitute_value(apply):
    positions = ["Substitute", "substitute", "Substitute ", "", None]
    assert apply(is_starter, positions) == [False, True, True, True, True]


def test_is_json_requires_single_standard_json_value(apply):
    assert all(
        apply(is_json, ["{}", " [1] ", "null", '"text"', "1e400", '{"a": 1, "a": 2}'])
    )
    malformed = ["", " ", '{"a": 1', "{} x", "{}]", "1,2"]
    malformed += ["{'a': 1}", "[1,]", "NaN", "01", '"a\nb"']
    assert not any(apply(is_json, malformed))


def test_json_field_getters_do_not_coerce_types(apply):
    json_values = ['"7"', "7", "7.0", "7e0", "2147483648", "null", r'1, "a": "é"']
    payloads = [f'{{"a": {value}}}' for value in json_values]
    strings = apply(lambda text: get_string_field(F.parse_json(text), "a"), payloads)
    integers = apply(lambda text: get_int_field(F.parse_json(text), "a"), payloads)
    assert strings == ["7", None, None, None, None, None, "é"]
    assert integers == [None, 7, None, None, None, None, None]


def test_is_embedding_requires_full_dimension_and_finite_values(apply):
    vectors = [
        [0.0, -1.0],
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [None, None],
    ]
    results = apply(lambda vector: is_embedding(vector, 2), vectors, "array<float>")
    assert results == [True, False, False, False, False, False, False]


def test_field_splitting_matches_csv_module(apply):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('aé ,,""\\', k=rng.randint(1, 12))) for _ in range(500)
    ]
    lines.append('"' + 'long ""quoted"", ' * 20_000 + '",end')
    csv.field_size_limit(10**6)
    assert apply(delimited.fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_normalizes_and_abbreviates_names(apply):
    names = [
        "  JOSÉ\t Nuñez ",
        "Jose\N{COMBINING ACUTE ACCENT} Maria Nunez, Jr.",
        "Łø",
        " ",
        None,
    ]
    assert apply(fold, names) == ["jose nunez", "jose maria nunez, jr.", "łø", "", None]
    assert apply(lambda name: abbreviate_name(fold(name)), names[:3]) == [
        "j nunez",
        "j nunez",
        "łø",
    ]


def test_could_abbreviate_requires_matching_initial_and_surname(apply):
    names = [
        "i. petrov",
        "ivan maria petrov",
        "иван петров",
        "ivan sokolov",
        "oleg petrov",
        "ivan",
    ]
    results = apply(
        lambda name: could_abbreviate(transliterate(name), F.lit("ivan petrov")), names
    )
    assert results == [True, True, True, False, False, False]


def test_poisson_probabilities_handle_zero_and_extreme_means(apply):
    means = [[0.0, 0.0], [2.0, 0.0], [0.0, 2.0], [2000.0, 2000.0]]
    probs = apply(
        lambda pair: poisson_probabilities(pair[0], pair[1]), means, "array<double>"
    )
    p_zero = math.exp(-2)
    p_draw = 1 / math.sqrt(4 * math.pi * 2000)
    assert [row.draw for row in probs] == pytest.approx(
        [1, p_zero, p_zero, p_draw], abs=1e-6
    )
    assert [row.home for row in probs] == pytest.approx(
        [0, 1 - p_zero, 0, (1 - p_draw) / 2]
    )


def test_header_resolution_prefers_standard_name_then_synonym_priority(spark):
    df = spark.createDataFrame([], "Time int, minutes int, Name string, Player string")
    assert with_standard_headers(df).columns == [
        "time",
        "minutes",
        "name",
        "player_name",
    ]


def test_rejects_headers_differing_only_in_case():
    with pytest.raises(ValueError, match="xg"):
        resolve_source_headers(["xG", "xg"])
