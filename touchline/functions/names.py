"""Normalization of person names for matching."""

import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.runtime import runs_in_tasks

# Lowercase Cyrillic letters and their closest Latin equivalents.
CYRILLIC = "абвгдежзиклмнопрстуфхцчшщыэюя"
LATIN_EQUIVALENTS = "abvgdezziklmnoprstufhccssyeua"


def _normalize_name(name: str) -> str:
    if not name.isascii():
        decomposed = unicodedata.normalize("NFD", name)
        name = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
    return " ".join(name.lower().split())


@runs_in_tasks
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(cache(_normalize_name), na_action="ignore")


def fold(name: Column) -> Column:
    """Normalize a name by lowercasing it, stripping combining marks and collapsing whitespace.

    Spark has no Unicode decomposition, so a pandas UDF normalizes each distinct name once per batch.
    """
    return F.pandas_udf(_normalize_batch, "string")(name)


def transliterate(normalized_name: Column) -> Column:
    """Replace the Cyrillic letters in a normalized name with approximate Latin equivalents."""
    return F.translate(normalized_name, CYRILLIC, LATIN_EQUIVALENTS)


def could_abbreviate(left: Column, right: Column) -> Column:
    """Return whether two normalized names share their first initial and a word after the first."""
    tail_words = (
        F.array_remove(F.split(name, r"\A\S*| "), "") for name in (left, right)
    )
    return (F.substring(left, 1, 1) == F.substring(right, 1, 1)) & F.arrays_overlap(
        *tail_words
    )


def abbreviate_name(normalized_name: Column) -> Column:
    """Abbreviate a normalized name to its initial and last word, as one provider often does."""
    return F.regexp_replace(
        F.substring_index(normalized_name, ",", 1), r"\A(.).* ", "$1 "
    )
