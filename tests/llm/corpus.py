"""Helpers for building small synthetic test corpora and computing expected results."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row n first node part spans kept words hash salt kind secrets payload".split()
)


def random_text(seed: object, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds share no shingles."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnoprstuvyé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = random_text((seed, index), 1) + "x"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, "doc_id long, text string, source string")
    )


def make_pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(page_id, url, html)`` rows and add conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` to tolerate nulls."""
    return sorted(map(tuple, rows), key=repr)


def shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    """Return lowercase word n-grams. A text of fewer than ``width`` words yields at most one."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return [tuple(words[start : start + width]) for start in starts]


def brute_force_components(items: dict, has_edge) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    labels = {key: key for key in items}
    for left, right in combinations(items, 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def stated(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
