"""Quality filtering with two fixed rules and an isolation forest over all rule statistics.

In this module, a *word* is a sequence of characters other than ASCII whitespace.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import DOC_KEY_DDL, texts, without
from touchline.llm.isolation_forest import IsolationForest, fit_forest
from touchline.llm.steps import materialize_shared, scratch, split_batches
from touchline.runtime import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# The anomaly threshold before calibration on labels, and the resolution of the threshold search.
DEFAULT_THRESHOLD = 0.5
SCORE_BINS = 1000

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_top_word",
)
_SPACE, _SYMBOL, _CAPITAL, _DIGIT, _LETTER, _MARK = range(6)


def _character_class(character: str) -> int:
    if character in " \t\n\v\f\r":
        return _SPACE
    if character in SYMBOLS:
        return _SYMBOL
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    return _DIGIT if character.isdigit() else _MARK


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once in the text."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    repeated = {trigram for trigram, count in counts.items() if count > 1}
    starts = compress(range(len(trigrams)), map(repeated.__contains__, trigrams))
    return len({start + offset for start in starts for offset in range(3)})


def _compute_text_statistics(text: str, char_classes: np.ndarray) -> tuple[int, ...]:
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=6
    ).tolist()
    return (
        len(words),
        len(text) - counts[_SPACE],
        counts[_SYMBOL],
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        counts[_CAPITAL],
        counts[_DIGIT],
        counts[_MARK],
        max(Counter(words).values(), default=0),
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Code points outside the BMP (mostly emoji) are clipped to the last entry and count as marks.
    char_classes = np.array(
        [_character_class(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )
    for batch in split_batches(batches):
        statistics = np.array(
            [
                _compute_text_statistics(text, char_classes)
                for text in batch["text"].to_pylist()
            ]
        )
        yield pa.record_batch(
            [batch["doc"], *statistics.T], names=["doc", *STATISTIC_COLUMNS]
        )


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``STATISTIC_COLUMNS`` and a fixed-rule failure flag per row."""
    schema = ", ".join([DOC_KEY_DDL, *(f"{name} long" for name in STATISTIC_COLUMNS)])
    statistics = (
        texts(docs).select("doc", "text").mapInArrow(_compute_batch_statistics, schema)
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return statistics.select(
        "doc", "doc.doc_id", *STATISTIC_COLUMNS, fails_rules.alias("base_failed")
    )


def _build_features() -> Column:
    """Build the feature array from ratios of the statistics, to normalize for text length."""
    column_pairs = [
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_digits", "word_chars"),
        ("n_marks", "word_chars"),
        ("n_words", "word_chars"),
        ("n_symbols", "n_words"),
        ("n_top_word", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
    ]
    ratios = (
        F.col(numerator) / F.greatest(denominator, numerator, F.lit(1))
        for numerator, denominator in column_pairs
    )
    return F.array(*ratios)


def _to_matrix(features: pa.Array) -> np.ndarray:
    return (
        features.flatten().to_numpy().reshape(len(features), -1 if len(features) else 0)
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_matrix(features)))

    return score(_build_features())


def find_best_threshold(good_counts: np.ndarray, bad_counts: np.ndarray) -> float:
    """Return the threshold with the fewest errors, given good and bad row counts per score bin.

    Ties go to the median of the optimal thresholds. If only one class is present, the optimal
    threshold closest to ``DEFAULT_THRESHOLD`` is used.
    """
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    candidates = np.flatnonzero(errors == errors.min()) / SCORE_BINS
    target = (
        np.median(candidates)
        if good_counts.any() and bad_counts.any()
        else DEFAULT_THRESHOLD
    )
    return float(candidates[np.abs(candidates - target).argmin()])


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, training_rows: int = 4096
) -> QualityModel:
    """Fit a quality model to the output of ``compute_rule_statistics``.

    ``labels`` contains ``doc_id`` and ``quality`` (1 is good, 0 is bad). The forest is trained on
    at most ``training_rows`` good documents, sampled by hash, and the threshold is calibrated on
    all labelled documents. Documents that fail a fixed rule are excluded, null labels are ignored,
    and conflicting labels resolve to bad. If no document is labelled good, the training sample is
    drawn regardless of label and ``DEFAULT_THRESHOLD`` is used.
    """
    quality = F.col("quality").cast("int")
    resolved_labels = (
        labels.groupBy("doc_id").agg((F.min(quality) > 0).alias("good")).dropna()
    )
    eligible = statistics.filter(~F.col("base_failed"))

    def sample_features(df: DataFrame) -> np.ndarray:
        sampled = df.orderBy(F.xxhash64("doc"), "doc").limit(training_rows)
        return _to_matrix(
            sampled.select(_build_features()).toArrow()[0].combine_chunks()
        )

    with scratch(statistics.sparkSession):
        labelled = materialize(eligible.join(resolved_labels.hint("merge"), "doc_id"))
        sample = sample_features(labelled.filter("good"))
        if not len(sample):
            return QualityModel(
                fit_forest(sample_features(eligible)), DEFAULT_THRESHOLD
            )
        forest = fit_forest(sample)
        binned_scores = labelled.select(
            F.ceil(_anomaly_score(forest) * SCORE_BINS).alias("step"), "good"
        )
        counts = np.zeros((2, SCORE_BINS + 1), np.int64)
        for score_bin, is_good, count in (
            binned_scores.groupBy("step", "good").count().collect()
        ):
            counts[int(is_good), score_bin] = count
    return QualityModel(forest, find_best_threshold(counts[1], counts[0]))


def apply_quality_model(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept`` to the output of ``compute_rule_statistics``."""
    scored = statistics.withColumn("anomaly_score", _anomaly_score(model.forest))
    is_inlier = F.col("anomaly_score") <= model.threshold
    return scored.withColumn("kept", ~F.col("base_failed") & is_inlier)


def _fit_and_apply_model(
    docs: DataFrame, labels: DataFrame, training_rows: int
) -> DataFrame:
    statistics = materialize_shared(compute_rule_statistics(docs))
    return apply_quality_model(
        statistics, fit_quality_model(statistics, labels, training_rows)
    )


def assess_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = 4096
) -> DataFrame:
    """Score the quality of each row and flag whether to keep it.

    Returns ``doc_id``, ``STATISTIC_COLUMNS``, ``base_failed``, ``anomaly_score`` and ``kept``. A
    text fails the fixed rules if it has fewer than 50 words, or more than half of its words are in
    repeated trigrams. Otherwise it is kept unless its score exceeds the threshold from
    ``fit_quality_model``.

    Null and empty texts have no words and fail. Texts are never truncated. Rows are scored
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input yields empty output.
    """
    return _fit_and_apply_model(docs, labels, training_rows).drop("doc")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = 4096
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    rejected = _fit_and_apply_model(docs, labels, training_rows).filter(~F.col("kept"))
    return without(docs, materialize_shared(rejected.select("doc")))
