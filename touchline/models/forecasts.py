"""Forecast match outcomes and goals with MLlib, and evaluate on held-out matches."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.bundles import Tables
from touchline.functions.football import has_result, outcome
from touchline.models.features import (
    CLUB_FEATURES,
    STARTER_FEATURES,
    with_club_features,
    with_starter_features,
)
from touchline.operators.clubs import with_canonical_clubs
from touchline.runtime import in_parallel, materialize
from touchline.sources.table import Table

log = logging.getLogger(__name__)

OUTCOMES = ("home", "draw", "away")
PROBABILITY_COLUMNS = [f"p_{name}" for name in OUTCOMES]
REG_PARAM = 0.02
# Lower bound on each outcome's probability, however one-sided the match.
MIN_PROBABILITY = 1e-6
# Further digits would only reflect the order in which the training tasks finished.
ROUNDING_DIGITS = 8

BACKTEST_FORECASTS_SCHEMA = schemas.columns(
    match_id=schemas.LONG,
    season=schemas.TEXT,
    train_matches=schemas.LONG,
    outcome=schemas.TEXT,
    label=schemas.INT,
    **dict.fromkeys([*PROBABILITY_COLUMNS, "loss", "baseline_loss"], schemas.DOUBLE),
)


class Forecast(NamedTuple):
    """Predictions for the held-out matches, and a one-row summary of model and baseline loss."""

    predictions: DataFrame
    evaluation: DataFrame


def _with_neutral_examples(examples: DataFrame, num_features: int) -> DataFrame:
    """Add a row of zero (average) features for each missing label 0, 1 or 2, so fitting succeeds."""
    examples = examples.select(F.col("label").cast("double"), "features")
    labels = examples.sparkSession.range(0, 3, 1, 1).toDF("label")
    observed_labels = (
        examples.filter(F.col("label").isin(0, 1, 2))
        .agg(F.collect_set("label"))
        .first()[0]
    )
    features = array_to_vector(F.array_repeat(F.lit(0.0), num_features))
    return examples.union(
        labels.filter(~F.col("label").isin(observed_labels)).select("label", features)
    )


def _select_by_outcome(actual: Column, choices: Iterable[Column | float]) -> Column:
    """Return the choice for the actual outcome, or null. ``choices`` follows ``OUTCOMES`` order."""
    pairs = zip(OUTCOMES, choices, strict=True)
    return F.coalesce(*(F.when(actual == name, choice) for name, choice in pairs))


def _build_outcome_examples(matches: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build examples with the outcome as ``label`` and home-minus-away values as ``features``."""
    feature_diffs = F.array(
        *(F.col(f"home_{name}") - F.col(f"away_{name}") for name in features)
    )
    return matches.select(
        F.col("id").alias("match_id"),
        "league",
        "season",
        "date",
        outcome().alias("outcome"),
        _select_by_outcome(outcome(), range(len(OUTCOMES))).alias("label"),
        array_to_vector(feature_diffs).alias("features"),
    )


def _fit_outcome_model(
    examples: DataFrame, num_features: int
) -> LogisticRegressionModel:
    estimator = LogisticRegression(family="multinomial", regParam=REG_PARAM)
    return estimator.fit(
        _with_neutral_examples(examples.filter(F.isnotnull("label")), num_features)
    )


def _count_outcomes(examples: DataFrame) -> list[int]:
    return list(
        examples.agg(
            *(F.count_if(F.col("outcome") == name) for name in OUTCOMES)
        ).first()
    )


def _score_outcomes(
    model: LogisticRegressionModel, training_counts: Sequence[int], examples: DataFrame
) -> DataFrame:
    """Add ``PROBABILITY_COLUMNS``, their log loss, and a baseline loss from training class priors."""
    model_probabilities = vector_to_array(F.col("probability"))
    probabilities = {
        name: F.round(
            model_probabilities[index]
            * (1 - len(PROBABILITY_COLUMNS) * MIN_PROBABILITY)
            + MIN_PROBABILITY,
            ROUNDING_DIGITS,
        )
        for index, name in enumerate(["p_home", "p_draw"])
    }
    smoothed_total = sum(training_counts) + len(OUTCOMES)
    class_priors = [(count + 1) / smoothed_total for count in training_counts]
    return (
        model.transform(examples, {model.rawPredictionCol: "", model.predictionCol: ""})
        .withColumns(probabilities)
        .withColumn("p_away", 1 - F.col("p_home") - F.col("p_draw"))
        .withColumn(
            "loss",
            -F.log(
                _select_by_outcome(F.col("outcome"), map(F.col, PROBABILITY_COLUMNS))
            ),
        )
        .withColumn(
            "baseline_loss", -F.log(_select_by_outcome(F.col("outcome"), class_priors))
        )
        .drop("features", "probability")
    )


def _evaluate(scored: DataFrame, output_dir: str) -> DataFrame:
    """Write, log and return the mean losses over the rows whose result is known."""
    evaluation = scored.agg(
        F.count("loss").alias("held_out"),
        F.avg("loss").alias("model_loss"),
        F.avg("baseline_loss").alias("baseline_loss"),
    )
    evaluation.write.json(f"{output_dir}/evaluation")
    saved_evaluation = scored.sparkSession.read.json(
        f"{output_dir}/evaluation", evaluation.schema
    )
    log.info("evaluation of %s: %s", output_dir, saved_evaluation.first().asDict())
    return saved_evaluation


def _forecast_outcomes(
    matches: DataFrame,
    features: Sequence[str],
    cutoff: date,
    output_dir: str,
    only: DataFrame | None = None,
) -> Forecast:
    """Fit, save and reload the model, then score matches from ``cutoff`` on (in ``only``, if given)."""
    examples = materialize(_build_outcome_examples(matches, features))
    train_df = examples.filter(F.col("date") < cutoff)
    test_df = examples.filter(F.col("date") >= cutoff)
    if only is not None:
        test_df = test_df.join(only, "match_id", "left_semi")
    _fit_outcome_model(train_df, len(features)).save(f"{output_dir}/model")
    model = LogisticRegressionModel.load(f"{output_dir}/model")
    scored = _score_outcomes(model, _count_outcomes(train_df), test_df)
    predictions = scored.select("match_id", "league", "outcome", *PROBABILITY_COLUMNS)
    return Forecast(predictions, _evaluate(scored, output_dir))


def outcomes_from_results(
    matches: DataFrame, cutoff: date, output_dir: str
) -> Forecast:
    """Train on club results and xG before ``cutoff``, and forecast all matches from then on.

    The model is saved under ``output_dir``, and the forecasts come from the saved copy.
    """
    return _forecast_outcomes(
        with_club_features(matches), CLUB_FEATURES, cutoff, output_dir
    )


def outcomes_from_lineups(
    tables: Tables, aliases: DataFrame, cutoff: date, output_dir: str
) -> Forecast:
    """Like ``outcomes_from_results``, but add starter features and score only matches with lineups."""
    matches = with_club_features(with_canonical_clubs(tables.matches, aliases))
    matches = with_starter_features(matches, tables, aliases)
    lineup_match_ids = tables.lineups.filter("is_starter").select("match_id").distinct()
    features = [*CLUB_FEATURES, *STARTER_FEATURES]
    return _forecast_outcomes(
        matches, features, cutoff, output_dir, only=lineup_match_ids
    )


def _build_goal_examples(matches: DataFrame) -> DataFrame:
    """Build one row per side, with a home indicator and both clubs' rates as ``features``."""

    def build_side(side: str, opponent: str) -> Column:
        rates = (
            F.col(f"{venue}_{name}")
            for venue in (side, opponent)
            for name in CLUB_FEATURES
        )
        return F.struct(
            F.lit(side).alias("venue"),
            F.col(f"{side}_team").alias("team"),
            F.col(f"{side}_score").alias("goals"),
            array_to_vector(F.array(F.lit(float(side == "home")), *rates)).alias(
                "features"
            ),
        )

    return matches.select(
        F.col("id").alias("match_id"),
        "date",
        has_result().alias("has_result"),
        F.inline(F.array(build_side("home", "away"), build_side("away", "home"))),
    )


def goals(matches: DataFrame, cutoff: date, output_dir: str) -> Forecast:
    """Forecast each side's goals from ``cutoff`` on by Poisson regression. Loss is squared error."""
    examples = materialize(_build_goal_examples(with_club_features(matches)))
    history = examples.filter(F.col("has_result") & (F.col("date") < cutoff))
    train_df = history.withColumn("label", F.greatest("goals", F.lit(0)))
    estimator = GeneralizedLinearRegression(family="poisson", regParam=REG_PARAM)
    num_features = 1 + 2 * len(CLUB_FEATURES)
    estimator.fit(_with_neutral_examples(train_df, num_features)).save(
        f"{output_dir}/model"
    )
    model = GeneralizedLinearRegressionModel.load(f"{output_dir}/model")
    predicted_goals = F.greatest(
        F.round("prediction", ROUNDING_DIGITS), F.lit(MIN_PROBABILITY)
    )
    predictions = model.transform(examples.filter(F.col("date") >= cutoff)).select(
        "match_id", "venue", "team", "goals", predicted_goals.alias("predicted_goals")
    )
    baseline = history.groupBy("venue").agg(F.avg("goals").alias("usual_goals"))
    scored = predictions.join(baseline, "venue", "left").select(
        ((F.col("goals") - F.col("predicted_goals")) ** 2).alias("loss"),
        ((F.col("goals") - F.col("usual_goals")) ** 2).alias("baseline_loss"),
    )
    return Forecast(predictions, _evaluate(scored, output_dir))


def backtest(matches: DataFrame, output_dir: str) -> DataFrame:
    """Run an expanding-window backtest and return metrics for each season after the first.

    Every forecast is written to ``output_dir``. Training features are built from earlier seasons
    only, which prevents leakage from the test season even when season dates overlap.
    """
    spark = matches.sparkSession
    season_col = F.col("season")
    played = matches.filter(has_result())
    seasons = [
        row.season
        for row in played.select("season").distinct().orderBy("season").collect()
    ]

    def build_examples(df: DataFrame) -> DataFrame:
        return materialize(
            _build_outcome_examples(with_club_features(df), CLUB_FEATURES)
        )

    # Each cumulative dataset provides its last season's test set and the next one's training set.
    datasets = in_parallel(
        spark,
        *(
            partial(build_examples, played.filter(season_col <= season))
            for season in seasons
        ),
    )

    def forecast_season(
        season: str, train_df: DataFrame, examples: DataFrame
    ) -> DataFrame:
        model = _fit_outcome_model(train_df, len(CLUB_FEATURES))
        counts = _count_outcomes(train_df)
        scored = _score_outcomes(model, counts, examples.filter(season_col == season))
        return scored.withColumn("train_matches", F.lit(sum(counts)).cast("long"))

    folds = (
        partial(forecast_season, *fold)
        for fold in zip(seasons[1:], datasets, datasets[1:], strict=False)
    )
    forecasts = Table(spark, output_dir, BACKTEST_FORECASTS_SCHEMA).create()
    for season, scored in zip(seasons[1:], in_parallel(spark, *folds), strict=True):
        forecasts.replace(scored, [season])

    probabilities = F.array(*PROBABILITY_COLUMNS)
    predicted_label = F.array_position(probabilities, F.array_max(probabilities)) - 1
    return (
        forecasts.read()
        .groupBy("season", "train_matches")
        .agg(
            F.count("*").alias("test_matches"),
            F.avg("baseline_loss").alias("baseline_log_loss"),
            F.avg("loss").alias("log_loss"),
            F.avg((predicted_label == F.col("label")).cast("double")).alias("accuracy"),
        )
    )
