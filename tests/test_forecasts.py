"""Test that forecasts beat the baseline on held-out matches without data leakage."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import data_folder, make_df, get_shuffle_partitionings, values
from touchline.bundles import Tables
from touchline.models import forecasts
from touchline.models.features import with_starter_features
from touchline.models.forecasts import PROBABILITY_COLUMNS
from touchline.plans.modelling import CUTOFF
from touchline.sources.dataset import Dataset
from touchline.sources.table import Table


@pytest.fixture
def large(spark):
    return Dataset(spark, data_folder("sf0.1"))


def assert_beats_baseline(forecast, matches):
    train_df = matches.filter(F.col("date") < CUTOFF).select(
        F.signum(F.expr("away_score - home_score"))
    )
    signs = [sign for (sign,) in train_df.dropna().collect()]
    priors = {
        name: signs.count(i - 1) / len(signs)
        for i, name in enumerate(forecasts.OUTCOMES)
    }
    test_rows = forecast.predictions.dropna().collect()
    log_loss = -sum(math.log(row[f"p_{row.outcome}"]) for row in test_rows) / len(
        test_rows
    )
    baseline_loss = -sum(math.log(priors[row.outcome]) for row in test_rows) / len(
        test_rows
    )
    assert len(test_rows) > 1000 and log_loss < 0.98 * baseline_loss
    assert values(forecast.evaluation) == [
        pytest.approx((len(test_rows), log_loss, baseline_loss), abs=1e-4)
    ]


def test_results_model_beats_baseline(large, tmp_path):
    matches_df = large.read("stored_matches")
    forecast = forecasts.outcomes_from_results(matches_df, CUTOFF, str(tmp_path))
    assert_beats_baseline(forecast, matches_df)
    assert (
        forecast.predictions.count()
        == matches_df.filter(F.col("date") >= CUTOFF).count()
    )


def test_lineups_model_beats_baseline(large, tmp_path):
    tables = large.stored()
    aliases_df = large.read("team_aliases")
    forecast = forecasts.outcomes_from_lineups(
        tables, aliases_df, CUTOFF, str(tmp_path)
    )
    assert_beats_baseline(forecast, tables.matches)


def test_goals_model_beats_venue_mean_baseline(large, tmp_path):
    forecast = forecasts.goals(large.read("stored_matches"), CUTOFF, str(tmp_path))
    squared_errors = [
        (r.goals - r.predicted_goals) ** 2
        for r in forecast.predictions.dropna().collect()
    ]
    [(test_count, mse, baseline_mse)] = values(forecast.evaluation)
    assert (test_count, mse) == pytest.approx(
        (len(squared_errors), sum(squared_errors) / len(squared_errors))
    )
    assert mse < 0.96 * baseline_mse


def test_backtest_beats_baseline_and_saves_all_forecasts(spark, large, tmp_path):
    summary_df = forecasts.backtest(large.read("stored_matches"), str(tmp_path))
    first_fold, second_fold = sorted(summary_df.collect())
    assert (
        second_fold.train_matches == first_fold.train_matches + first_fold.test_matches
    )
    assert (
        first_fold.log_loss < first_fold.baseline_log_loss
        and second_fold.log_loss < second_fold.baseline_log_loss
    )
    saved_rows = (
        Table(spark, str(tmp_path), forecasts.BACKTEST_FORECASTS_SCHEMA)
        .read([first_fold.season])
        .collect()
    )
    is_correct = [
        max(PROBABILITY_COLUMNS, key=row.asDict().get) == f"p_{row.outcome}"
        for row in saved_rows
    ]
    assert first_fold.accuracy == pytest.approx(
        sum(is_correct) / first_fold.test_matches
    )


def test_lineups_model_does_not_leak_same_day_or_future_data(spark, tmp_path):
    dataset = Dataset(spark, data_folder("sf0.01"))
    as_of_date = date(2023, 9, 16)
    original = dataset.stored()

    def perturb_columns(df, condition, *columns):
        return df.withColumns(
            {c: F.when(condition, 7).otherwise(F.col(c)) for c in columns}
        )

    is_unplayed = F.col("match_id").isin(
        values(original.matches.filter(F.col("date") >= as_of_date), "id")
    )
    perturbed = Tables(
        perturb_columns(
            original.matches, F.col("date") >= as_of_date, "home_score", "away_xg"
        ),
        original.player_stats.filter(~is_unplayed),
        perturb_columns(
            original.lineups, is_unplayed, "shots_on_target", "goals_conceded"
        ).repartition(5),
    )
    in_date_range = F.col("match_id").isin(
        values(original.matches.filter(F.col("date") <= as_of_date), "id")
    )
    assert not original.matches.filter(F.col("date") == as_of_date).isEmpty()
    original_preds, perturbed_preds = (
        forecasts.outcomes_from_lineups(
            tables, dataset.read("team_aliases"), CUTOFF, str(output_dir)
        )
        .predictions.filter(in_date_range)
        .select("match_id", *PROBABILITY_COLUMNS)
        for tables, output_dir in (
            (original, tmp_path / "real"),
            (perturbed, tmp_path / "other"),
        )
    )
    assert values(original_preds) == [
        pytest.approx(row, abs=1e-9) for row in values(perturbed_preds)
    ]


def backtested(matches, _, output_dir):
    forecasts.backtest(matches, output_dir)
    predictions_df = Table(
        matches.sparkSession, output_dir, forecasts.BACKTEST_FORECASTS_SCHEMA
    ).read()
    return forecasts.Forecast(predictions_df, None)


@pytest.mark.parametrize(
    ("forecast", "columns"),
    [
        (forecasts.outcomes_from_results, PROBABILITY_COLUMNS),
        (forecasts.goals, ["predicted_goals"]),
        (backtested, PROBABILITY_COLUMNS),
    ],
)
def test_forecasts_do_not_leak_same_day_or_future_results(
    spark, tmp_path, forecast, columns
):
    original_df = Dataset(spark, data_folder("sf0.01")).read("stored_matches")
    as_of_date = date(2023, 9, 16)
    is_unplayed = F.col("date") >= as_of_date
    result_columns = ("home_score", "away_xg")
    perturbed_df = original_df.withColumns(
        {c: F.when(is_unplayed, 7).otherwise(F.col(c)) for c in result_columns}
    )
    in_date_range = F.col("match_id").isin(
        values(original_df.filter(F.col("date").between(CUTOFF, as_of_date)), "id")
    )
    original_preds, perturbed_preds = (
        forecast(matches_df, CUTOFF, str(tmp_path / name)).predictions.select(
            "match_id", *columns
        )
        for name, matches_df in (("real", original_df), ("other", perturbed_df))
    )
    expected = [
        pytest.approx(row, abs=1e-7)
        for row in values(perturbed_preds.filter(in_date_range))
    ]
    assert expected and values(original_preds.filter(in_date_range)) == expected


def test_clubs_without_history_get_default_forecasts(spark, tmp_path):
    matches_df = make_df(spark, "stored_matches", {"home_score": None})
    outcome_forecast = forecasts.outcomes_from_results(
        matches_df, CUTOFF, str(tmp_path / "outcomes")
    )
    assert values(outcome_forecast.predictions, *PROBABILITY_COLUMNS) == [
        pytest.approx([1 / 3] * 3)
    ]
    goals_forecast = forecasts.goals(matches_df, CUTOFF, str(tmp_path / "goals"))
    assert values(goals_forecast.predictions, "predicted_goals") == pytest.approx(
        [1, 1]
    )


def test_starter_features_shuffle_by_player_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(*(make_df(spark, f"stored_{name}", {}) for name in Tables._fields))
    tables = tables._replace(
        lineups=make_df(spark, "stored_lineups", {"is_starter": True})
    )
    aliases_df = make_df(spark, "team_aliases")
    player_shuffles = get_shuffle_partitionings(
        lambda: with_starter_features(tables.matches, tables, aliases_df), "player"
    )
    assert len(player_shuffles) == 1
