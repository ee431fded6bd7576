"""Ratings, forecasts, playing styles and related articles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.payloads import get_string_field
from touchline.models import elo, forecasts, neighbours, ratings, simulation, styles
from touchline.plans.workspace import new_output_folder
from touchline.sources.dataset import Dataset
from touchline.warehouse.fixtures import latest_snapshots

# Train/test split: models are trained on matches before this date and evaluated on the rest.
CUTOFF = date(2023, 7, 1)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's final Elo rating, carrying ratings across seasons."""
    return elo.elo_ratings(Dataset(spark, data_dir).read("stored_matches"))


def adjusted_xg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's opponent-adjusted attack and defence ratings in expected goals (xG)."""
    return ratings.adjusted_xg(Dataset(spark, data_dir).read("stored_matches"))


def simulate_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each club's expected final points and its title and top-five probabilities."""
    fixtures = latest_snapshots(Dataset(spark, data_dir).read("fixture_feed"))
    league = get_string_field(fixtures["raw_json"], "league")
    return simulation.season_outlook(fixtures.withColumn("league", league))


def player_impact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each starter's impact on xG difference, adjusted for teammates and opponents."""
    tables = ("stored_matches", "stored_lineups", "team_aliases")
    return ratings.player_impacts(*map(Dataset(spark, data_dir).read, tables))


def predict_match_outcome(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict home win, draw and away win probabilities from earlier results and xG."""
    matches = Dataset(spark, data_dir).read("stored_matches")
    output_dir = new_output_folder(spark, "outcomes")
    return forecasts.outcomes_from_results(matches, cutoff, output_dir).predictions


def predict_outcome_from_lineups(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict outcome probabilities given the starting lineups and formations."""
    data = Dataset(spark, data_dir)
    output_dir = new_output_folder(spark, "lineup-outcomes")
    aliases = data.read("team_aliases")
    return forecasts.outcomes_from_lineups(
        data.stored(), aliases, cutoff, output_dir
    ).predictions


def predict_goals(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the number of goals for each side of a match."""
    matches = Dataset(spark, data_dir).read("stored_matches")
    return forecasts.goals(
        matches, cutoff, new_output_folder(spark, "goals")
    ).predictions


def backtest_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the outcome model against a baseline per season, training on earlier seasons."""
    matches = Dataset(spark, data_dir).read("stored_matches")
    return forecasts.backtest(matches, new_output_folder(spark, "backtest"))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into six playing styles and write a summary of each cluster."""
    clustered_df = styles.cluster_player_styles(
        Dataset(spark, data_dir).read("stored_player_stats")
    )
    styles.describe_clusters(clustered_df).write.parquet(
        new_output_folder(spark, "styles")
    )
    return clustered_df


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar articles for each article with a valid embedding."""
    return neighbours.find_related_articles(Dataset(spark, data_dir).read("news_feed"))
