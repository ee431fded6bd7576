"""Jobs for player entity resolution across the two providers."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import careers, players
from touchline.sources.dataset import Dataset

_PLAYER_INPUT_TABLES = ("stored_player_stats", "stored_lineups", "team_aliases")


def link_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the two providers' spellings of the same player within a club and season."""
    return players.link_players(
        *map(Dataset(spark, data_dir).read, _PLAYER_INPUT_TABLES)
    )


def player_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both providers' data into one season profile per player."""
    return players.season_profiles(
        *map(Dataset(spark, data_dir).read, _PLAYER_INPUT_TABLES)
    )


def player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group player name spellings that are directly or transitively linked within a league."""
    return players.resolve_identities(
        *map(Dataset(spark, data_dir).read, _PLAYER_INPUT_TABLES)
    )


def resolve_player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one ID per player across providers, seasons and transfers, disambiguating names."""
    data = Dataset(spark, data_dir)
    return careers.resolve_careers(data.stored(), data.read("team_aliases"))
