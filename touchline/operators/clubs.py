"""Canonical club names.

Names are resolved with a single exact-match lookup in the alias table, falling back to the original
name. The table grows with the number of leagues, so Spark decides by size whether to broadcast it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_canonical_name(
    df: DataFrame,
    aliases: DataFrame,
    input_col: str = "team",
    output_col: str | None = None,
) -> DataFrame:
    """Add the canonical name as ``output_col``, or overwrite ``input_col`` if none is given."""
    lookup = aliases.select(
        F.col("spelling").alias("_spelling"), F.col("canonical").alias("_name")
    )
    return (
        df.join(lookup, F.col(input_col) == F.col("_spelling"), "left")
        .withColumn(output_col or input_col, F.coalesce("_name", input_col))
        .drop("_spelling", "_name")
    )


def with_club_keys(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``home_key`` and ``away_key``, the canonical names of both clubs."""
    with_home = with_canonical_name(matches, aliases, "home_team", "home_key")
    return with_canonical_name(with_home, aliases, "away_team", "away_key")


def with_canonical_clubs(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``home_team`` and ``away_team`` with their canonical names."""
    return with_canonical_name(
        with_canonical_name(matches, aliases, "home_team"), aliases, "away_team"
    )
