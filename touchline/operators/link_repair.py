"""Audit the manually maintained alias and override tables, and suggest missing entries.

These jobs take ``linking.team_sheets`` and the ``linking.build_sheet_match_map`` of the target
matches, so the lineup feed is aggregated to counts before any join. The suggestion jobs also take
``sides_with_lineups``, so they need only the unmatched sheets from the feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import total
from touchline.operators.linking import SHEET_KEY
from touchline.operators.overlap import best_overlap
from touchline.schemas import CANONICAL_KEY, LEAGUE_SEASON, MATCH_KEY, SQUAD_KEY


def sides_with_lineups(routes: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the ``match_id`` and ``team`` pairs that have lineup rows in ``sheets``."""
    return routes.join(sheets, SHEET_KEY, "left_semi").select("match_id", "team")


def override_effects(routes: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count the linked lineup rows per override date for each match with date overrides."""
    counts = sheets.select(*SHEET_KEY, "lineup_rows")
    linked = routes.filter("overridden").join(counts, SHEET_KEY, "left")
    effects = linked.groupBy(*MATCH_KEY, "game_date").agg(
        total("lineup_rows").alias("lineup_rows")
    )
    return effects.withColumnRenamed("game_date", "lineup_date")


def suggest_aliases(
    routes: DataFrame, sheets: DataFrame, linked_sides: DataFrame
) -> DataFrame:
    """For each unknown club spelling, suggest the club missing a lineup on most of its dates.

    Name similarity is not used, so this also finds nicknames and names in other writing systems.
    """
    unknown_spellings = (
        sheets.filter(F.isnotnull("game_date"))
        .join(routes, SQUAD_KEY, "left_anti")
        .groupBy(*LEAGUE_SEASON, "spelling")
        .agg(F.sort_array(F.collect_set("game_date")).alias("members"))
    )
    missing_lineup_dates = (
        routes.join(linked_sides, ["match_id", "team"], "left_anti")
        .groupBy(*LEAGUE_SEASON, F.col("team").alias("name"))
        .agg(F.sort_array(F.collect_set("date")).alias("members"))
    )
    return best_overlap(unknown_spellings, missing_lineup_dates, LEAGUE_SEASON).select(
        *LEAGUE_SEASON,
        "spelling",
        F.col("best").alias("suggestion"),
        F.size("members").cast("long").alias("days"),
        F.col("shared").alias("shared_days"),
    )


def override_suggestions(
    routes: DataFrame, sheets: DataFrame, linked_sides: DataFrame
) -> DataFrame:
    """Find matches without lineups whose clubs both have unlinked rows one day earlier or later."""
    matches_without_lineups = routes.join(linked_sides, "match_id", "left_anti").select(
        CANONICAL_KEY
    )
    unlinked = sheets.join(routes, SHEET_KEY, "left_anti")
    clubs = F.array_distinct(F.array("home_key", "away_key"))
    return (
        matches_without_lineups.distinct()
        .withColumn(
            "game_date",
            F.explode(F.array(F.date_sub("date", 1), F.date_add("date", 1))),
        )
        .withColumn("team", F.explode(clubs))
        .join(unlinked, SHEET_KEY)
        .groupBy(*CANONICAL_KEY, "game_date")
        .agg(
            F.sum("lineup_rows").alias("lineup_rows"),
            F.bool_or(F.col("team") == F.col("home_key")).alias("has_home"),
            F.bool_or(F.col("team") == F.col("away_key")).alias("has_away"),
        )
        .filter(F.col("has_home") & F.col("has_away"))
        .drop("has_home", "has_away")
        .withColumnsRenamed(
            {
                "home_key": "home_team",
                "away_key": "away_team",
                "game_date": "lineup_date",
            }
        )
    )
