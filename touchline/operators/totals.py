"""Row counts and control totals for the warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Seasons, Tables, of_seasons
from touchline.functions.numbers import metric_total, total
from touchline.operators.stacking import union_with_tag
from touchline.schemas import (
    LEAGUE_SEASON,
    MATCH_METRICS,
    PLAYER_COUNTS,
    PLAYER_METRICS,
    SQUAD_KEY,
)


def _count_table_rows(table_name: str) -> Column:
    return F.count_if(F.col("table_name") == table_name)


def table_counts(tables: Tables) -> DataFrame:
    """Count rows per league in each of the three tables."""
    leagues_by_table = {
        name: df.select("league") for name, df in tables._asdict().items()
    }
    return (
        union_with_tag(leagues_by_table, "table_name")
        .groupBy("league")
        .agg(
            _count_table_rows("matches").alias("match_count"),
            _count_table_rows("player_stats").alias("player_stat_count"),
            _count_table_rows("lineups").alias("lineup_count"),
        )
    )


def season_totals(tables: Tables) -> DataFrame:
    """Compute control totals for comparing loads. Child rows use their own league and season."""
    agg_exprs = {
        "matches": [
            F.count("*").alias("matches"),
            (total("home_score") + total("away_score")).alias("goals"),
        ],
        "player_stats": [
            F.count("*").alias("player_rows"),
            total("minutes").alias("minutes"),
            metric_total(tables.player_stats, "xg").alias("xg"),
        ],
        "lineups": [
            F.count("*").alias("lineup_rows"),
            F.count_if("is_starter").alias("starters"),
            total("fouls_committed").alias("fouls"),
        ],
    }
    # Aggregate each table separately so lineup rows avoid the cost of the player decimal sum.
    totals_by_table = {
        name: df.groupBy(*LEAGUE_SEASON).agg(*agg_exprs[name])
        for name, df in tables._asdict().items()
    }
    combined = union_with_tag(totals_by_table, "table_name")
    total_cols = combined.drop("table_name", *LEAGUE_SEASON).columns
    return combined.groupBy(*LEAGUE_SEASON).agg(
        *(total(name).alias(name) for name in total_cols)
    )


def squad_totals(player_stats: DataFrame) -> DataFrame:
    """Compute row counts, player counts and sums per squad to detect columns lost in ingestion."""
    sum_exprs = (
        (
            metric_total(player_stats, name) if name in PLAYER_METRICS else total(name)
        ).alias(name)
        for name in player_stats.columns
        if name in PLAYER_COUNTS + PLAYER_METRICS
    )
    return player_stats.groupBy(*SQUAD_KEY).agg(
        F.count("*").alias("player_rows"),
        F.count_distinct("player_name").alias("players"),
        *sum_exprs
    )


def row_counts(dfs: dict[str, DataFrame], key_cols: list[str]) -> DataFrame:
    """Count rows for each key found in any input, with one count column per DataFrame."""
    tagged_keys = union_with_tag(
        {name: df.select(key_cols) for name, df in dfs.items()}, "part"
    )
    count_exprs = (F.count_if(F.col("part") == name).alias(name) for name in dfs)
    return tagged_keys.groupBy(key_cols).agg(*count_exprs)


def extract_seasons(tables: Tables, seasons: Seasons) -> Tables:
    """Select the matches in ``seasons`` and their child rows, regardless of the child's season."""
    matches = of_seasons(tables.matches, seasons)
    match_ids = matches.select(F.col("id").alias("match_id"))
    child_tables = (
        df.join(match_ids, "match_id", "left_semi") for df in tables.children().values()
    )
    return Tables(matches, *child_tables)


def with_child_counts(tables: Tables) -> DataFrame:
    """Add ``player_rows`` and ``lineup_rows``, the counts of rows referencing each match by id."""
    child_tables = {"player_rows": tables.player_stats, "lineup_rows": tables.lineups}
    counts = row_counts(child_tables, ["match_id"]).withColumnRenamed("match_id", "id")
    return tables.matches.join(counts, "id", "left").fillna(0, list(child_tables))


def with_own_club_counts(tables: Tables) -> DataFrame:
    """Like ``with_child_counts``, but count only rows for the match's home or away club."""
    child_tables = {"player_rows": tables.player_stats, "lineup_rows": tables.lineups}
    counts = row_counts(child_tables, ["match_id", "team"])
    join_condition = (F.col("match_id") == F.col("id")) & F.expr(
        "team IN (home_team, away_team)"
    )
    by_match = tables.matches.join(counts, join_condition, "left").groupBy(
        tables.matches.columns
    )
    return by_match.agg(*(total(name).alias(name) for name in child_tables))


def value_totals(rows: DataFrame, column: str) -> DataFrame:
    """Group match or player rows by ``column`` and compute the row count, goals and xG."""
    is_match_table = "home_score" in rows.columns
    goal_cols, xg_cols = (
        (["home_score", "away_score"], MATCH_METRICS)
        if is_match_table
        else (["goals"], ["xg"])
    )
    return rows.groupBy(column).agg(
        F.count("*").alias("row_count"),
        sum(map(total, goal_cols)).alias("goals"),
        sum(metric_total(rows, name) for name in xg_cols).alias("xg"),
    )
