"""Data quality audits for the warehouse, with one status per league season.

Child tables are aggregated to one row per match before any join, so duplicate rows do not affect
statuses and heavily duplicated matches do not skew joins. Exceptions are never caught: a check that
cannot run must not appear to have passed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Seasons, Tables, of_seasons
from touchline.operators.ranking import with_rank, top_n_per_group
from touchline.operators.stacking import union_with_tag
from touchline.operators.standings import top_standings
from touchline.operators.totals import row_counts, extract_seasons, with_child_counts
from touchline.runtime import materialize
from touchline.schemas import LEAGUE_SEASON, SQUAD_KEY

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
CRITICAL = "CRITICAL"
FULL_SEASON_MATCHES = 380
MAX_EXAMPLES = 5
SUITE_CHECKS = ["volume", "coverage", "ghosts", "champion"]

_ID_KEY = [*LEAGUE_SEASON, "match_id"]
_MATCH_LABEL = ["date", "home_team", "away_team"]


def _pass_if(condition: Column, otherwise: str = FAIL) -> Column:
    return F.when(condition, PASS).otherwise(otherwise)


def _volume_status(expected_matches: int) -> Column:
    match_count = F.col("total_matches")
    return (
        F.when(match_count == expected_matches, PASS)
        .when(match_count > 0, WARN)
        .otherwise(FAIL)
    )


def coverage(tables: Tables) -> DataFrame:
    """Count matches per league season: in total, with player stats and with lineups."""
    return (
        with_child_counts(tables)
        .groupBy(*LEAGUE_SEASON)
        .agg(
            F.count("*").alias("total_matches"),
            F.count_if(F.col("player_rows") > 0).alias("matches_with_stats"),
            F.count_if(F.col("lineup_rows") > 0).alias("matches_with_lineups"),
        )
    )


def volume(
    tables: Tables, targets: DataFrame, expected_matches: int = FULL_SEASON_MATCHES
) -> DataFrame:
    """Check that each stored or expected season is complete and covered by both child tables."""
    match_count = F.col("total_matches")
    return (
        coverage(tables)
        .join(targets.select(LEAGUE_SEASON), LEAGUE_SEASON, "full")
        .fillna(0)
        .withColumns(
            {
                "volume_status": _volume_status(expected_matches),
                "stats_status": _pass_if(F.col("matches_with_stats") == match_count),
                "lineups_status": _pass_if(
                    F.col("matches_with_lineups") == match_count
                ),
            }
        )
    )


def find_matches_without_children(matches: DataFrame, child_df: DataFrame) -> DataFrame:
    """Return the matches that have no rows in the child table."""
    child_ids = child_df.select(F.col("match_id").alias("id")).distinct()
    return matches.join(child_ids, "id", "left_anti").select(
        "id", *LEAGUE_SEASON, *_MATCH_LABEL
    )


def find_gaps_by_date(matches: DataFrame, child_df: DataFrame) -> DataFrame:
    """Return the matches with no child rows, ranked by date within each league season."""
    return with_rank(
        find_matches_without_children(matches, child_df), LEAGUE_SEASON, ["date", "id"]
    )


def check_integrity(
    matches: DataFrame, player_stats: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Fail seasons that have matches without player stats, returning one row per example."""
    orphans = find_matches_without_children(matches, player_stats)
    counts = row_counts({"matches": matches, "orphans": orphans}, LEAGUE_SEASON)
    examples = top_n_per_group(
        orphans, LEAGUE_SEASON, ["id"], max_examples, "example_no"
    )
    return counts.join(examples, LEAGUE_SEASON, "left").select(
        *LEAGUE_SEASON,
        F.coalesce("example_no", F.lit(0)).alias("example_no"),
        _pass_if(F.col("orphans") == 0).alias("status"),
        "orphans",
        F.col("id").alias("match_id"),
        *_MATCH_LABEL,
    )


def _match_ids(tables: Tables) -> dict[str, DataFrame]:
    """Select each table's match ids, along with the league season recorded on each row."""
    dfs_by_name = {
        "matches": tables.matches.withColumnRenamed("id", "match_id"),
        **tables.children(),
    }
    return {name: df.select(_ID_KEY) for name, df in dfs_by_name.items()}


def id_presence(tables: Tables) -> DataFrame:
    """Count the occurrences of each non-null match id per source table and league season."""
    tagged_ids = union_with_tag(_match_ids(tables), "source").filter(
        F.isnotnull("match_id")
    )
    return tagged_ids.groupBy("source", *_ID_KEY).agg(F.count("*").alias("occurrences"))


def count_rows_by_match_id(tables: Tables) -> DataFrame:
    """Count the rows in each of the three tables by league season and match id, including null."""
    return row_counts(_match_ids(tables), _ID_KEY)


def _id_is_in(table: str) -> Column:
    return F.isnotnull("match_id") & (F.col(table) > 0)


def _id_mismatch_conditions() -> dict[str, Column]:
    """Return each consistency check's failure condition on ``count_rows_by_match_id`` output."""
    is_match, has_stats, has_lineups = map(_id_is_in, Tables._fields)
    return {
        "missing_stats": is_match & ~has_stats,
        "missing_lineups": is_match & ~has_lineups,
        "ghost_stats": has_stats & ~is_match,
    }


def check_consistency(counts: DataFrame) -> DataFrame:
    """Compare match ids across the three tables, given ``count_rows_by_match_id`` output."""
    return (
        counts.groupBy(*LEAGUE_SEASON)
        .agg(
            F.count_if(_id_is_in("matches")).alias("match_ids"),
            F.count_if(_id_is_in("player_stats")).alias("stats_ids"),
            F.count_if(_id_is_in("lineups")).alias("lineup_ids"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in _id_mismatch_conditions().items()
            ),
        )
        .withColumns(
            {
                "stats_status": _pass_if(F.col("missing_stats") == 0),
                "lineups_status": _pass_if(F.col("missing_lineups") == 0),
                "ghost_status": _pass_if(F.col("ghost_stats") == 0, otherwise=CRITICAL),
            }
        )
    )


def offending_ids(counts: DataFrame) -> DataFrame:
    """Return all ids that fail each consistency check, given ``count_rows_by_match_id`` output."""
    failed_checks = F.array(
        *(
            F.when(condition, name)
            for name, condition in _id_mismatch_conditions().items()
        )
    )
    check_name = F.explode(F.array_compact(failed_checks)).alias("check_name")
    return counts.select(*LEAGUE_SEASON, check_name, "match_id")


def get_inconsistent_ids(
    counts: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the lowest failing match ids for each league season and consistency check."""
    group_cols = [*LEAGUE_SEASON, "check_name"]
    return top_n_per_group(
        offending_ids(counts), group_cols, ["match_id"], max_examples, "example_no"
    )


def check_team_points(
    matches: DataFrame, targets: DataFrame, within_top: int = 5
) -> DataFrame:
    """Check that each target club is in the top ``within_top`` and has the expected points."""
    expected = targets.withColumnRenamed("points", "expected_points")
    top_teams = top_standings(matches, within_top).select(*SQUAD_KEY, "place", "points")
    points_status = _pass_if(
        F.col("points") == F.col("expected_points"), otherwise=WARN
    )
    status = F.when(F.isnull("place"), FAIL).otherwise(points_status)
    return expected.join(top_teams, SQUAD_KEY, "left").withColumn("status", status)


def champion(matches: DataFrame, targets: DataFrame) -> DataFrame:
    """Check that each season has a leader and that it matches the expected champion, if any."""
    expected = targets.select(
        *LEAGUE_SEASON, F.struct("team", "points").alias("target")
    )
    is_mismatch = (F.col("target.team") != F.col("team")) | (
        F.col("target.points") != F.col("points")
    )
    return (
        matches.select(LEAGUE_SEASON)
        .distinct()
        .join(top_standings(matches, 1), LEAGUE_SEASON, "left")
        .join(expected, LEAGUE_SEASON, "full")
        .select(
            *LEAGUE_SEASON,
            F.col("team").alias("leader"),
            "points",
            "gd",
            F.isnotnull("target").alias("has_target"),
            F.when(F.isnull("team"), FAIL)
            .when(is_mismatch, WARN)
            .otherwise(PASS)
            .alias("status"),
        )
    )


def _filter_to_seasons(tables: Tables, seasons: Seasons) -> Tables:
    """Keep rows in ``seasons``, plus child rows from other seasons that reference their matches."""
    if seasons is None:
        return tables
    is_other_season = ~F.col("season").isin(list(seasons))
    other_tables = Tables(
        tables.matches,
        *(df.filter(is_other_season) for df in tables.children().values()),
    )
    matches, *cross_season_dfs = extract_seasons(other_tables, seasons)
    in_season_dfs = (of_seasons(df, seasons) for df in tables.children().values())
    return Tables(matches, *map(DataFrame.unionByName, in_season_dfs, cross_season_dfs))


def run_audit_suite(
    tables: Tables,
    targets: DataFrame,
    seasons: Seasons = None,
    expected_matches: int = FULL_SEASON_MATCHES,
) -> DataFrame:
    """Run ``SUITE_CHECKS`` and return their statuses, the overall result and ``coverage`` counts.

    A season has ``passed`` if no check fails; warnings are allowed. Child tables are read once.
    """
    matches = of_seasons(tables.matches, seasons)
    targets = of_seasons(targets, seasons)
    counts = materialize(count_rows_by_match_id(_filter_to_seasons(tables, seasons)))
    deduplicated_children = (
        counts.filter(_id_is_in(child)) for child in tables.children()
    )
    champion_status = champion(matches, targets).select(*LEAGUE_SEASON, "status")
    is_covered = F.least("matches_with_stats", "matches_with_lineups") == F.col(
        "total_matches"
    )
    return (
        check_consistency(of_seasons(counts, seasons))
        .select(*LEAGUE_SEASON, "ghost_stats")
        .join(coverage(Tables(matches, *deduplicated_children)), LEAGUE_SEASON, "left")
        .join(champion_status, LEAGUE_SEASON, "full")
        .fillna(0)
        .withColumns(
            {
                "volume": _volume_status(expected_matches),
                "coverage": _pass_if(is_covered),
                "ghosts": _pass_if(
                    (F.col("total_matches") > 0) & (F.col("ghost_stats") == 0)
                ),
                "champion": F.coalesce("status", F.lit(FAIL)),
            }
        )
        .withColumn("passed", ~F.array_contains(F.array(*SUITE_CHECKS), FAIL))
        .drop("ghost_stats", "status")
    )
