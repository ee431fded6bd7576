"""Backfill missing lineups from the ``unlinked_lineups`` side output, without a reload.

Accepting suggestions and replaying rows are separate steps, so the ``accepted_aliases`` and
``accepted_lineup_days`` side outputs can be reviewed in between. The feeds are not read again, and
the manually maintained rule tables are never modified.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Rules
from touchline.functions.numbers import total
from touchline.operators import link_repair, linking
from touchline.operators.clubs import with_club_keys
from touchline.operators.ids import IdAllocator, require_unique_ids
from touchline.operators.linking import SHEET_KEY
from touchline.operators.ranking import keep_last
from touchline.operators.totals import row_counts
from touchline.runtime import in_parallel, materialize, temporary_steps
from touchline.schemas import (
    CANONICAL_KEY,
    LEAGUE_SEASON,
    LINEUP_FEED,
    MATCH_KEY,
    SQUAD_KEY,
)
from touchline.warehouse.store import Warehouse

SPELLING_KEY = [*LEAGUE_SEASON, "spelling"]


def _target_matches(warehouse: Warehouse, aliases: DataFrame) -> DataFrame:
    matches = warehouse.matches.read(traced=True).select(
        F.col("id").alias("match_id"), *MATCH_KEY
    )
    return keep_last(with_club_keys(matches, aliases), CANONICAL_KEY, ["match_id"])


def accept_suggestions(
    warehouse: Warehouse, rules: Rules, overlap_threshold: float = 0.5
) -> None:
    """Save all suggested lineup dates, and aliases whose date overlap ratio exceeds the threshold.

    An alias applies to one spelling in one league season, and a date to one match. Previously
    accepted suggestions are preserved.
    """
    spark = warehouse.spark
    unlinked_df = warehouse.side_output("unlinked_lineups").read()
    sheets = unlinked_df.groupBy(*SHEET_KEY, "spelling").agg(
        F.count("*").alias("lineup_rows")
    )
    routes = linking.build_sheet_match_map(
        _target_matches(warehouse, rules.aliases), rules.overrides
    )
    linked_teams = warehouse.lineups.read().select("match_id", "team").distinct()

    def accept_aliases() -> None:
        exceeds_threshold = F.col("shared_days") > overlap_threshold * F.col("days")
        accepted_aliases = link_repair.suggest_aliases(*inputs).filter(
            exceeds_threshold
        )
        warehouse.add_aside("accepted_aliases", accepted_aliases, SPELLING_KEY)

    def accept_date_overrides() -> None:
        overrides = link_repair.override_suggestions(*inputs)
        warehouse.add_aside(
            "accepted_lineup_days", overrides, [*MATCH_KEY, "lineup_date"]
        )

    with temporary_steps(spark):
        inputs = in_parallel(
            spark, *(partial(materialize, df) for df in (routes, sheets, linked_teams))
        )
        in_parallel(spark, accept_aliases, accept_date_overrides)


def _build_match_map(
    warehouse: Warehouse, rules: Rules, accepted_aliases: DataFrame
) -> DataFrame:
    """Build routes from the given rules and accepted dates, for every spelling of each club."""
    matches = materialize(_target_matches(warehouse, rules.aliases))
    renames = {
        "home_team": "home_key",
        "away_team": "away_key",
        "lineup_date": "game_date",
    }
    overrides = (
        warehouse.side_output("accepted_lineup_days").read().withColumnsRenamed(renames)
    )
    override_routes = linking.explode_match_teams(
        matches.join(overrides, CANONICAL_KEY)
    ).select(*SHEET_KEY, "match_id")
    rule_routes = linking.build_sheet_match_map(matches, rules.overrides).select(
        override_routes.columns
    )
    routes = materialize(rule_routes.union(override_routes).distinct())
    base_routes = linking.with_team_spellings(routes, rules.aliases).join(
        accepted_aliases, SPELLING_KEY, "left_anti"
    )
    alias_routes = routes.join(
        accepted_aliases.withColumnRenamed("suggestion", "team"), SQUAD_KEY
    )
    return base_routes.unionByName(alias_routes)


def replay_unlinked(warehouse: Warehouse, rules: Rules) -> None:
    """Reprocess unlinked rows using both the given rules and the accepted suggestions.

    Matched rows are appended with new ids, and the rest remain in the side output. Feed rows that
    are already in the table are skipped, so the job is idempotent and safe to restart.
    """
    table = warehouse.lineups
    unlinked_table = warehouse.side_output("unlinked_lineups")
    accepted_aliases = (
        warehouse.side_output("accepted_aliases")
        .read()
        .select(*SPELLING_KEY, "suggestion")
    )
    raw_df = (
        unlinked_table.read()
        .withColumn("team", F.col("spelling"))
        .select(LINEUP_FEED.names)
    )
    existing_df = table.read(traced=True).withColumnRenamed("player_name", "player")
    pending_df = raw_df.join(
        existing_df, ["src_order", *LEAGUE_SEASON, "player"], "left_anti"
    )
    with temporary_steps(warehouse.spark):
        df, routes, highest_ids = in_parallel(
            warehouse.spark,
            lambda: materialize(pending_df),
            lambda: _build_match_map(warehouse, rules, accepted_aliases),
            table.highest_ids,
        )
        routed_df = linking.route_lineup_rows(
            df, routes, IdAllocator(highest_ids.get("id", ()))
        )
        staged, unmatched_df = table.stage_except(routed_df, linking.UNLINKED)
        require_unique_ids(table.scan(staged), "lineups")
        table.publish(staged)
        unlinked_df = (
            linking.linkable_lineups(unmatched_df, rules.aliases)
            .join(accepted_aliases, SPELLING_KEY, "left")
            .withColumn("team", F.coalesce("suggestion", "team"))
        )
        unlinked_table.replace(linking.with_unlinked_reason(unlinked_df, routes))


def gains(
    warehouse: Warehouse, aliases: DataFrame, baseline_lineups: DataFrame
) -> DataFrame:
    """Count baseline and added lineup rows per target match, and flag if both clubs have rows."""
    snapshots = {"before": baseline_lineups, "now": warehouse.lineups.read()}
    counts = row_counts(snapshots, ["match_id", "team"])

    def has_rows(team_col: str) -> Column:
        return F.count_if((F.col("team") == F.col(team_col)) & (F.col("now") > 0)) > 0

    return (
        _target_matches(warehouse, aliases)
        .join(counts, "match_id", "left")
        .groupBy("match_id", *MATCH_KEY)
        .agg(
            total("before").alias("rows_before"),
            (total("now") - total("before")).alias("rows_added"),
            (has_rows("home_key") & has_rows("away_key")).alias("covered"),
        )
        .drop("match_id")
    )
