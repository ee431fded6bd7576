"""Clean player and lineup rows and link them to matches.

Both feeds are equi-joined to *routes*, a lookup table from join key to match, with no pairwise
comparison. The same join assigns row ids by page group, which also splits any skewed game key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import (
    format_label_day,
    label_day,
    label_prefix,
    month_of,
)
from touchline.functions.football import is_starter
from touchline.functions.numbers import finite_or_null, lenient_count, stored_metrics
from touchline.operators.clubs import with_canonical_name
from touchline.operators.games import build_key_map
from touchline.operators.headers import resolve_source_headers, with_standard_headers
from touchline.operators.ids import (
    PAGE,
    IdAllocator,
    id_in_page_group,
    summarize_page_groups,
    row_page,
)
from touchline.runtime import (
    SKEW_SETTINGS,
    apply_defaults,
    materialize,
    tune_shuffle_partitions,
)
from touchline.schemas import (
    CANONICAL_KEY,
    GAME_KEY,
    LEAGUE_SEASON,
    LINEUP_COUNTS,
    PLAYER_COUNTS,
    PLAYER_METRICS,
    SQUAD_KEY,
)

# A team sheet is the lineup rows of one club on one day.
SHEET_KEY = [*SQUAD_KEY, "game_date"]
SPELLED_SHEET_KEY = [*LEAGUE_SEASON, "spelling", "game_date"]
# Column in routed rows that holds the raw feed row if it cannot be loaded, and null otherwise.
UNLINKED = "leftover"
# Enough splits per partition to keep partition sizes roughly balanced.
SPLITS_PER_PARTITION = 12
_PARTITION = "partition"


def _cast_counts(player_feed: DataFrame) -> DataFrame:
    counts = {name: lenient_count(F.col(name)) for name in PLAYER_COUNTS}
    return with_standard_headers(player_feed).withColumns(counts)


def cast_player_feed(player_feed: DataFrame) -> DataFrame:
    """Standardize headers, cast counts to integers and replace non-finite metrics with null."""
    metrics = {name: finite_or_null(F.col(name)) for name in PLAYER_METRICS}
    return _cast_counts(player_feed).withColumns(metrics)


def with_decimal_metrics(player_rows: DataFrame) -> DataFrame:
    """Cast player metrics to the warehouse's decimal type. Non-finite values become null."""
    return player_rows.withColumns(stored_metrics(PLAYER_METRICS))


def select_target_matches(
    keyed_games: DataFrame, keyed_matches: DataFrame
) -> DataFrame:
    """Return the canonical key and ``match_id`` of the target matches for the valid games."""
    game_keys = keyed_games.select(CANONICAL_KEY).distinct()
    target_matches = build_key_map(keyed_matches).join(
        game_keys, CANONICAL_KEY, "left_semi"
    )
    return materialize(target_matches.drop("candidates"))


def build_game_routes(keyed_games: DataFrame, target_matches: DataFrame) -> DataFrame:
    """Map each valid game to its ``match_id`` from ``select_target_matches``."""
    return keyed_games.join(target_matches, CANONICAL_KEY).select(*GAME_KEY, "match_id")


def is_linked() -> Column:
    """Return whether a routed row can be loaded."""
    return F.isnotnull("id")


def filter_linked(routed: DataFrame) -> DataFrame:
    """Keep only linked rows and drop the ``UNLINKED`` column."""
    return routed.filter(is_linked()).drop(UNLINKED)


def _join_routes(
    feed: DataFrame, routes: DataFrame, join_key: list[str], how: str = "left"
) -> DataFrame:
    """Join a feed to its routes with skew handling, regardless of how the session was built."""
    apply_defaults(feed.sparkSession, SKEW_SETTINGS)
    return feed.join(routes, join_key, how)


def _route(
    feed: DataFrame,
    key_exprs: dict[str, Column],
    has_name: Column,
    routes: DataFrame,
    ids: IdAllocator,
) -> DataFrame:
    """Join rows to their routes and assign an ``id`` where ``has_name``, in a single shuffle.

    The join key is the league season plus ``key_exprs``. Named rows whose route is ``covered``
    are dropped, and route columns replace feed columns of the same name. A partition has fewer
    page groups than rows, so the groups form the hash join's build side and rows are not sorted.
    """
    num_partitions = tune_shuffle_partitions(feed)
    route_key = [*LEAGUE_SEASON, *key_exprs]
    derived_cols = key_exprs | {"named": has_name, PAGE: row_page()}
    keyed_feed = feed.withColumns(derived_cols)
    join_key = [*route_key, PAGE]
    page_groups = materialize(
        summarize_page_groups(keyed_feed, route_key, F.col("named"))
    )

    is_covered = F.isnotnull("covered") if "covered" in routes.columns else F.lit(False)
    route_cols = [
        name for name in routes.columns if name not in (*route_key, "covered")
    ]
    route_structs = routes.select(
        *route_key, F.struct(route_cols).alias("route"), is_covered.alias("covered")
    )
    matched_groups = (
        page_groups.filter("size > 0")
        .drop("rows")
        .join(route_structs.hint("shuffle_hash"), route_key)
    )
    id_count = F.when(F.col("covered"), 0).otherwise(F.col("size"))
    numbered_groups = ids.number(
        matched_groups.withColumn("size", id_count),
        ["route.match_id", *key_exprs, PAGE],
        "size",
    )

    if num_partitions >= feed.sparkSession.sparkContext.defaultParallelism:
        repartition = _make_league_partitioner(page_groups, num_partitions)
        # Recomputing the keys is cheaper than shuffling them.
        keyed_feed = (
            repartition(keyed_feed)
            .select(*feed.columns, _PARTITION)
            .withColumns(derived_cols)
        )
        numbered_groups = repartition(numbered_groups)
        join_key = [_PARTITION, *join_key]
    routed = keyed_feed.join(numbered_groups.hint("shuffle_hash"), join_key, "left")
    if "covered" in routes.columns:
        routed = routed.filter(~(F.col("named") & F.col("covered").eqNullSafe(True)))
    linked = F.col("named") & F.isnotnull("route.match_id")
    return routed.select(
        *(name for name in feed.columns if name.lower() not in route_cols),
        "route.*",
        F.when(linked, id_in_page_group()).alias("id"),
        F.when(~linked, F.struct(feed.columns)).alias(UNLINKED),
    )


def _make_league_partitioner(
    page_groups: DataFrame, num_partitions: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that co-partitions feed rows and page groups by league season.

    A typical league season stays in one partition, so a player's rows land in a few files rather
    than one per game, which keeps files and lookups small. Larger league seasons are split by
    page. With fewer than ``SPLITS_PER_PARTITION`` of those per partition, they can be broadcast.
    """
    season_hash = F.hash(*LEAGUE_SEASON).cast("long")
    total_rows = page_groups.agg(F.sum("rows")).first()[0]
    num_splits = F.ceil(
        F.sum("rows") / total_rows * num_partitions * SPLITS_PER_PARTITION
    )
    large_seasons = (
        page_groups.groupBy(season_hash.alias("_home"))
        .agg(num_splits.alias("_pieces"))
        .filter("_pieces > 1")
    )
    salt = F.zeroifnull(F.pmod(F.hash(PAGE), "_pieces"))
    partition_id = (
        F.pmod(season_hash + salt, num_partitions).cast("int").alias(_PARTITION)
    )

    def repartition(df: DataFrame) -> DataFrame:
        with_splits = df.join(
            F.broadcast(large_seasons), season_hash == F.col("_home"), "left"
        )
        return with_splits.select(*df.columns, partition_id).repartitionById(
            num_partitions, _PARTITION
        )

    return repartition


def route_player_rows(
    player_feed: DataFrame, routes: DataFrame, ids: IdAllocator
) -> DataFrame:
    """Cast player rows and add their game's ``match_id`` and a new ``id``."""
    headers = resolve_source_headers(player_feed.columns)
    has_name = F.isnotnull(headers["team"]) & F.isnotnull(headers["player_name"])
    routed = _route(player_feed, {"game_id": F.col("game_id")}, has_name, routes, ids)
    return with_decimal_metrics(_cast_counts(routed))


def with_game_date(lineup_feed: DataFrame) -> DataFrame:
    """Add ``game_date``, parsed from the game label's prefix, or null if the label is invalid."""
    return lineup_feed.withColumn("game_date", label_day(F.col("game")))


def cast_lineup_columns(lineup_rows: DataFrame) -> DataFrame:
    """Add the starter flag and cast the raw counts to integers."""
    return lineup_rows.withColumns(
        {"is_starter": is_starter(F.col("position"))}
        | {name: lenient_count(F.col(name)) for name in LINEUP_COUNTS}
    )


def _with_canonical_team(df: DataFrame, aliases: DataFrame) -> DataFrame:
    return with_canonical_name(
        df.withColumnRenamed("team", "spelling"), aliases, "spelling", "team"
    )


def linkable_lineups(lineup_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return rows with a club and a player, keyed by sheet. ``spelling`` is the raw club name."""
    named_rows = lineup_feed.dropna(subset=["team", "player"])
    return _with_canonical_team(with_game_date(named_rows), aliases)


def team_sheets(lineup_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate linkable rows to ``lineup_rows`` counts, for jobs that need no row-level detail."""
    counts = (
        lineup_feed.dropna(subset=["team", "player"])
        .groupBy(*SQUAD_KEY, "game")
        .agg(F.count("*").alias("lineup_rows"))
    )
    return _with_canonical_team(with_game_date(counts), aliases).drop("game")


def match_lineup_dates(keyed_matches: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return one row per match and ``game_date`` under which its lineups are recorded.

    This defaults to the match date. If overrides exist for its league, month, home club and away
    club, only the override dates are used and ``overridden`` is true.
    """
    rules = overrides.withColumnsRenamed(
        {"home_team": "home_key", "away_team": "away_key"}
    )
    rule_key = ["league", "home_key", "away_key", "game_month"]
    return (
        keyed_matches.withColumn("game_month", month_of(F.col("date")))
        .join(rules.select(*rule_key, "lineup_date").distinct(), rule_key, "left")
        .select(
            *keyed_matches.columns,
            F.coalesce("lineup_date", "date").alias("game_date"),
            F.isnotnull("lineup_date").alias("overridden"),
        )
    )


def explode_match_teams(keyed_matches: DataFrame) -> DataFrame:
    """Explode each match into one row per distinct canonical ``team``."""
    clubs = F.array_distinct(F.array("home_key", "away_key"))
    return keyed_matches.withColumn("team", F.explode(clubs))


def build_sheet_match_map(keyed_matches: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return one row per match and team sheet key. The opponent is not part of the key."""
    return explode_match_teams(match_lineup_dates(keyed_matches, overrides))


def with_team_spellings(routes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Expand each route to one row per club ``spelling``, so the feed needs no alias join."""
    alias_routes = routes.join(
        aliases.select("spelling", F.col("canonical").alias("team")), "team"
    )
    canonical_routes = routes.withColumn("spelling", F.col("team")).join(
        aliases, "spelling", "left_anti"
    )
    return alias_routes.unionByName(canonical_routes)


def route_lineup_rows(
    feed: DataFrame, spelling_routes: DataFrame, ids: IdAllocator
) -> DataFrame:
    """Cast lineup rows and emit each once per ``match_id`` of its sheet, with a new ``id``."""
    # Rows without a player get a null day, so they join to no route and appear once as unlinked.
    has_name = F.isnotnull("player")
    # Join on the day as a string to avoid parsing the label of every row.
    key_exprs = {
        "spelling": F.col("team"),
        "day": F.when(has_name, label_prefix(F.col("game"))),
    }
    routes = spelling_routes.withColumn("day", format_label_day(F.col("game_date")))
    routes = routes.drop("game_date", "date", "home_key", "away_key", "overridden")
    routed = _route(feed, key_exprs, has_name, routes, ids)
    return cast_lineup_columns(routed).withColumnRenamed("player", "player_name")


def with_unlinked_reason(unlinked: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``reason`` why each linkable row or sheet was not linked to a match."""
    known_clubs = materialize(
        routes.select(*SQUAD_KEY, F.lit(True).alias("known")).distinct()
    )
    reason = (
        F.when(F.isnull("game_date"), "bad_label")
        .when(F.isnull("known"), "unknown_team")
        .otherwise("no_game_that_day")
    )
    return _join_routes(unlinked, known_clubs, SQUAD_KEY).select(
        *unlinked.columns, reason.alias("reason")
    )


def unlinked_lineups(linkable: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the lineup rows or sheets not linked to any match, with the ``reason``."""
    return with_unlinked_reason(
        _join_routes(linkable, routes, SHEET_KEY, "left_anti"), routes
    )


def unlinked_feed_lineups(
    feed: DataFrame, aliases: DataFrame, spelling_routes: DataFrame
) -> DataFrame:
    """Compute ``unlinked_lineups`` for a raw feed, shuffling the feed only once."""
    keyed_feed = with_game_date(feed).withColumn("spelling", F.col("team"))
    unlinked = _join_routes(
        keyed_feed, spelling_routes, SPELLED_SHEET_KEY, "left_anti"
    ).select(feed.columns)
    return with_unlinked_reason(linkable_lineups(unlinked, aliases), spelling_routes)
