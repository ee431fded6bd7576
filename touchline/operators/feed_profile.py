"""Profile the raw feeds before loading, with spot checks and data quality metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Feeds
from touchline.functions.football import is_starter
from touchline.functions.numbers import parse_number, total
from touchline.operators.clubs import with_canonical_name
from touchline.operators.headers import with_standard_headers
from touchline.operators.linking import SHEET_KEY, with_game_date
from touchline.operators.ranking import keep_first, top_n_per_group
from touchline.operators.stacking import union_with_tag
from touchline.runtime import materialize
from touchline.schemas import GAME_KEY, LEAGUE_SEASON, SQUAD_KEY

STARTERS = 11
# 2**14 registers give distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14


def first_games(match_feed: DataFrame) -> DataFrame:
    """Return the first feed row with a game id for each league season."""
    return keep_first(
        match_feed.filter(F.isnotnull("game_id")), LEAGUE_SEASON, ["src_order"]
    )


def first_game_players(match_feed: DataFrame, player_feed: DataFrame) -> DataFrame:
    """Return the raw player rows for each league season's first game."""
    games = materialize(first_games(match_feed.select(*GAME_KEY, "src_order")))
    player_rows = with_standard_headers(player_feed).join(games, GAME_KEY, "left_semi")
    stat_cols = [
        "minutes",
        "goals",
        "shots",
        "key_passes",
        "xg",
        "xg_chain",
        "xg_buildup",
    ]
    player = F.col("player_name").alias("player")
    return player_rows.select("src_order", *GAME_KEY, "team", player, *stat_cols)


def first_game_lineups(match_feed: DataFrame, lineup_feed: DataFrame) -> DataFrame:
    """Return the raw lineup rows that join to each first game without aliases or overrides."""
    sheets = first_games(match_feed).select(
        *GAME_KEY,
        F.col("date").cast("date").alias("game_date"),
        F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"),
    )
    lineups = with_game_date(lineup_feed).join(materialize(sheets), SHEET_KEY)
    starter = is_starter(F.col("position")).alias("is_starter")
    stat_cols = ["shots_on_target", "fouls_committed", "fouls_suffered", "saves"]
    return lineups.select(
        "src_order", *GAME_KEY, "team", "player", "position", starter, *stat_cols
    )


def first_starters(lineup_feed: DataFrame, limit: int = STARTERS) -> DataFrame:
    """Return the first ``limit`` starters per club and season in feed order, across all games."""
    starters = lineup_feed.filter(F.isnotnull("team") & is_starter(F.col("position")))
    ranked = top_n_per_group(starters, SQUAD_KEY, ["src_order"], limit)
    return ranked.select(*SQUAD_KEY, "place", "game", "player", "position")


def club_spellings(feeds: Feeds, aliases: DataFrame) -> DataFrame:
    """List each feed's club spellings and canonical names, flagging clubs in the match feed."""
    team_cols = {
        "match_feed": ["home_team", "away_team"],
        "player_feed": ["team"],
        "lineup_feed": ["team"],
    }
    mentions = {
        name: with_standard_headers(feed).select(
            "league", F.explode(F.array(*team_cols[name])).alias("spelling")
        )
        for name, feed in feeds.delivered().items()
    }
    mention_counts = (
        union_with_tag(mentions, "feed")
        .filter(F.isnotnull("spelling"))
        .groupBy("feed", "league", "spelling")
        .agg(F.count("*").alias("mentions"))
    )
    spellings = with_canonical_name(mention_counts, aliases, "spelling", "canonical")
    known_clubs = (
        spellings.filter(F.col("feed") == "match_feed")
        .select("league", "canonical")
        .distinct()
    )
    return (
        spellings.join(
            known_clubs.withColumn("known", F.lit(True)),
            ["league", "canonical"],
            "left",
        )
        .fillna(False)
        .select("feed", "league", "spelling", "canonical", "mentions", "known")
    )


def profile_count_coercion(feed: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Count raw values by lenient cast outcome: missing, whole, truncated or invalid (set to 0)."""
    # These columns have low cardinality, so aggregate first and parse each distinct value once.
    value_counts = (
        feed.unpivot(LEAGUE_SEASON, list(count_cols), "column_name", "text")
        .groupBy(*LEAGUE_SEASON, "column_name", "text")
        .agg(F.count("*").alias("rows"))
        .withColumn("number", parse_number(F.col("text")))
        .withColumn("cut", F.col("number").try_cast("int"))
    )
    kind = (
        F.when(F.isnull("text") | (F.col("text") == ""), "missing")
        .when(F.isnull("cut"), "junk")
        .when(F.col("cut") == F.col("number"), "whole")
        .otherwise("truncated")
    )

    def count_kind(name: str) -> Column:
        return total(F.when(F.col("kind") == name, F.col("rows"))).alias(name)

    return (
        value_counts.withColumn("kind", kind)
        .groupBy(*LEAGUE_SEASON, "column_name")
        .agg(
            *map(count_kind, ("missing", "whole", "truncated", "junk")),
            total(F.col("cut") * F.col("rows")).alias("total"),
        )
    )


def approximate_volume(player_feed: DataFrame) -> DataFrame:
    """Estimate distinct games and players per league season, per league and overall.

    A single scan builds HyperLogLog sketches per league season, which the rollup then merges.
    """

    def build_sketch(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_agg(hashed, SKETCH_PRECISION).alias(name)

    level = F.when(F.grouping("league") == 1, "all").when(
        F.grouping("season") == 1, "league"
    )
    return (
        with_standard_headers(player_feed)
        .groupBy(*LEAGUE_SEASON)
        .agg(
            F.count("*").alias("feed_rows"),
            build_sketch("game_id"),
            build_sketch("player_name"),
        )
        .rollup(*LEAGUE_SEASON)
        .agg(
            level.otherwise("season").alias("level"),
            F.sum("feed_rows").alias("feed_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("game_id")).alias("games"),
            F.hll_sketch_estimate(F.hll_union_agg("player_name")).alias("players"),
        )
        .fillna("", LEAGUE_SEASON)
        .select("level", *LEAGUE_SEASON, "feed_rows", "games", "players")
    )


def find_heavy_hitter_games(lineup_feed: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return game labels with at least ``min_percent`` of all labelled rows, by exact count."""
    counts = (
        lineup_feed.filter(F.isnotnull("game"))
        .groupBy("league", "game")
        .agg(F.count("*").alias("feed_rows"))
    )
    labelled_count = counts.agg(F.sum("feed_rows")).scalar()
    return counts.filter(F.col("feed_rows") * 100 >= labelled_count * min_percent)
