"""Link player names across the two providers to build season profiles and resolve identities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.names import fold
from touchline.functions.numbers import total
from touchline.operators.clubs import with_canonical_name
from touchline.operators.components import connected_components
from touchline.operators.ranking import keep_first
from touchline.operators.similar_names import nearest_names
from touchline.operators.stacking import union_with_tag
from touchline.runtime import materialize
from touchline.schemas import SQUAD_KEY

STATS, LINEUPS = "player_stats", "lineups"
SQUAD_PLAYER_KEY = [*SQUAD_KEY, "player_name"]


def squad_names(
    player_stats: DataFrame, lineups: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return distinct names per squad and ``source``, with the normalized name in ``folded``."""
    stats_names = with_canonical_name(
        player_stats.select(SQUAD_PLAYER_KEY).distinct(), aliases
    )
    names = union_with_tag(
        {STATS: stats_names, LINEUPS: lineups.select(SQUAD_PLAYER_KEY)}, "source"
    ).distinct()
    return materialize(names.withColumn("folded", fold(F.col("player_name"))))


def _best_name_matches(normalized_names: DataFrame) -> DataFrame:
    """For each normalized name found in only one source, find the nearest name in the other.

    ``spellings`` counts the names tied for nearest, so 1 means the match is unambiguous.
    """
    other_source = F.when(F.col("source") == STATS, LINEUPS).otherwise(STATS)
    unmatched_names = normalized_names.filter(~F.col("in_both")).select(
        *SQUAD_KEY, other_source.alias("source"), F.col("folded").alias("name")
    )
    candidate_names = normalized_names.withColumnRenamed("folded", "other").drop(
        "in_both"
    )
    block_cols = [*SQUAD_KEY, "source"]
    best_matches = (
        nearest_names(unmatched_names, candidate_names, block_cols)
        .groupBy(*block_cols, "name")
        .agg(
            F.sum("spellings").alias("spellings"),
            *(
                F.max(name).alias(name)
                for name in ("other", "player_name", "similarity")
            ),
        )
    )
    return best_matches.withColumn("pair", F.sort_array(F.array("name", "other")))


def name_links(names: DataFrame) -> DataFrame:
    """Link ``stats_name`` to ``lineup_name``, with their normalized forms in ``pair``.

    Two names link if their similarity is at least 0.5 and each is the other's unique best match.
    Names that are equal after normalization match exactly, so only the rest are fuzzy matched.
    """
    name_window = Window.partitionBy(*SQUAD_KEY, "folded")
    normalized_names = (
        names.filter(F.col("folded") != "")
        .groupBy(*SQUAD_KEY, "folded", "source")
        .agg(F.count("*").alias("spellings"), F.max("player_name").alias("player_name"))
        .withColumn("in_both", F.count("*").over(name_window) == 2)
    )
    normalized_names = materialize(normalized_names)
    exact_matches = normalized_names.filter("in_both").withColumns(
        {"pair": F.array("folded"), "similarity": F.lit(1.0)}
    )

    def get_player_name(source: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col("player_name")))

    # Each row supplies one name of a pair. A match is mutual if both names are present.
    return (
        exact_matches.unionByName(
            _best_name_matches(normalized_names), allowMissingColumns=True
        )
        .filter(F.col("spellings") == 1)
        .groupBy(*SQUAD_KEY, "pair", "similarity")
        .agg(
            get_player_name(STATS).alias("stats_name"),
            get_player_name(LINEUPS).alias("lineup_name"),
        )
        .dropna(subset=["stats_name", "lineup_name"])
        .select(*SQUAD_KEY, "stats_name", "lineup_name", "similarity", "pair")
    )


def link_players(
    player_stats: DataFrame, lineups: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each squad's names from ``player_stats`` with the linked lineup name, if any."""
    names = squad_names(player_stats, lineups, aliases)
    stats_names = names.filter(F.col("source") == STATS).select(
        *SQUAD_KEY, F.col("player_name").alias("stats_name")
    )
    return stats_names.join(name_links(names), [*SQUAD_KEY, "stats_name"], "left").drop(
        "pair"
    )


def _deduplicate_per_match(df: DataFrame, *value_cols: str) -> DataFrame:
    """Keep the first row per squad, player name and match so that duplicate loads count once."""
    key_cols = [*SQUAD_PLAYER_KEY, "match_id"]
    return keep_first(
        df.filter(F.isnotnull("match_id")).select(*key_cols, "id", *value_cols),
        key_cols,
        ["id"],
    )


def season_profiles(
    player_stats: DataFrame, lineups: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Aggregate attacking metrics, starts, fouls and saves per player, club and season."""
    count_cols = ["minutes", "goals"]
    metric_cols = ["xg", "xa", "xg_buildup"]
    action_cols = ["fouls_committed", "saves"]
    attacking_totals = (
        _deduplicate_per_match(
            with_canonical_name(player_stats, aliases), *count_cols, *metric_cols
        )
        .groupBy(SQUAD_PLAYER_KEY)
        .agg(
            F.count("*").alias("appearances"),
            *(F.sum(name).alias(name) for name in count_cols),
            *(F.sum(name).cast("double").alias(name) for name in metric_cols),
        )
    )
    lineup_totals = (
        _deduplicate_per_match(lineups, "is_starter", *action_cols)
        .groupBy(*SQUAD_KEY, F.col("player_name").alias("lineup_name"))
        .agg(
            F.count_if("is_starter").alias("starts"),
            *(total(name).alias(name) for name in action_cols),
        )
    )
    xg_per_90 = F.when(F.col("minutes") > 0, 90 * F.col("xg") / F.col("minutes"))
    linked_lineup_cols = (
        F.when(F.isnotnull("lineup_name"), F.zeroifnull(name)).alias(name)
        for name in ("starts", *action_cols)
    )
    return (
        link_players(player_stats, lineups, aliases)
        .withColumnRenamed("stats_name", "player_name")
        .join(attacking_totals, SQUAD_PLAYER_KEY, "left")
        .fillna(0, ["appearances", *count_cols, *metric_cols])
        .join(lineup_totals, [*SQUAD_KEY, "lineup_name"], "left")
        .withColumn("xg_per_90", xg_per_90)
        .select(
            *SQUAD_PLAYER_KEY,
            "appearances",
            *count_cols,
            *metric_cols,
            "xg_per_90",
            *linked_lineup_cols,
        )
    )


def resolve_identities(
    player_stats: DataFrame, lineups: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Group each league's linked names into connected components across clubs and seasons.

    Each component is identified by its smallest member, ordered by name and then by source.
    """

    def build_node(name_col: str, source: Column) -> Column:
        return F.struct(
            "league", F.col(name_col).alias("player_name"), source.alias("source")
        )

    names = squad_names(player_stats, lineups, aliases)
    edges = name_links(names).select(
        build_node("stats_name", F.lit(STATS)).alias("a"),
        build_node("lineup_name", F.lit(LINEUPS)).alias("b"),
    )
    members = materialize(
        names.select(build_node("player_name", F.col("source")).alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("group_size")
    )
    return members.join(materialize(components), "component").select(
        "node.league",
        "node.source",
        "node.player_name",
        F.col("lowest.source").alias("identity_source"),
        F.col("lowest.player_name").alias("identity_name"),
        "group_size",
    )
