"""Player entity resolution: assign one id per person across providers, seasons and transfers.

A *spell* is one player in one squad, as recorded by one provider. When several players in a squad
share a name, its rows are split between them by role and by match listing.

1. Within a squad, spells are matched across providers by name. Unmatched spells, such as nicknames
   and names in other scripts, are matched by the dates they started. This yields squad *members*.
2. A member is linked to an earlier member of the same club with the same name, unless their roles
   or given names conflict or the gap between them is too long.
3. A new member is linked to one with the same full name and role who recently left another club.

Each member has at most one predecessor, determined only by its own and earlier seasons. A career is
therefore a tree whose root is stable when later seasons are loaded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.bundles import Tables
from touchline.functions.names import could_abbreviate, fold, transliterate
from touchline.operators.clubs import with_canonical_name
from touchline.operators.components import connected_components
from touchline.operators.match_detail import POSITION_PATTERNS
from touchline.operators.overlap import best_overlap
from touchline.operators.players import LINEUPS, SQUAD_PLAYER_KEY, STATS, name_links
from touchline.operators.ranking import keep_first, keep_last
from touchline.operators.stacking import union_with_tag
from touchline.runtime import materialize, tune_shuffle_partitions, temporary_steps
from touchline.schemas import SQUAD_KEY

SPELL_KEY = [*SQUAD_PLAYER_KEY, "source"]
ROLES = {"goalkeepers": "Goalkeeper", **POSITION_PATTERNS}
GOALKEEPER_ROLE = 0
# The stats provider has no starter flag, so playing more than one half counts as a start.
HALF_MINUTES = 45
# Names at least this similar are treated as typos. Less similar names may be different people,
# unless one abbreviates the other.
TYPO_SIMILARITY = 0.85
# Minimum shared starts to link two spells, as a count and as a fraction of each spell's starts.
LEAST_SHARED_STARTS = 2
LEAST_SHARE_OF_STARTS = 0.6
# A name is split into namesakes if it is repeated in at least this count and fraction of matches.
LEAST_DOUBLE_LISTINGS = 3
LEAST_SHARE_OF_MATCHES = 0.25
MAX_GAP_DAYS = 450


def _spell_struct(name_col: str, source: Column) -> Column:
    """Build a spell's key struct. Season is the first field, so the earliest spell sorts first."""
    fields = [F.col(name_col).alias("name"), source.alias("source"), "namesake_no"]
    return F.struct("season", "league", "team", *fields)


def _listings(tables: Tables, aliases: DataFrame) -> DataFrame:
    """Return one row per spell and match, where ``bearers`` counts the players with that name.

    A duplicate load repeats every name on a side, so row counts are divided by the side's minimum.
    ``listed`` is a bitmask of roles. The join that adds the match date also partitions the rows by
    side, so they are shuffled only once.
    """
    position = F.col("position")
    role = F.coalesce(
        *(
            F.when(position.rlike(rf"(?:{suffix})\z"), code)
            for code, suffix in enumerate(ROLES.values())
        )
    )
    stats = tables.player_stats.withColumn(
        "is_starter", F.col("minutes") > HALF_MINUTES
    )
    lineups = tables.lineups.withColumn("role", role)
    appearances = union_with_tag(
        {STATS: with_canonical_name(stats, aliases), LINEUPS: lineups}, "source"
    )
    side_key = ["match_id", *SQUAD_KEY]
    is_stats = F.col("source") == STATS
    sides = materialize(
        appearances.groupBy(side_key)
        .agg((F.bool_or(is_stats) & F.bool_or(~is_stats)).alias("seen_by_both"))
        .join(tables.matches.select(F.col("id").alias("match_id"), "date"), "match_id")
    )
    load_count = F.min("rows").over(Window.partitionBy(*side_key, "source"))
    return materialize(
        appearances.join(sides.hint("shuffle_hash"), side_key, "left")
        .groupBy(*sides.columns, "source", "player_name")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or("is_starter").alias("started"),
            F.zeroifnull(F.bit_or(F.expr("shiftleft(1, role)"))).alias("listed"),
        )
        .select(
            *SPELL_KEY,
            "date",
            "listed",
            (F.col("started") & F.col("seen_by_both")).alias("started"),
            F.when(
                F.isnotnull("seen_by_both"), F.floor(F.col("rows") / load_count)
            ).alias("bearers"),
        )
    )


def _is_listed_as(role: Column) -> Column:
    return F.getbit("listed", role) == 1


def _period_aggregates() -> list[Column]:
    return [
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count("date").alias("matches"),
    ]


def _summarize_names(listings: DataFrame) -> DataFrame:
    """Aggregate each squad name's date range, starts, ``namesakes`` and ``roles`` by frequency."""
    repeat_count = F.when(F.col("bearers") > 1, F.col("bearers"))
    threshold = F.greatest(
        F.lit(LEAST_DOUBLE_LISTINGS), LEAST_SHARE_OF_MATCHES * F.count("date")
    )
    namesakes = F.when(
        F.count(repeat_count) >= threshold, F.min(repeat_count)
    ).otherwise(1)
    start_date = F.when(F.col("started"), F.col("date"))
    role_counts = (
        F.struct(F.count_if(_is_listed_as(code)).alias("n"), code.alias("role"))
        for code in map(F.lit, range(len(ROLES)))
    )
    roles = F.filter(
        F.sort_array(F.array(*role_counts), asc=False),
        lambda role_count: role_count["n"] > 0,
    )
    # A name's matches are spread across files, so map-side aggregation would not help.
    # collect_set sorts the rows, which is much cheaper on a numeric hash than on strings.
    return (
        listings.repartition(*SPELL_KEY)
        .groupBy(F.xxhash64(*SPELL_KEY).alias("digest"), *SPELL_KEY)
        .agg(
            F.sort_array(F.collect_set(start_date)).alias("members"),
            namesakes.cast("int").alias("namesakes"),
            roles["role"].alias("roles"),
            *_period_aggregates(),
        )
        .drop("digest")
        .withColumn("folded", transliterate(fold(F.col("player_name"))))
    )


def _split_namesakes(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Split names shared by several players into one spell per player.

    Namesakes are assigned the name's roles in order. Each listing goes to the namesake with the
    matching role, falling back to the first unassigned one. The spells are flagged ``ambiguous``
    if the fallback had more than one possible assignment.
    """
    all_namesakes = F.sequence(F.lit(1), "namesakes")
    matched_by_role = F.filter(
        all_namesakes, lambda n: _is_listed_as(F.get("roles", n - 1))
    )
    num_listed = F.least(F.coalesce("bearers", F.lit(1)), "namesakes").cast("int")
    assigned_no = F.explode(
        F.slice(F.array_union(matched_by_role, all_namesakes), 1, num_listed)
    )
    namesake_no = F.col("namesake_no")
    is_ambiguous = (num_listed < F.col("namesakes")) & ~F.array_contains(
        matched_by_role, namesake_no
    )
    return (
        listings.join(
            materialize(names.select(*SPELL_KEY, "namesakes", "roles", "folded")),
            SPELL_KEY,
        )
        .withColumn("namesake_no", assigned_no)
        .groupBy(
            *SPELL_KEY,
            "namesake_no",
            "folded",
            F.get("roles", namesake_no - 1).alias("role"),
        )
        .agg(*_period_aggregates(), F.bool_or(is_ambiguous).alias("guessed"))
        .withColumn(
            "ambiguous", F.bool_or("guessed").over(Window.partitionBy(SPELL_KEY))
        )
        .drop("guessed")
    )


def _build_spells(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Return each spell's date range, match count and role. An unshared name maps to one spell."""
    namesake_spells = _split_namesakes(listings, names.filter(F.col("namesakes") > 1))
    single_spells = names.filter(F.col("namesakes") == 1).withColumns(
        {"namesake_no": F.lit(1), "role": F.get("roles", 0), "ambiguous": F.lit(False)}
    )
    spells = namesake_spells.union(single_spells.select(namesake_spells.columns))
    return spells.withColumn("node", _spell_struct("player_name", F.col("source")))


def _link_by_starts(spells: DataFrame, links_by_name: DataFrame) -> DataFrame:
    """Link spells unmatched by name when they are mutual best matches on shared starts."""

    def get_unlinked(source: str, name_col: str) -> DataFrame:
        linked = links_by_name.select(*SQUAD_KEY, F.col(name_col).alias("name"))
        eligible = spells.filter(
            (F.col("source") == source) & (F.size("members") >= LEAST_SHARED_STARTS)
        )
        eligible = eligible.select(
            *SQUAD_KEY, F.col("player_name").alias("name"), "members"
        )
        return eligible.join(linked, linked.columns, "left_anti")

    unlinked = {
        STATS: get_unlinked(STATS, "stats_name"),
        LINEUPS: get_unlinked(LINEUPS, "lineup_name"),
    }
    candidates = materialize(union_with_tag(unlinked, "source"))
    is_lineups = F.col("source") == LINEUPS
    queries = candidates.withColumn(
        "source", F.when(is_lineups, STATS).otherwise(LINEUPS)
    )
    min_overlap = F.greatest(
        F.lit(LEAST_SHARED_STARTS), LEAST_SHARE_OF_STARTS * F.size("members")
    )
    name, best_match = F.col("name"), F.col("best")
    return (
        best_overlap(queries, candidates, [*SQUAD_KEY, "source"])
        .filter(F.col("shared") >= min_overlap)
        .groupBy(
            *SQUAD_KEY,
            F.when(is_lineups, name).otherwise(best_match).alias("stats_name"),
            F.when(is_lineups, best_match).otherwise(name).alias("lineup_name"),
        )
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )


def _with_members(spells: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``member``: the matched lineup spell for a stats spell, otherwise the spell itself."""
    is_abbreviation = could_abbreviate(F.array_min("pair"), F.array_max("pair"))
    confident_links = name_links(names).filter(
        (F.col("similarity") >= TYPO_SIMILARITY) | is_abbreviation
    )
    links_by_name = materialize(confident_links.drop("similarity", "pair"))
    links = links_by_name.unionByName(_link_by_starts(names, links_by_name))
    links = links.withColumnRenamed("stats_name", "player_name").withColumn(
        "source", F.lit(STATS)
    )
    lineup_spell = F.when(
        F.isnotnull("lineup_name"), _spell_struct("lineup_name", F.lit(LINEUPS))
    )
    return spells.join(links, SPELL_KEY, "left").withColumn(
        "member", F.coalesce(lineup_spell, "node")
    )


def _is_full_name(normalized_name: Column) -> Column:
    return ~normalized_name.rlike(r"\A\S\.? ")


def _member_names(spells: DataFrame) -> DataFrame:
    """Return one row per member and ``folded`` name, with its date range, role and ``given`` name.

    For a member with only an abbreviated name, the given name is forward-filled from earlier
    members of the club with the same abbreviation.
    """
    name = F.nullif("folded", F.lit(""))
    given_name = F.when(
        _is_full_name(name) & name.contains(" "), F.substring_index(name, " ", 1)
    )
    members = spells.groupBy("member", *SQUAD_KEY).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("role").alias("role"),
        F.min(given_name).alias("given"),
        F.explode(F.collect_set(name)).alias("folded"),
    )
    fill_window = Window.partitionBy("league", "team", "folded").orderBy("member")
    return members.withColumn(
        "given", F.last("given", ignorenulls=True).over(fill_window)
    )


def _true_or_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(True))


def _same_club_edges(members: DataFrame) -> DataFrame:
    """Build edges from each member ``a`` to its successor ``b`` at the same club."""
    join_key = ["league", "team", "folded"]
    predecessors = members.select(*join_key, F.struct("*").alias("old"))
    prev = F.col("old")
    is_full_name = _is_full_name(F.col("folded"))
    same_namesake_no = prev["member"]["namesake_no"] == F.col("member.namesake_no")
    same_role = _true_or_null(prev["role"] == F.col("role"))
    same_given_name = _true_or_null(F.levenshtein(prev["given"], "given") <= 1)
    # Outfield players change position, so full-name matches only need to agree on goalkeeper status.
    same_goalkeeper_status = _true_or_null(
        (prev["role"] == GOALKEEPER_ROLE) == (F.col("role") == GOALKEEPER_ROLE)
    )
    link_score = F.struct(prev["season"], is_full_name, same_role, same_namesake_no)
    candidates = (
        members.join(predecessors, join_key)
        .filter(prev["member"] < F.col("member"))
        .filter((prev["season"] < F.col("season")) | same_namesake_no)
        .filter(
            _true_or_null(F.datediff("first_day", prev["last_day"]) <= MAX_GAP_DAYS)
        )
        .filter(
            F.when(is_full_name, same_goalkeeper_status).otherwise(
                same_role & same_given_name
            )
        )
        .select(
            prev["member"].alias("a"),
            F.col("member").alias("b"),
            "season",
            link_score.alias("fit"),
        )
    )
    best_links = keep_last(candidates, ["b"], ["fit", "a"])
    return keep_last(best_links, ["a", "season"], ["fit", "b"]).select("a", "b")


def _departure_candidates(members: DataFrame, club_edges: DataFrame) -> DataFrame:
    """Return possible departures by name, ``scope`` (a league, or empty for all) and arrival year.

    Indistinguishable members are aggregated into a count, so common names produce few rows.
    """
    next_seasons = club_edges.groupBy(F.col("a").alias("member")).agg(
        F.min("b.season").alias("stays_for")
    )
    years = F.sequence(F.year("last_day"), F.year(F.date_add("last_day", MAX_GAP_DAYS)))
    join_key = ["folded", "scope", "year"]
    attribute_cols = ["role", "season", "stays_for"]
    date_bounds = [
        F.min("last_day").alias("earliest"),
        F.max("last_day").alias("latest"),
    ]
    summary = F.struct(
        *attribute_cols,
        *date_bounds,
        F.count("*").alias("n"),
        F.min("member").alias("member"),
    )
    return (
        members.join(next_seasons, "member", "left")
        .withColumn("year", F.explode(years))
        .groupBy(*join_key, *attribute_cols)
        .agg(summary.alias("old"))
        .select(*join_key, "old")
    )


def _transfer_edges(members: DataFrame, club_edges: DataFrame) -> DataFrame:
    """Build edges from each member ``a`` to its successor ``b`` at another club.

    An arrival is linked to the unique matching departure in its league or, if the league has none,
    to the unique one across all leagues. If several arrivals match the same departure, they are
    ranked by season, then same league first, then arrival date, and only the first is kept.
    """
    league_scope = F.array("league")
    global_scope = F.when(F.col("folded").contains(" "), F.array())
    scoped = members.filter(_is_full_name(F.col("folded")))
    scoped = scoped.withColumn(
        "scope", F.explode(F.array(league_scope, global_scope))
    ).dropna(subset="scope")
    prev = F.col("old")
    season = F.col("season")
    arrival_date = F.col("first_day")
    candidates = (
        scoped.join(
            club_edges.select(F.col("b").alias("member")), "member", "left_anti"
        )
        .withColumn("year", F.year(arrival_date))
        .join(_departure_candidates(scoped, club_edges), ["folded", "scope", "year"])
        .filter((prev["season"] <= season) & _true_or_null(prev["stays_for"] > season))
        .filter(prev["earliest"] < arrival_date)
        .filter(F.datediff(arrival_date, prev["latest"]) <= MAX_GAP_DAYS)
        .filter(_true_or_null(prev["role"] == F.col("role")))
        .groupBy(
            F.col("member").alias("b"),
            season,
            arrival_date,
            (F.size("scope") == 0).alias("far"),
        )
        .agg(F.sum(prev["n"]).alias("departures"), F.min(prev["member"]).alias("a"))
    )
    unambiguous = keep_first(candidates, ["b"], ["far"]).filter(
        F.col("departures") == 1
    )
    return keep_first(unambiguous, ["a"], ["season", "far", "first_day", "b"]).select(
        "a", "b"
    )


def resolve_careers(tables: Tables, aliases: DataFrame) -> DataFrame:
    """Return one row per spell with its resolved ``player_id``.

    When several players in a squad share a name, ``namesake_no`` distinguishes them and
    ``ambiguous`` flags whether any of their match assignments were uncertain. The id is a hash of
    the player's earliest spell, so it is stable when later seasons are loaded.
    """
    spark = aliases.sparkSession
    tune_shuffle_partitions(union_with_tag(tables.children(), "source"))
    with temporary_steps(spark):
        listings = _listings(tables, aliases)
        names = materialize(_summarize_names(listings))
        spells = materialize(_with_members(_build_spells(listings, names), names))
        members = materialize(_member_names(spells))
        club_edges = materialize(_same_club_edges(members))
        careers = connected_components(
            club_edges.union(_transfer_edges(members, club_edges))
        )
        spells = spells.join(careers.toDF("member", "career"), "member", "left")
        spells = materialize(
            spells.withColumn("career", F.coalesce("career", "member"))
        )
        player_ids = spells.groupBy("career").agg(
            F.md5(F.to_json(F.min("node"))).alias("player_id")
        )
        output_cols = ["namesake_no", "first_day", "last_day", "matches", "ambiguous"]
        result = spells.join(player_ids, "career").select(
            "player_id", *SPELL_KEY, *output_cols
        )
        return materialize(result, lasting=True)
