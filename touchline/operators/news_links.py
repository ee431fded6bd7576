"""Link news articles to the matches they report on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.payloads import get_string_field, get_string_pair
from touchline.operators.clubs import with_club_keys
from touchline.operators.constraints import article_rules, with_rejection_reason
from touchline.operators.games import derive_target_matches
from touchline.operators.ranking import keep_first, keep_last
from touchline.runtime import materialize

MAX_REPORT_LAG_DAYS = 7


def _club_pair_key() -> Column:
    """Build an order-independent join key from the two canonical club keys."""
    return F.sort_array(F.array("home_key", "away_key")).alias("clubs")


def _prepare_articles(news_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extract ``league``, ``clubs`` and publication ``day`` from each URL's first valid article."""
    valid = with_rejection_reason(news_feed, article_rules()).filter(F.isnull("reason"))
    parsed = valid.withColumn("content", F.try_parse_json("content_json"))
    teams = get_string_pair(F.col("content"), "teams")
    articles = parsed.select(
        "url",
        "src_order",
        get_string_field(F.col("content"), "league").alias("league"),
        teams[0].alias("home_team"),
        teams[1].alias("away_team"),
        F.when(~F.col("date_omitted"), F.col("published_date").cast("date")).alias(
            "day"
        ),
    )
    deduplicated = with_club_keys(keep_first(articles, ["url"], ["src_order"]), aliases)
    return deduplicated.select("url", "league", _club_pair_key(), "day")


def link_articles(
    news_feed: DataFrame,
    match_feed: DataFrame,
    aliases: DataFrame,
    max_lag_days: int = MAX_REPORT_LAG_DAYS,
) -> DataFrame:
    """Link each article to its clubs' latest match, 0 to ``max_lag_days`` days before publication.

    Matches are exploded to one row per eligible publication day and deduplicated on the join key
    first. Each article therefore joins at most one row, however many articles cover a game.
    """
    join_key = ["league", "clubs", "day"]
    day = F.explode(F.sequence("date", F.date_add("date", max_lag_days))).alias("day")
    matches = derive_target_matches(match_feed, aliases)
    matches_by_day = matches.select(
        "league", _club_pair_key(), day, "season", "game_id", "date"
    )
    latest_matches = materialize(
        keep_last(matches_by_day, join_key, ["date", "game_id", "season"])
    )
    status = (
        F.when(F.isnull("league") | F.col("clubs")[0].isNull(), "no_clubs")
        .when(F.isnull("day"), "no_date")
        .when(F.isnull("game_id"), "no_match")
        .otherwise("linked")
    )
    linked = _prepare_articles(news_feed, aliases).join(
        latest_matches, join_key, "left"
    )
    return linked.select(
        "url", "league", status.alias("status"), "season", "game_id", "date"
    )
