"""Each side's recent form before kick-off."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.football import has_result
from touchline.operators.ranking import top_n_per_group
from touchline.operators.standings import goal_difference, side_points, explode_sides

CLUB_KEY = ["league", "team"]
CLUB_DAY_KEY = [*CLUB_KEY, "date"]


def recent_form(matches: DataFrame, num_games: int = 5) -> DataFrame:
    """Compute rolling form for both sides of every match, using results from earlier dates.

    Only a club's last ``num_games`` rows on each date can contribute, so the window input is
    capped at that many rows per club and date, regardless of how many matches a club has.
    """
    all_sides = explode_sides(matches.withColumn("counts", has_result()))
    history = top_n_per_group(
        all_sides, CLUB_DAY_KEY, [*map(F.desc, ("counts", "id", "venue"))], num_games
    )
    rolling_window = Window.partitionBy(*CLUB_KEY).orderBy(
        F.desc("counts"), "date", "id", "venue"
    )
    rolling_window = rolling_window.rowsBetween(1 - num_games, Window.currentRow)
    post_match_form = F.struct(
        "date",
        "id",
        "venue",
        F.count("*").over(rolling_window).alias("games"),
        F.sum(side_points()).over(rolling_window).alias("points"),
        F.sum(goal_difference()).over(rolling_window).alias("gd"),
        F.avg(F.col("xg_for").cast("double")).over(rolling_window).alias("xg_for"),
        F.avg(F.col("xg_against").cast("double"))
        .over(rolling_window)
        .alias("xg_against"),
    )
    prior_days_window = Window.partitionBy(*CLUB_KEY).orderBy(F.unix_date("date"))
    prior_days_window = prior_days_window.rangeBetween(Window.unboundedPreceding, -1)
    form_by_day = (
        history.withColumn("form", F.when(F.col("counts"), post_match_form))
        .withColumn("form", F.max("form").over(prior_days_window))
        .filter(F.col("place") == 1)
        .select(*CLUB_DAY_KEY, "form")
    )
    return all_sides.join(form_by_day, CLUB_DAY_KEY).select(
        F.col("id").alias("match_id"),
        "venue",
        "team",
        *(
            F.zeroifnull(f"form.{name}").alias(name)
            for name in ("games", "points", "gd")
        ),
        "form.xg_for",
        "form.xg_against",
        F.datediff("date", "form.date").alias("rest_days"),
    )
