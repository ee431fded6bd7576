"""Expected goals (xG) ratings adjusted for opponent and teammate strength."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.blocks import ROWS_PER_TASK, with_blocks
from touchline.models.ridge import Ridge, solve
from touchline.operators.clubs import with_canonical_clubs
from touchline.operators.match_detail import SIDE_KEY
from touchline.operators.standings import explode_sides
from touchline.runtime import materialize
from touchline.schemas import LEAGUE_SEASON, SQUAD_KEY

CLUB_MODEL = Ridge(
    problem=[*LEAGUE_SEASON, "block"],
    equation=["id", "venue"],
    unknown=["team", "skill"],
    penalty=2.0,
    tolerance=1e-10,
)
PLAYER_MODEL = Ridge(
    problem=["league", "block"],
    equation=["match_id"],
    unknown=["team", "player_name"],
    penalty=50.0,
    tolerance=1e-4,
)
# Typical number of design matrix entries per match in each model.
CLUB_TERMS, PLAYER_TERMS = 4, 22


def _drop_missing_xg(matches: DataFrame) -> DataFrame:
    return matches.dropna(subset=["home_xg", "away_xg"])


def adjusted_xg(matches: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Estimate the xG each club would create and concede against an average opponent that season.

    A side's xG is modelled as the season's mean plus its attack plus its opponent's defence.
    """
    valid_matches = _drop_missing_xg(matches)
    mean_xg = F.avg("xg_for").cast("double").alias("mean")
    season_means = materialize(
        explode_sides(valid_matches).groupBy(LEAGUE_SEASON).agg(mean_xg)
    )
    team_by_skill = F.create_map(F.lit("attack"), "team", F.lit("defence"), "opponent")
    terms = (
        explode_sides(
            with_blocks(valid_matches, LEAGUE_SEASON, rows_per_task // CLUB_TERMS)
        )
        .join(season_means, LEAGUE_SEASON)
        .select(
            *CLUB_MODEL.problem,
            *CLUB_MODEL.equation,
            F.explode(team_by_skill).alias("skill", "team"),
            F.lit(1.0).alias("weight"),
            (F.col("xg_for") - F.col("mean")).alias("target"),
        )
    )

    def pivot_skill(skill: str, value: Column) -> Column:
        return F.max(F.when(F.col("skill") == skill, value))

    rating = F.col("mean") + F.col("estimate")
    return (
        solve(CLUB_MODEL, terms, rows_per_task)
        .join(season_means, LEAGUE_SEASON)
        .groupBy(SQUAD_KEY)
        .agg(
            pivot_skill("attack", F.col("terms")).alias("played"),
            pivot_skill("attack", rating).alias("attack"),
            pivot_skill("defence", rating).alias("defence"),
        )
    )


def player_impacts(
    matches: DataFrame,
    lineups: DataFrame,
    aliases: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Estimate each starter's impact on xG difference using regularized adjusted plus-minus.

    A match's xG margin, minus the league mean, is modelled as the home starters' impacts minus the
    away starters'. Only matches with starters on both sides are used.
    """
    starters = materialize(
        lineups.filter("is_starter").select(*SIDE_KEY, "player_name").distinct()
    )
    valid_matches = with_canonical_clubs(
        _drop_missing_xg(matches), aliases
    ).withColumnRenamed("id", "match_id")
    valid_matches = valid_matches.filter(F.col("home_team") != F.col("away_team"))
    for side in ("home_team", "away_team"):
        sides_with_starters = (
            starters.select(SIDE_KEY).distinct().withColumnRenamed("team", side)
        )
        valid_matches = valid_matches.join(
            sides_with_starters, ["match_id", side], "left_semi"
        )
    valid_matches = materialize(
        valid_matches.withColumn("margin", F.col("home_xg") - F.col("away_xg"))
    )
    league_means = materialize(
        valid_matches.groupBy("league").agg(F.avg("margin").alias("mean"))
    )
    terms = (
        explode_sides(
            with_blocks(valid_matches, ["league"], rows_per_task // PLAYER_TERMS).join(
                league_means, "league"
            )
        )
        .join(starters, SIDE_KEY)
        .select(
            *PLAYER_MODEL.problem,
            *PLAYER_MODEL.equation,
            *PLAYER_MODEL.unknown,
            F.when(F.col("venue") == "home", 1.0).otherwise(-1.0).alias("weight"),
            (F.col("margin") - F.col("mean")).cast("double").alias("target"),
        )
    )
    impacts = solve(PLAYER_MODEL, terms, rows_per_task).drop("block")
    return impacts.withColumnsRenamed({"terms": "starts", "estimate": "impact"})
