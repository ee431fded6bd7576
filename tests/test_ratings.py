"""Tests that ratings match a reference calculation, whether or not the data fits in one task."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.support import day, make_df, values
from touchline.models.blocks import ROWS_PER_TASK
from touchline.models.elo import elo_ratings
from touchline.models.ratings import adjusted_xg, player_impacts


def make_matches(num_days):
    """Generate a league with two disconnected divisions, a small second league and edge cases."""
    rng, matches = random.Random(1), []
    for league, clubs, count in (("L", "ABC", 14), ("L", "XY", 3), ("M", "AB", 3)):
        for _ in range(count):
            match = {
                "id": len(matches),
                "league": league,
                "date": day(rng.randrange(num_days)),
            }
            for venue, club in zip(("home", "away"), rng.sample(clubs, 2)):
                score = rng.randrange(3)
                xg = rng.randrange(300) / 100
                team_fields = {"team": club, "score": score, "xg": xg}
                match |= {
                    f"{venue}_{name}": value for name, value in team_fields.items()
                }
            matches.append(match)
    matches[0] |= {"home_score": None, "away_xg": None}
    matches[1] |= {"home_team": "A", "away_team": "A"}
    return matches


def fit_ridge(equations, penalty):
    features = sorted({feature for weights, _ in equations for feature in weights})
    design = np.array(
        [[weights.get(name, 0) for name in features] for weights, _ in equations]
    )
    targets = np.array([target for _, target in equations])
    normal_matrix = design.T @ design + penalty * np.eye(len(features))
    coefficients = np.linalg.solve(normal_matrix, design.T @ (targets - targets.mean()))
    return targets.mean(), dict(zip(features, coefficients))


@pytest.mark.parametrize(("days", "rows_per_task"), [(30, ROWS_PER_TASK), (3, 4)])
def test_elo_ratings(spark, days, rows_per_task):
    matches = make_matches(days)
    ratings = defaultdict(lambda: 1500)
    games_played = Counter()
    for _, games in groupby(
        sorted(matches[2:], key=lambda m: m["date"]), lambda m: m["date"]
    ):
        previous = ratings.copy()
        for game in games:
            home, away = (
                (game["league"], game[side]) for side in ("home_team", "away_team")
            )
            outcome = (np.sign(game["home_score"] - game["away_score"]) + 1) / 2
            delta = 20 * (
                outcome - 1 / (1 + 10 ** ((previous[away] - previous[home] - 60) / 400))
            )
            ratings[home] += delta
            ratings[away] -= delta
            games_played.update([home, away])
    actual = values(
        elo_ratings(make_df(spark, "stored_matches", *matches), rows_per_task)
    )
    assert {row[:2]: row[2] for row in actual} == games_played
    assert {row[:2]: row[3] for row in actual} == pytest.approx(dict(ratings), abs=1e-9)


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 16])
def test_adjusted_xg(spark, rows_per_task):
    matches, expected = make_matches(30), {}
    for league in "LM":
        equations = [
            (
                {
                    (m[f"{side}_team"], "attack"): 1,
                    (m[f"{opponent}_team"], "defence"): 1,
                },
                m[f"{side}_xg"],
            )
            for m in matches[1:]
            for side, opponent in (("home", "away"), ("away", "home"))
            if m["league"] == league
        ]
        mean, coefficients = fit_ridge(equations, penalty=2)
        expected |= {
            (league, *feature): mean + value for feature, value in coefficients.items()
        }
    ratings = adjusted_xg(
        make_df(spark, "stored_matches", *matches), rows_per_task
    ).collect()
    actual = {
        (r.league, r.team, metric): r[metric]
        for r in ratings
        for metric in ("attack", "defence")
    }
    assert actual == pytest.approx(expected, abs=1e-9)
    assert sum(row.played for row in ratings) == 2 * len(matches[1:])


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 30])
def test_player_impacts(spark, rows_per_task):
    matches = make_matches(30)
    rng = random.Random(2)
    expected = {}
    weights = {
        match["id"]: {
            (match[side], name): sign
            for side, sign in (("home_team", 1), ("away_team", -1))
            for name in rng.sample(["Ruiz", "Soto", "Vega"], 2)
            if (match["id"], side) != (2, "away_team")
        }
        for match in matches
    }
    starters = [
        {"match_id": match_id, "team": team, "player_name": name, "is_starter": True}
        for match_id, player_weights in weights.items()
        for team, name in player_weights
    ]
    for league in "LM":
        eligible = [match for match in matches[3:] if match["league"] == league]
        _, impacts = fit_ridge(
            [(weights[m["id"]], m["home_xg"] - m["away_xg"]) for m in eligible], 50
        )
        expected |= {(league, *player): impact for player, impact in impacts.items()}
    bench_player = {"match_id": 5, "player_name": "Reserve", "is_starter": None}
    impacts_df = player_impacts(
        make_df(spark, "stored_matches", *matches).replace("A", "A FC"),
        make_df(spark, "stored_lineups", *starters, *starters[::3], bench_player),
        make_df(spark, "team_aliases", {"spelling": "A FC", "canonical": "A"}),
        rows_per_task,
    )
    assert {row[:3]: row[4] for row in values(impacts_df)} == pytest.approx(
        expected, abs=1e-4
    )
