"""Tests that season simulations agree with analytically computed probabilities."""

import math
from itertools import product

import pytest

from tests.support import before_each_write, data_folder, values, write_tables
from touchline.models.simulation import NUM_SIMULATIONS, expected_points
from touchline.plans.modelling import simulate_season


def scores(home_mean, away_mean):
    def poisson_pmf(goals, mean):
        return math.exp(-mean) * mean**goals / math.factorial(goals)

    scorelines = product(range(40), repeat=2)
    return {
        (h, a): poisson_pmf(h, home_mean) * poisson_pmf(a, away_mean)
        for h, a in scorelines
    }


def mean_points(score_probs):
    return sum(p * (3 * (h > a) + (h == a)) for (h, a), p in score_probs.items())


@pytest.mark.parametrize("means", [(1.3, 0.9), (0.01, 7.0)])
def test_expected_points_are_exact(means):
    assert expected_points(*means) == pytest.approx(mean_points(scores(*means)))


def test_probabilities_reflect_points_goal_difference_and_random_tiebreak(
    spark, tmp_path
):
    games = [
        ("L", "AB", "Finished", 2),
        ("L", "BA", "Live", 9),
        ("L", "AA", "Finished", 1),
    ]
    games += [("M", clubs, "Finished", 0) for clubs in ("CD", "EF", "GH")]
    fixtures = [
        {"fixture_id": -i, "home_team": home, "away_team": away, "status": status}
        | {
            "home_score": goals,
            "away_score": 0,
            "raw_json": f'{{"league": "{league}"}}',
        }
        for i, (league, (home, away), status, goals) in enumerate(games)
    ]
    club_a, club_b, *tied_clubs = values(
        simulate_season(spark, write_tables(tmp_path, fixture_feed=fixtures))
    )
    return_game_probs = scores((5 / 6) ** 2, (7 / 6) ** 2)
    upset_prob = sum(
        p * ((h - a > 2) + (h - a == 2) / 2) for (h, a), p in return_game_probs.items()
    )
    assert club_a[2:5] == (1, 3, 1) and club_a[6] + club_b[6] == pytest.approx(1)
    assert club_b[2:] == pytest.approx(
        (1, 0, 1, mean_points(return_game_probs), upset_prob, 1), abs=0.01
    )
    for club in tied_clubs:
        assert club[2:] == pytest.approx((1, 1, 0, 1, 1 / 6, 5 / 6), abs=0.02)


def test_block_size_does_not_affect_probabilities(spark, monkeypatch):
    baseline = values(simulate_season(spark, data_folder("sf0.001")))
    monkeypatch.setattr("touchline.models.simulation.BLOCK_SIZE", 2)
    assert values(simulate_season(spark, data_folder("sf0.001"))) == baseline
    assert sum(club[6] for club in baseline) == pytest.approx(
        len({club[0] for club in baseline})
    )


@pytest.mark.parametrize("goals, width", [(2, 1), (900, 2)])
def test_simulation_runs_use_smallest_byte_width_that_fits_scores(
    spark, tmp_path, goals, width
):
    def record_binary_sizes(df):
        sizes.extend(
            len(v) for row in df.collect() for v in row if isinstance(v, bytes)
        )

    game = {"home_team": "A", "away_team": "B", "raw_json": '{"league": "L"}'}
    finished_game = game | {
        "fixture_id": 2,
        "status": "Finished",
        "home_score": goals,
        "away_score": 0,
    }
    data_dir = write_tables(tmp_path, fixture_feed=[game, finished_game])
    sizes = []
    with before_each_write(record_binary_sizes):
        title_probs = values(simulate_season(spark, data_dir), "p_title")
    assert sizes == [2 * NUM_SIMULATIONS * width] * 2
    assert sum(title_probs) == pytest.approx(1)
