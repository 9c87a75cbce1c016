"""Team strengths against a direct solution, and tips against every possible score."""

from __future__ import annotations

import datetime as dt
from math import exp, factorial

import numpy as np
import pytest
from conftest import data_dir

from matchday.operators.forecasts import best_tip, forecast_tips
from matchday.plans.store import Store
from matchday.schema import TYPED_FIXTURES

NOON = dt.datetime(2026, 7, 10, 12)


def direct_means(rows):
    """Expected goals by match id, from Newton's method on all numbers at once."""
    named = [(r, *((name or "").strip(" \t").lower() for name in (r.home_team, r.away_team))) for r in rows]
    named = [n for n in named if n[1] and n[2]]
    place = {team: i for i, team in enumerate(sorted({t for n in named for t in n[1:]}))}
    size = len(place)

    def line(us, them, at_home):
        values = np.zeros(2 * size + 2)
        values[place[us]] += 1
        values[size + place[them]] -= 1
        values[-2:] = 1, at_home
        return values

    lines, goals = [], []
    for r, home, away in named:
        if r.status in ("FT", "AET", "PEN") and all(g is not None and 0 <= g <= 30 for g in (r.home_goals, r.away_goals)):
            lines += [line(home, away, 1), line(away, home, 0)]
            goals += [r.home_goals, r.away_goals]
    lines, goals = np.reshape(lines, (-1, 2 * size + 2)), np.array(goals, float)
    best = np.zeros(2 * size + 2)
    for _ in range(60):
        means = np.exp(lines @ best)
        step = np.linalg.solve(lines.T @ (means[:, None] * lines) + np.eye(len(best)), lines.T @ (goals - means) - best)
        best += step / max(1, np.abs(step).max())
    ahead = [n for n in named if n[0].kickoff_utc and n[0].kickoff_utc > NOON]
    return {r.id: (exp(line(home, away, 1) @ best), exp(line(away, home, 0) @ best)) for r, home, away in ahead}


def played(i, home, away, home_goals, away_goals, status="FT", kickoff=NOON):
    return (i, str(i), home, away, None, None, kickoff, "Cup", status, home_goals, away_goals, False)


def made_up(spark):
    later = NOON + dt.timedelta(hours=1)
    rows = [
        played(1, "Reds", "Blues", 3, 0), played(2, "blues ", "\tREDS", 1, 1), played(3, "Reds", "Greens", 30, 0),
        played(4, "Greens", "Blues", 31, 0), played(5, "Greens", "Blues", None, 2), played(6, "Greens", "Blues", 2, 2, "1H"),
        played(7, "Reds", "Reds", 1, 2), played(8, " ", "Reds", 5, 5), played(9, None, "Reds", 5, 5, kickoff=later),
        played(10, "Reds", "Blues", None, None, "NS", later), played(11, "Newcomers", "greens", None, None, None, later),
        played(12, "Blues", "Reds", 2, 0, "PEN", later), played(13, "Blues", "Reds", None, None, "NS", None),
    ]
    return spark.createDataFrame(rows, TYPED_FIXTURES)


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_means_equal_a_direct_solution(spark, source):
    fixtures = made_up(spark) if source == "made up" else Store(spark, data_dir(source)).fixtures
    want = direct_means(fixtures.collect())
    got = {r.match_id: (r.home_mean, r.away_mean) for r in forecast_tips(fixtures).collect()}
    assert got.keys() == want.keys() and len(got) >= 3
    assert all(got[i] == pytest.approx(want[i], rel=1e-7) for i in want)


def test_without_results_all_teams_are_average(spark):
    fixtures = spark.createDataFrame([played(1, "Reds", "Blues", None, None, "NS", NOON + dt.timedelta(days=1))], TYPED_FIXTURES)
    assert [(r.home_mean, r.away_mean) for r in forecast_tips(fixtures).collect()] == [(1.0, 1.0)]
    assert forecast_tips(fixtures.limit(0)).collect() == []


@pytest.mark.parametrize("means", [(1.3, 1.1), (0.01, 0.02), (4.5, 0.3), (0.2, 6.0), (9.0, 8.5)])
def test_tip_has_the_most_expected_points(means):
    home, away = ([exp(-m) * m**k / factorial(k) for k in range(60)] for m in means)

    def points(x, y):
        return sum(p * q * (2 if (i, j) == (x, y) else i - j == x - y) for i, p in enumerate(home) for j, q in enumerate(away) if i - j == x - y)

    every = {(x, y): points(x, y) for x in range(21) for y in range(21)}
    *tip, expected = best_tip(*means)
    assert expected == pytest.approx(max(every.values()), rel=1e-9)
    assert every[tuple(tip)] == pytest.approx(expected, rel=1e-9)


def test_one_sided_matches_stay_finite():
    home, away, expected = best_tip(400.0, 1e-6)
    assert 0 <= home <= 20 and away == 0 and expected >= 0
