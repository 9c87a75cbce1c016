"""A small hand-worked contest: every report checked against values worked out by hand.

The accounts, matches and predictions are made up for this test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from matchday.operators import scoring, standings, stats
from matchday.schema import PREDICTIONS, RAW_ACCOUNTS, TYPED_FIXTURES

AS_OF = "2026-06-28 12:00:00"
T = dt.datetime


@pytest.fixture(scope="module")
def contest(spark):
    accounts = spark.createDataFrame(
        [
            (1, "admin", None, "True", 50, None),
            (2, "ana", None, "False", 3, None),
            (3, "ben", None, "False", None, None),
            (4, "cy", None, "False", 0, None),
            (5, "dee", None, "False", 0, None),
        ],
        RAW_ACCOUNTS,
    )

    def match(i, kickoff, status, h, a):
        return (i, str(1000 + i), f"H{i}", f"A{i}", None, None, kickoff, "Cup", status, h, a, False)

    fixtures = spark.createDataFrame(
        [
            match(1, T(2026, 6, 27, 18), "FT", 2, 1),
            match(2, T(2026, 6, 28, 0), "PEN", 1, 1),
            match(3, T(2026, 6, 28, 12), "1H", 0, 0),
            match(4, T(2026, 6, 29, 0), "AET", 3, 0),
            match(5, T(2026, 6, 26, 18), "FT", 2, None),
            match(6, None, "NS", None, None),
        ],
        TYPED_FIXTURES,
    )
    at = T(2026, 6, 20)
    predictions = spark.createDataFrame(
        [
            (1, 2, 1, 2, 1, None, at),
            (2, 3, 1, 1, 0, None, at),
            (3, 4, 1, 3, 0, None, at),
            (4, 2, 2, 0, 0, None, at),
            (5, 3, 2, 1, 1, 0, at),
            (6, 4, 2, None, 1, None, at),
            (7, 2, 3, 0, 0, None, at),
            (8, 3, 4, 3, 0, None, at),
            (9, 4, 5, 2, 0, None, at),
            (10, 1, 1, 2, 1, None, at),
            (11, 2, 99, 1, 0, 1, at),
        ],
        PREDICTIONS,
    )
    rescored = scoring.rescore_all(predictions, fixtures)
    return accounts, fixtures, rescored


def test_rescore(contest):
    _, _, rescored = contest
    got = {r.id: r.points_earned for r in rescored.collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 1, 5: 2, 6: 0, 7: None, 8: 2, 9: None, 10: 2, 11: 1}


def test_totals_and_boards(contest):
    accounts, fixtures, rescored = contest
    totals = {r.user_id: r.points for r in standings.total_points(accounts, rescored).collect()}
    assert totals == {1: 52, 2: 7, 3: 5, 4: 0, 5: 0}
    today = {r.user_id: r.points for r in standings.today_points(accounts, rescored, fixtures, AS_OF).collect()}
    assert today == {1: 0, 2: 1, 3: 4, 4: 0, 5: 0}
    overall = {r.user_id: (r.position, r.medal) for r in standings.overall_leaderboard(accounts, rescored).collect()}
    assert overall == {2: (1, "🥇"), 3: (2, "🥈"), 4: (3, "🥉"), 5: (4, "4")}
    daily = {r.user_id: r.position for r in standings.daily_leaderboard(accounts, rescored, fixtures, AS_OF).collect()}
    assert daily == {3: 1, 2: 2, 4: 3, 5: 4}


def test_figures(contest):
    accounts, fixtures, rescored = contest
    counts = {r.user_id: (r.scored, r.exact, r.diff, r.wrong) for r in stats.outcome_counts(accounts, rescored).collect()}
    assert counts == {1: (1, 1, 0, 0), 2: (3, 1, 2, 0), 3: (3, 2, 1, 0), 4: (2, 0, 0, 2), 5: (0, 0, 0, 0)}
    rates = {r.user_id: r.rate_label for r in stats.player_kpis(accounts, rescored, fixtures, AS_OF).collect()}
    assert rates == {1: "100%", 2: "33%", 3: "67%", 4: "0%", 5: "—"}
    series = {}
    for r in sorted(stats.cumulative_points(accounts, rescored, fixtures).collect(), key=lambda r: (r.user_id, r.step)):
        series.setdefault(r.user_id, []).append(r.running)
    assert series == {1: [52], 2: [5, 6], 3: [1, 3, 5], 4: [0, 0]}
