"""Copied predictions against a comparison of all pairs of players; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matchday.operators.fair_play import _meetings, _questions, copied_predictions
from matchday.schema import PREDICTIONS, RAW_ACCOUNTS

T0 = dt.datetime(2026, 7, 1, 18)


def all_pairs(accounts, predictions, min_same, min_share):
    players = {a[0] for a in accounts if a[3] != "True"}
    guesses = {}
    for i, user, match, home, away, _, at in sorted(predictions):
        if user in players:
            guesses.setdefault(user, {}).setdefault(match, (home, away, at))
    counting = {u: {m: g for m, g in of.items() if None not in g[:2]} for u, of in guesses.items()}
    for a, b in combinations(sorted(counting), 2):
        shared = counting[a].keys() & counting[b].keys()
        same = [(counting[a][m][2], counting[b][m][2]) for m in shared if counting[a][m][:2] == counting[b][m][:2]]
        if len(same) >= min_same and len(same) >= min_share * len(shared):
            first = [x < y for x, y in same if x and y and x != y]
            yield a, b, len(shared), len(same), sum(first), len(first) - sum(first)


@pytest.mark.parametrize(("min_same", "min_share"), [(1, 0.0), (2, 0.9), (3, 0.5), (4, 0.2)])
def test_pairs_equal_a_comparison_of_all(spark, min_same, min_share):
    dice = random.Random(min_same)
    accounts = [(i, f"user{i}", None, dice.choice(["True", "False", "TRUE", None]), 0, None) for i in range(1, 31)]
    predictions = []
    for i in range(1, 1001):
        # Everybody predicts matches 1 to 3; some values are missing, some predictions are stored twice.
        match = dice.choice([1, 2, 3, dice.randint(1, 12)])
        guess = [dice.choice([0, 1, None] if dice.random() < 0.1 else [0, 1]) for _ in range(2)]
        saved = None if dice.random() < 0.05 else T0 + dt.timedelta(minutes=dice.randint(0, 5))
        predictions.append((i, dice.randint(1, 33), match, *guess, None, saved))
    found = copied_predictions(spark.createDataFrame(accounts, RAW_ACCOUNTS), spark.createDataFrame(predictions, PREDICTIONS), min_same, min_share)
    want = sorted(all_pairs(accounts, predictions, min_same, min_share))
    assert want and sorted(tuple(r) for r in found.collect()) == want


def test_a_match_everybody_predicts_brings_no_pairs(spark):
    accounts = spark.createDataFrame([(i, f"user{i}", None, "False", 0, None) for i in range(300)], RAW_ACCOUNTS)
    predictions = spark.createDataFrame([(i, i % 300, i // 300, 1, 0, None, T0) for i in range(600)], PREDICTIONS)
    assert copied_predictions(accounts, predictions).isEmpty()
    assert copied_predictions(accounts, predictions.limit(0)).isEmpty()


def test_busy_players_cost_no_more_than_they_meet(spark):
    """Made-up players who predict a third of all matches, each paired with all busier ones."""
    dice = random.Random(5)
    matches = [[u for u in range(40) if dice.random() < 0.3] for _ in range(60)]
    others = spark.createDataFrame([(u, m, place) for m, of in enumerate(matches) for place, u in enumerate(of)], "user_id long, match_id long, busier int")
    pairs = spark.createDataFrame(list(combinations(range(40), 2)), "more long, fewer long")
    meetings = Counter(pair for of in matches for pair in combinations(of, 2))
    asked = pairs.groupBy("fewer").agg(F.collect_list("more").alias("asked"))
    assert sum(len(q.asked or []) for q in _questions(others, asked).collect()) <= meetings.total() < sum(u for of in matches for u in of)
    found = Counter((r.more, r.fewer) for r in _meetings(others, pairs).collect())
    assert found == meetings
