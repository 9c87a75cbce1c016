"""Team strengths learnt from results, and the score worth tipping for each open match.

Goals are Poisson: the home side's with mean ``exp(level + edge + attack - defence)``, the
away side's without the home ``edge``. All numbers together maximise the likelihood of the
results less half the sum of their squares, which has exactly one maximum.

With all defences fixed, each attack has an equation of its own, and the other way round. One
pass therefore needs two joins of narrow tables and two sums per team. The passes
are combined by their remaining changes (Anderson acceleration), which takes some
twenty of them; only a few sums over all teams reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.parsing import strip_spaces_tabs
from matchday.functions.scoring import is_scorable
from matchday.operators.standings import as_of_lit
from matchday.schema import DIFF_POINTS, EXACT_POINTS, MAX_EDITED_GOALS, MAX_PREDICTED_GOALS
from matchday.session import shared_dir

# Passes that are combined, the change below which the fit is done, and the most passes.
KEPT, DONE, PASSES = 6, 1e-9, 500


@dataclass(frozen=True)
class Strengths:
    """``teams`` has ``team, attack, defence``; ``level`` and ``edge`` hold for all matches."""

    teams: DataFrame
    level: float
    edge: float


def named_fixtures(fixtures: DataFrame) -> DataFrame:
    """Typed fixtures of two named teams, with the names as they are compared."""
    names = {side: F.lower(strip_spaces_tabs(f"{side}_team")) for side in ("home", "away")}
    return fixtures.withColumns(names).where("home <> '' and away <> ''")


def _balanced(goals: Column, rate: Column) -> Column:
    """The x with ``goals - rate * exp(x) - x = 0``, by Newton's method."""
    start = F.log((goals + 1) / (rate + 1))
    return F.aggregate(F.sequence(F.lit(1), F.lit(12)), start, lambda x, _: x + (goals - rate * F.exp(x) - x) / (rate * F.exp(x) + 1))


def _level_and_edge(goals: tuple[float, float], rates: tuple[float, float], level: float, edge: float) -> tuple[float, float]:
    """The best level and home edge for given strengths; ``goals`` and ``rates`` are those of home and away sides."""
    for _ in range(50):
        home, away = rates[0] * np.exp(level + edge), rates[1] * np.exp(level)
        slope = [sum(goals) - home - away - level, goals[0] - home - edge]
        step = np.linalg.solve([[home + away + 1, home], [home, home + 1]], slope)
        step /= max(1.0, np.abs(step).max())
        level, edge = level + step[0], edge + step[1]
    return float(level), float(edge)


def _combination(products: np.ndarray) -> np.ndarray:
    """Weights, one in sum, that make the weighted changes smallest; ``products`` are those of all changes, latest first."""
    apart = products[0, 0] - products[0, 1:][None, :] - products[1:, 0][:, None] + products[1:, 1:]
    older = np.linalg.lstsq(apart, products[0, 0] - products[0, 1:], rcond=1e-12)[0]
    return np.concatenate([[1 - older.sum()], older])


def team_strengths(results: DataFrame) -> Strengths:
    """Fit all teams to ``results`` (``home, away, home_goals, away_goals``)."""
    shared_dir(results.sparkSession)
    sides = [
        results.select(F.col(us).alias("team"), F.col(them).alias("opponent"), F.lit(us == "home").alias("at_home"), F.col(f"{us}_goals").alias("scored"), F.col(f"{them}_goals").alias("conceded"))
        for us, them in (("home", "away"), ("away", "home"))
    ]
    met = sides[0].union(sides[1]).groupBy("team", "opponent", "at_home").agg(
        F.count(F.lit(1)).alias("games"), F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded")
    ).checkpoint()
    goals = met.agg(*(F.coalesce(F.sum(F.when(c, F.col("scored"))), F.lit(0)) for c in (F.col("at_home"), ~F.col("at_home")))).first()

    state = met.groupBy("team").agg(F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded"))
    no_numbers = F.array().cast("array<double>")
    state = state.select("*", F.lit(0.0).alias("attack"), F.lit(0.0).alias("defence"), no_numbers.alias("found"), no_numbers.alias("changes"))
    level = edge = 0.0
    found, changes = np.zeros((0, 2)), np.zeros((0, 2))
    if met.isEmpty():
        return Strengths(state.select("team", "attack", "defence"), level, edge)

    for _ in range(PASSES):
        mean = F.exp(F.lit(level) + F.when(F.col("at_home"), F.lit(edge)).otherwise(0.0) - F.col("defence"))
        rates = met.join(state.select(F.col("team").alias("opponent"), "defence"), "opponent").groupBy("team").agg(F.sum(F.col("games") * mean).alias("rate"))
        attacks = state.drop("attack").join(rates, "team").withColumn("attack", _balanced(F.col("scored"), F.col("rate"))).drop("rate")
        threat = F.col("games") * F.exp("attack")
        faced = met.join(attacks.select(F.col("team").alias("opponent"), "attack"), "opponent").groupBy("team").agg(
            F.sum(F.when(F.col("at_home"), 0.0).otherwise(threat)).alias("from_home"), F.sum(F.when(F.col("at_home"), threat).otherwise(0.0)).alias("from_away")
        )
        rate = F.col("from_home") * float(np.exp(level + edge)) + F.col("from_away") * float(np.exp(level))
        fitted = attacks.join(faced, "team").withColumn("fitted", -_balanced(F.col("conceded"), rate)).checkpoint()
        total = fitted.agg(
            F.count(F.lit(1)).alias("teams"), F.sum("attack").alias("attack"), F.sum("fitted").alias("defence"),
            F.sum(F.col("from_home") * F.exp(-F.col("fitted"))).alias("home"), F.sum(F.col("from_away") * F.exp(-F.col("fitted"))).alias("away"),
        ).first()
        new_level, new_edge = _level_and_edge((goals[0], goals[1]), (total.home, total.away), level, edge)
        # Raising all attacks or defences and the level against them changes no mean, so the sum of squares alone decides.
        up = np.linalg.solve([[total.teams + 1, -1], [-1, total.teams + 1]], [new_level - total.attack, -new_level - total.defence])
        new_level += float(up[1] - up[0])

        moved = F.col("fitted") + float(up[1])
        state = fitted.select(
            "team", "scored", "conceded", (F.col("attack") + float(up[0])).alias("attack"), "defence",
            F.slice(F.concat(F.array(moved), "found"), 1, KEPT).alias("found"),
            F.slice(F.concat(F.array(moved - F.col("defence")), "changes"), 1, KEPT).alias("changes"),
        )
        found = np.concatenate([[[new_level, new_edge]], found])[:KEPT]
        changes = np.concatenate([[[new_level - level, new_edge - edge]], changes])[:KEPT]
        size = len(found)
        upper = np.triu_indices(size)
        sums = [F.sum(F.col("changes")[int(i)] * F.col("changes")[int(j)]) for i, j in zip(*upper, strict=True)]
        *sums, largest = state.agg(*sums, F.max(F.abs(F.col("changes")[0]))).first()
        if max(largest, np.abs(changes[0]).max()) < DONE:
            return Strengths(state.select("team", "attack", F.col("found")[0].alias("defence")), new_level, new_edge)
        products = np.zeros((size, size))
        products[upper] = products.T[upper] = sums
        weights = _combination(products + changes @ changes.T)
        level, edge = (float(x) for x in weights @ found)
        state = state.withColumn("defence", sum((F.col("found")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0)))
    raise ArithmeticError(f"team strengths still change after {PASSES} passes")


def best_tip(home_mean: float, away_mean: float) -> tuple[int, int, float]:
    """The score with the most expected points, and these points."""
    lower = min(home_mean, away_mean)
    summed = int(lower + 12 * lower**0.5) + 40
    goals = np.arange(summed + MAX_PREDICTED_GOALS + 1)
    log_factorial = np.cumsum(np.log(np.maximum(goals, 1)))
    home, away = (np.exp(goals * np.log(mean) - mean - log_factorial) for mean in (home_mean, away_mean))
    ahead = [home[k : k + summed] @ away[:summed] for k in range(MAX_PREDICTED_GOALS + 1)]
    behind = [home[:summed] @ away[k : k + summed] for k in range(MAX_PREDICTED_GOALS, 0, -1)]
    tips = np.arange(MAX_PREDICTED_GOALS + 1)
    same_difference = np.array(behind + ahead)[tips[:, None] - tips[None, :] + MAX_PREDICTED_GOALS]
    points = DIFF_POINTS * same_difference + (EXACT_POINTS - DIFF_POINTS) * np.outer(home[tips], away[tips])
    at = np.unravel_index(points.argmax(), points.shape)
    return int(at[0]), int(at[1]), float(points[at])


def _tips(home_mean: pd.Series, away_mean: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_tip(*means) for means in zip(home_mean, away_mean, strict=True)], columns=["tip_home", "tip_away", "expected_points"])


def forecast_tips(fixtures: DataFrame, as_of=None) -> DataFrame:
    """For every named fixture kicking off after ``as_of``: both expected goals and the score to tip.

    Strengths come from all finished matches with believable goals; a team
    without one counts as average.
    """
    named = named_fixtures(fixtures)
    believable = F.col("home_goals").between(0, MAX_EDITED_GOALS) & F.col("away_goals").between(0, MAX_EDITED_GOALS)
    fit = team_strengths(named.where(is_scorable("status", "home_goals", "away_goals") & believable).select("home", "away", "home_goals", "away_goals"))
    ahead = named.where(F.col("kickoff_utc") > as_of_lit(as_of)).select(F.col("id").alias("match_id"), "home", "away")
    for side in ("home", "away"):
        ahead = ahead.join(fit.teams.select(F.col("team").alias(side), F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence")), side, "left")
    known = ahead.fillna(0.0)
    means = known.select(
        "match_id",
        F.exp(F.lit(fit.level + fit.edge) + F.col("home_attack") - F.col("away_defence")).alias("home_mean"),
        F.exp(F.lit(fit.level) + F.col("away_attack") - F.col("home_defence")).alias("away_mean"),
    )
    tips = F.pandas_udf(_tips, "tip_home int, tip_away int, expected_points double")
    return means.withColumn("tip", tips("home_mean", "away_mean")).select("match_id", "home_mean", "away_mean", "tip.*")
