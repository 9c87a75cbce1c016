"""The scoring rule as one column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.functions.parsing import col_of
from matchday.schema import DIFF_POINTS, EXACT_POINTS, FINISHED_STATUSES, WRONG_POINTS


def prediction_points(
    predicted_home: str | Column,
    predicted_away: str | Column,
    home_goals: str | Column,
    away_goals: str | Column,
    exact: int = EXACT_POINTS,
    diff: int = DIFF_POINTS,
    wrong: int = WRONG_POINTS,
) -> Column:
    """Points of one prediction against a result whose goals are both known.

    A missing predicted value is wrong; the exact score earns ``exact``; the
    same signed goal difference earns ``diff``; anything else is wrong.  So a
    right winner with the wrong margin is wrong, and any drawn guess on a draw
    earns ``diff``.  Differences are taken in 64 bits so that out-of-range
    guesses are scored as they are.
    """
    ph, pa = col_of(predicted_home).cast("bigint"), col_of(predicted_away).cast("bigint")
    ah, aa = col_of(home_goals).cast("bigint"), col_of(away_goals).cast("bigint")
    return (
        F.when(ph.isNull() | pa.isNull(), F.lit(wrong))
        .when((ph == ah) & (pa == aa), F.lit(exact))
        .when(ph - pa == ah - aa, F.lit(diff))
        .otherwise(F.lit(wrong))
        .cast("int")
    )


def is_finished(status: str | Column) -> Column:
    """Status is exactly one of the finished codes (case-sensitive)."""
    return col_of(status).isin(*FINISHED_STATUSES)


def is_scorable(status: str | Column, home_goals: str | Column, away_goals: str | Column) -> Column:
    """A finished match whose two goal counts are both known."""
    return (
        is_finished(status)
        & col_of(home_goals).isNotNull()
        & col_of(away_goals).isNotNull()
    )
