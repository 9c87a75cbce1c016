"""Ranking jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import scoring, standings
from matchday.plans.store import Store
from matchday.sources.tables import write_snapshot


def who_is_winning(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore every finished match, total each player's points and rank all players.

    The rescored predictions are written as the next predictions snapshot and
    the board is computed from that snapshot.
    """
    s = Store(spark, folder)
    rescored = write_snapshot(scoring.rescore_all(s.predictions, s.fixtures), "predictions")
    return standings.overall_leaderboard(s.accounts, rescored)


def total_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's imported plus earned points."""
    s = Store(spark, folder)
    return standings.total_points(s.accounts, s.predictions)


def today_points(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each account's points from matches kicking off today or later."""
    s = Store(spark, folder)
    return standings.today_points(s.accounts, s.predictions, s.fixtures, as_of)


def overall_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """All players ranked by stored total points."""
    s = Store(spark, folder)
    return standings.overall_leaderboard(s.accounts, s.predictions)


def daily_leaderboard(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """All players ranked by today's points."""
    s = Store(spark, folder)
    return standings.daily_leaderboard(s.accounts, s.predictions, s.fixtures, as_of)


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's overall position at the end of every contest day."""
    s = Store(spark, folder)
    return standings.position_history(s.accounts, s.predictions, s.fixtures)


def approx_points_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of player totals."""
    s = Store(spark, folder)
    return standings.approx_points_percentiles(s.accounts, s.predictions)


def players(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that take part in rankings."""
    return standings.players(Store(spark, folder).accounts)


def rescore_all(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute points of every prediction on a finished match; writes the snapshot."""
    s = Store(spark, folder)
    return write_snapshot(scoring.rescore_all(s.predictions, s.fixtures), "predictions")


def rescore_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, how a full rescore would change its total points."""
    s = Store(spark, folder)
    return standings.rescore_impact(s.accounts, s.predictions, s.fixtures)


def reachable_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Who can still win: the best and worst final position open to each player."""
    s = Store(spark, folder)
    return standings.reachable_positions(s.accounts, s.fixtures, s.predictions)
