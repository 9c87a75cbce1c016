"""Totals and leaderboards for every player at once.

Point sums are partial aggregations per user, so a very active user is summed
map-side before the shuffle.  Positions are numbered with
:func:`matchday.operators.ordering.number_rows`, which never puts a whole
board into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.labels import medal
from matchday.functions.parsing import is_true_text
from matchday.functions.scoring import is_finished, prediction_points
from matchday.operators.ordering import number_rows, ordered_measures
from matchday.operators.scoring import scorable_results

DEFAULT_AS_OF = "2026-07-10 12:00:00"

# Percentiles of the player totals reported by approx_points_percentiles.
POINT_PERCENTILES = (50.0, 90.0, 99.0, 99.9)


def as_of_lit(as_of: str | dt.datetime | None = None) -> Column:
    """The report time as a timestamp literal (UTC)."""
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp")


def day0_lit(as_of: str | dt.datetime | None = None) -> Column:
    """Midnight UTC that starts ``as_of``'s date."""
    return F.date_trunc("day", as_of_lit(as_of))


def players(accounts: DataFrame) -> DataFrame:
    """Accounts whose ``is_admin`` text is not exactly ``True``: id and username as stored."""
    return accounts.filter(~is_true_text("is_admin")).select("id", "username")


def earned_points(predictions: DataFrame) -> DataFrame:
    """``(user_id, earned)``: the sum of non-null points per user."""
    return (
        predictions.filter(F.col("points_earned").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("points_earned").alias("earned"))
    )


def total_points(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each account's imported points plus all its earned points; matches are not consulted."""
    earned = earned_points(predictions)
    return (
        accounts.select(F.col("id").alias("user_id"), "imported_points")
        .join(earned, on="user_id", how="left")
        .select(
            "user_id",
            (
                F.coalesce(F.col("imported_points").cast("bigint"), F.lit(0))
                + F.coalesce("earned", F.lit(0))
            ).alias("points"),
        )
    )


def kickoffs(fixtures: DataFrame) -> DataFrame:
    """``(match_id, kickoff_utc)`` of typed fixtures."""
    return fixtures.select(F.col("id").alias("match_id"), "kickoff_utc")


def today_points(
    accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame, as_of=None
) -> DataFrame:
    """Points from matches kicking off at or after ``as_of``'s midnight, no upper bound."""
    recent = kickoffs(fixtures).filter(F.col("kickoff_utc") >= day0_lit(as_of)).select("match_id")
    counted = predictions.filter(F.col("points_earned").isNotNull()).join(
        recent, on="match_id", how="left_semi"
    )
    earned = counted.groupBy("user_id").agg(F.sum("points_earned").alias("earned"))
    return (
        accounts.select(F.col("id").alias("user_id"))
        .join(earned, on="user_id", how="left")
        .select("user_id", F.coalesce("earned", F.lit(0)).cast("bigint").alias("points"))
    )


def rank_players(accounts: DataFrame, points: DataFrame) -> DataFrame:
    """Players ranked by ``points`` (``user_id, points``), ties by user id, with medals."""
    board = players(accounts).select(F.col("id").alias("user_id"), "username").join(
        points, on="user_id", how="left"
    ).withColumn("points", F.coalesce("points", F.lit(0)).cast("bigint"))
    ranked = number_rows(board, [F.desc("points"), F.asc("user_id")], name="position")
    return ranked.select(
        "position", "user_id", "username", "points", medal("position").alias("medal")
    )


def overall_leaderboard(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """All players by total points at positions 1..n; medals for the first three."""
    return rank_players(accounts, total_points(accounts, predictions))


def moved_standings(accounts: DataFrame, before: DataFrame, gains: DataFrame) -> DataFrame:
    """The board ``before`` with each user's ``gain`` added, and the position and points that it had."""
    old = before.select("user_id", F.col("position").alias("position_before"), F.col("points").alias("points_before"))
    points = old.join(gains, "user_id", "left").select(
        "user_id", (F.col("points_before") + F.coalesce("gain", F.lit(0))).alias("points")
    )
    return rank_players(accounts, points).join(old, "user_id").select(
        "user_id", "username", "position", "points", "position_before", "points_before"
    )


def daily_leaderboard(
    accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame, as_of=None
) -> DataFrame:
    """All players by today's points, those on 0 included."""
    return rank_players(accounts, today_points(accounts, predictions, fixtures, as_of))


def position_history(
    accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Each player's overall position at the end of every contest day.

    Days run from the earliest to the latest kickoff date.  A day's points are
    imported points plus points of matches kicking off before the next day.
    Points are first summed per user and kickoff date; each player's days are
    then filled in and summed in date order, which is bounded by the length
    of the contest; the positions of each day are numbered across the cluster.
    """
    dated = kickoffs(fixtures).select(
        "match_id", F.to_date("kickoff_utc").alias("day")
    ).filter(F.col("day").isNotNull())
    span = dated.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    spark = accounts.sparkSession
    if span is None or span["first"] is None:
        return spark.createDataFrame(
            [], "day DATE, user_id BIGINT, points BIGINT, position INT"
        )
    per_day = (
        predictions.filter(F.col("points_earned").isNotNull())
        .join(dated, on="match_id", how="inner")
        .groupBy("user_id", "day")
        .agg(F.sum("points_earned").alias("earned"))
    )
    days = F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("INTERVAL 1 DAY"))
    grid = accounts.filter(~is_true_text("is_admin")).select(
        F.col("id").alias("user_id"),
        F.coalesce(F.col("imported_points").cast("bigint"), F.lit(0)).alias("imported"),
        F.explode(days).alias("day"),
    )
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = grid.join(per_day, on=["user_id", "day"], how="left").select(
        "day",
        "user_id",
        (F.col("imported") + F.coalesce(F.sum("earned").over(so_far), F.lit(0))).alias("points"),
    )
    ranked = number_rows(totals, [F.desc("points"), F.asc("user_id")], by=["day"], name="position")
    return ranked.select("day", "user_id", "points", "position")


def approx_points_percentiles(
    accounts: DataFrame, predictions: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of player totals from one mergeable sketch per partition."""
    totals = total_points(accounts, predictions).join(
        players(accounts).select(F.col("id").alias("user_id")), on="user_id", how="left_semi"
    )
    fractions = [round(p / 100, 6) for p in POINT_PERCENTILES]
    sketch = totals.agg(
        F.percentile_approx("points", fractions, accuracy).alias("values")
    )
    labels = F.array(*[F.lit(p) for p in POINT_PERCENTILES])
    return sketch.select(
        F.explode(F.arrays_zip(labels.alias("p"), F.col("values").alias("points"))).alias("z")
    ).filter(F.col("z.points").isNotNull()).select(
        F.col("z.p").cast("double").alias("p"), F.col("z.points").cast("bigint").alias("points")
    )


def rescore_impact(accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per account, ``before`` and ``after`` a full rescore and the ``change``; changed ones only.

    Only predictions on scorable matches can change, so the change is summed
    from those alone and added to the stored totals.
    """
    due = prediction_points("predicted_home", "predicted_away", "_home", "_away")
    delta = (
        predictions.join(scorable_results(fixtures), on="match_id", how="inner")
        .groupBy("user_id")
        .agg(
            F.sum(
                due.cast("bigint")
                - F.coalesce(F.col("points_earned").cast("bigint"), F.lit(0))
            ).alias("change")
        )
        .filter(F.col("change") != 0)
    )
    return (
        total_points(accounts, predictions)
        .join(delta, on="user_id", how="inner")
        .select(
            "user_id",
            F.col("points").alias("before"),
            (F.col("points") + F.col("change")).alias("after"),
            "change",
        )
    )


def reachable_points(accounts: DataFrame, fixtures: DataFrame, predictions: DataFrame) -> DataFrame:
    """``(user_id, min_points, max_points)`` of every player with the predictions saved so far.

    A prediction on a fixture that is not finished is pending: it brings 0 to 2 points,
    or none without both predicted values, whatever points are stored on it.
    """
    state = fixtures.select(F.col("id").alias("match_id"), (~F.coalesce(is_finished("status"), F.lit(False))).alias("_open"))
    complete = F.col("predicted_home").isNotNull() & F.col("predicted_away").isNotNull()
    pending = F.coalesce("_open", F.lit(False))
    sums = (
        predictions.join(state, on="match_id", how="left")
        .groupBy("user_id")
        .agg(
            F.sum(F.when(~pending, F.col("points_earned"))).alias("earned"),
            F.sum(F.when(pending & complete, 2).otherwise(0)).alias("ahead"),
        )
    )
    least = F.coalesce(F.col("imported_points").cast("bigint"), F.lit(0)) + F.coalesce("earned", F.lit(0))
    return (
        accounts.filter(~is_true_text("is_admin"))
        .select(F.col("id").alias("user_id"), "imported_points")
        .join(sums, on="user_id", how="left")
        .select("user_id", least.alias("min_points"), (least + F.coalesce("ahead", F.lit(0))).alias("max_points"))
    )


def reachable_positions(accounts: DataFrame, fixtures: DataFrame, predictions: DataFrame) -> DataFrame:
    """The best and worst final position open to each player.

    At best a player ends on ``max_points`` and all others on their ``min_points``, at worst
    the other way round. Both totals of all players stand in one order, and running counts
    in it say how many of the other kind are ahead, so players are never compared in pairs.
    """
    points = reachable_points(accounts, fixtures, predictions)
    # Of one player's equal totals the best comes first, so it never counts as behind itself.
    totals = F.array(
        F.struct(F.lit(True).alias("best"), F.col("max_points").alias("points")),
        F.struct(F.lit(False).alias("best"), F.col("min_points").alias("points")),
    )
    entries = points.select("user_id", F.inline(totals))
    order = [F.desc("points"), F.asc("user_id"), F.desc("best")]
    counts = {"_best": F.col("best").cast("int"), "_least": (~F.col("best")).cast("int")}
    places = (
        ordered_measures(entries, order, running=counts)
        .groupBy("user_id")
        .agg(
            F.max(F.when(~F.col("best"), F.col("points"))).alias("min_points"),
            F.max(F.when(F.col("best"), F.col("points"))).alias("max_points"),
            F.max(F.when(F.col("best"), F.col("_least") + 1)).cast("int").alias("best_position"),
            # The player's own best total is among those counted, in place of the 1 to add.
            F.max(F.when(~F.col("best"), F.col("_best"))).cast("int").alias("worst_position"),
        )
    )
    names = players(accounts).withColumnRenamed("id", "user_id")
    return names.join(places, on="user_id").select(
        "user_id", "username", "min_points", "max_points", "best_position", "worst_position"
    )
