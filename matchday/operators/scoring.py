"""Scoring predictions against results.

Fixtures are far fewer than predictions, so each join here goes from the
predictions to a fixture table reduced to its key and the few columns needed.
Spark broadcasts that side only while its measured size stays under the
broadcast threshold and otherwise shuffles both sides; adaptive execution
splits a hot match (a final drawing a large share of all predictions) across
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.scoring import is_finished, is_scorable, prediction_points
from matchday.schema import PREDICTION_COLUMNS


def finished_matches(fixtures: DataFrame) -> DataFrame:
    """Typed fixtures whose status is exactly FT, AET or PEN."""
    return fixtures.filter(is_finished("status"))


def scored_predictions(predictions: DataFrame) -> DataFrame:
    """Stored predictions that carry points, zero included."""
    return predictions.filter(F.col("points_earned").isNotNull())


def scorable_results(fixtures: DataFrame) -> DataFrame:
    """``(match_id, home_goals, away_goals)`` of finished fixtures with both goals."""
    return fixtures.filter(is_scorable("status", "home_goals", "away_goals")).select(
        F.col("id").alias("match_id"),
        F.col("home_goals").alias("_home"),
        F.col("away_goals").alias("_away"),
    )


def score_against(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Replace points of predictions whose match is in ``results``.

    ``results`` holds ``match_id, _home, _away`` with one row per match and
    both goals known.  Other predictions keep their stored points.
    """
    joined = predictions.join(results, on="match_id", how="left")
    points = F.when(
        F.col("_home").isNotNull(),
        prediction_points("predicted_home", "predicted_away", "_home", "_away"),
    ).otherwise(F.col("points_earned"))
    return joined.select(
        *[points.alias(c) if c == "points_earned" else F.col(c) for c in PREDICTION_COLUMNS]
    )


def point_changes(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """``(user_id, change)``: what scoring against ``results`` adds to each user's stored points."""
    due = prediction_points("predicted_home", "predicted_away", "_home", "_away").cast("bigint")
    change = due - F.coalesce(F.col("points_earned").cast("bigint"), F.lit(0))
    return predictions.join(results, on="match_id").groupBy("user_id").agg(F.sum(change).alias("change"))


def rescore_all(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Recompute points of every prediction on a finished match with both goals.

    The latch is neither read nor changed; predictions on other or unknown
    matches keep their stored points.  Running it twice gives the same rows.
    """
    return score_against(predictions, scorable_results(fixtures))


def apply_points(predictions: DataFrame, points: DataFrame) -> DataFrame:
    """Store ``points`` (``id, points``) by prediction id; other rows are unchanged."""
    joined = predictions.join(
        points.select(F.col("id"), F.col("points").alias("_new")), on="id", how="left"
    )
    return joined.select(
        *[
            F.coalesce("_new", "points_earned").alias(c) if c == "points_earned" else F.col(c)
            for c in PREDICTION_COLUMNS
        ]
    )


def scoring_gaps(fixtures: DataFrame, predictions: DataFrame) -> DataFrame:
    """Finished matches with both goals whose stored points disagree with the result.

    Equal guesses with equal points are counted before the join, so a match
    brings a few hundred rows to it however many players predicted it.
    """
    guesses = predictions.groupBy("match_id", "predicted_home", "predicted_away", "points_earned").agg(
        F.count(F.lit(1)).alias("_n")
    )
    due = prediction_points("predicted_home", "predicted_away", "_home", "_away")
    per_match = guesses.join(scorable_results(fixtures), on="match_id", how="inner").groupBy("match_id").agg(
        F.sum("_n").alias("predictions"),
        F.sum(F.when(F.col("points_earned").isNull(), F.col("_n")).otherwise(0)).alias("unscored"),
        F.sum(F.when(F.col("points_earned") != due, F.col("_n")).otherwise(0)).alias("wrong_points"),
    )
    latch = fixtures.select(F.col("id").alias("match_id"), F.col("scores_updated").alias("latch"))
    return (
        per_match.filter((F.col("unscored") + F.col("wrong_points")) > 0)
        .join(latch, on="match_id", how="inner")
        .select("match_id", "latch", "predictions", "unscored", "wrong_points")
    )
