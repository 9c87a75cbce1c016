"""Repair of stored fixtures and predictions: one fixture per feed id, one prediction per user and match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.schema import PREDICTION_COLUMNS


def replaced_fixtures(fixtures: DataFrame) -> DataFrame:
    """``(match_id, kept_id)``: fixtures that go, with the lowest id of those sharing their feed id.

    Feed ids are compared as exact text; fixtures without one are never replaced.
    """
    known = fixtures.filter(F.col("api_fixture_id").isNotNull()).select("id", "api_fixture_id")
    lowest = known.groupBy("api_fixture_id").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
    return (
        known.join(lowest.filter("_n > 1"), on="api_fixture_id")
        .filter(F.col("id") != F.col("kept_id"))
        .select(F.col("id").alias("match_id"), "kept_id")
        .distinct()
    )


def judged_predictions(
    predictions: DataFrame, accounts: DataFrame, fixtures: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Every stored prediction on the fixture it now belongs to, with the ``reason`` why it goes (null: it stays).

    The first that holds counts: ``unknown_user``, ``unknown_match``, and
    ``saved_again`` for all but the latest of a user and match (ties: the lowest id).
    The latest is found by an aggregation, so a hot match never lands in one task.
    """
    users = accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("_user")).distinct()
    kept = fixtures.select(F.col("id").alias("match_id"), F.lit(True).alias("_match")).distinct()
    moved = (
        predictions.join(replaced, on="match_id", how="left")
        .withColumn("match_id", F.coalesce("kept_id", "match_id"))
        .join(users, on="user_id", how="left")
        .join(kept, on="match_id", how="left")
        .withColumn("reason", F.when(F.col("_user").isNull(), "unknown_user").when(F.col("_match").isNull(), "unknown_match"))
        .select(*PREDICTION_COLUMNS, "reason")
    )
    latest = (
        moved.filter(F.col("reason").isNull())
        .groupBy("user_id", "match_id")
        .agg(F.max(F.struct("submitted_at", (-F.col("id")).alias("_id"))).alias("_last"))
        .select((-F.col("_last._id")).alias("id"), F.lit(True).alias("_latest"))
    )
    again = F.when(F.col("_latest").isNull(), "saved_again")
    return moved.join(latest, on="id", how="left").select(*PREDICTION_COLUMNS, F.coalesce("reason", again).alias("reason"))
