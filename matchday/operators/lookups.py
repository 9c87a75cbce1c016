"""Resolving many keys at once: names to accounts, feed ids to fixtures, pairs to predictions.

Each lookup takes a frame of keys and answers all of them with one
aggregation and one join, lowest id first, instead of one scan per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.parsing import strip_spaces_tabs


def _resolve(keys: DataFrame, table: DataFrame, key: str, table_key: str) -> DataFrame:
    """Per key: the lowest id of a row whose ``table_key`` equals it, and how many do."""
    held = (
        table.select(F.col(table_key).alias(key), "id")
        .join(keys, on=key, how="left_semi")
        .groupBy(key)
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("holders"))
    )
    return keys.join(held, on=key, how="left").select(
        key, "id", F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders")
    )


def lookup_users(score_imports: DataFrame, accounts: DataFrame) -> DataFrame:
    """Uploaded names (spaces and tabs stripped, case kept) resolved to account ids."""
    names = (
        score_imports.select(strip_spaces_tabs("username").alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )
    return _resolve(names, accounts, "name", "username")


def lookup_matches(feed_records: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Feed ids seen in parsed feed records resolved to fixture ids."""
    keys = feed_records.select("api_fixture_id").distinct()
    return _resolve(keys, fixtures, "api_fixture_id", "api_fixture_id")


def lookup_predictions(submissions: DataFrame, predictions: DataFrame) -> DataFrame:
    """For each submitted (user, match) pair, the lowest-id stored prediction, if any."""
    pairs = submissions.select("user_id", "match_id").distinct()
    stored = (
        predictions.join(pairs, on=["user_id", "match_id"], how="left_semi")
        .groupBy("user_id", "match_id")
        .agg(F.min(F.struct("id", "predicted_home", "predicted_away", "points_earned")).alias("p"))
    )
    return pairs.join(stored, on=["user_id", "match_id"], how="left").select(
        "user_id",
        "match_id",
        F.col("p.id").alias("id"),
        F.col("p.predicted_home").alias("predicted_home"),
        F.col("p.predicted_away").alias("predicted_away"),
        F.col("p.points_earned").alias("points_earned"),
    )
