"""Admitting prediction submissions and merging them into predictions.

Submissions are delivered at least once; copies share a ``seq`` and count
once.  A submission is checked against the accounts and typed
fixtures, and per user and match the admitted submission with the latest
``submitted_at`` (ties by larger ``seq``) wins.  The winner is found with one
``max(struct(...))`` aggregation by user and match, so a very active user or a
popular match is never gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.operators.fixture_changes import largest_id, with_new_ids
from matchday.schema import MAX_PREDICTED_GOALS, PREDICTION_COLUMNS
from matchday.session import shared_dir
from matchday.sources.tables import write_snapshot


def classify_submissions(submissions: DataFrame, accounts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Distinct submissions with ``reason``, the first rule broken, or null when admitted.

    Rules in order: ``unknown_user``, ``unknown_match``, ``no_kickoff``,
    ``bad_score`` (a value null or outside 0..20) and ``locked`` (submitted at
    or after kickoff).
    """
    return check_submissions(submissions.dropDuplicates(["seq"]), accounts, fixtures)


def check_submissions(submissions: DataFrame, accounts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every submission, copies included, with ``reason``.

    The submissions stay where they are: only the ids of their users are compared with
    the accounts, and the few unknown ones are sent to them.
    """
    unknown = unknown_users(submissions, accounts).withColumn("_unknown", F.lit(True))
    marked = submissions.join(unknown, "user_id", "left")
    rule = F.when(F.col("user_id").isNull() | F.col("_unknown").isNotNull(), F.lit("unknown_user"))
    return check_values(marked, fixtures).withColumn("reason", F.coalesce(rule, "reason")).drop("_unknown")


def check_values(submissions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every submission with the first rule it breaks, whoever made it; works on tables and streams."""
    matches = fixtures.select(
        F.col("id").alias("match_id"), F.lit(True).alias("_match"), F.col("kickoff_utc").alias("_kickoff")
    )
    ph, pa = F.col("predicted_home"), F.col("predicted_away")
    bad_score = (
        ph.isNull() | pa.isNull() | ~ph.between(0, MAX_PREDICTED_GOALS) | ~pa.between(0, MAX_PREDICTED_GOALS)
    )
    reason = (
        F.when(F.col("_match").isNull(), F.lit("unknown_match"))
        .when(F.col("_kickoff").isNull(), F.lit("no_kickoff"))
        .when(bad_score, F.lit("bad_score"))
        .when(F.col("submitted_at") >= F.col("_kickoff"), F.lit("locked"))
    )
    return submissions.join(matches, on="match_id", how="left").withColumn("reason", reason).drop("_match", "_kickoff")


def unknown_users(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ids of users in ``rows`` without an account; written, so that Spark knows how few they are."""
    named = rows.select("user_id").distinct()
    return write_snapshot(named.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_anti"), "unknown_users")


def submission_rejects(submissions: DataFrame, accounts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every refused submission (one row per seq) with the first rule it breaks."""
    return classify_submissions(submissions, accounts, fixtures).filter(
        F.col("reason").isNotNull()
    ).select("seq", "user_id", "match_id", "submitted_at", "reason")


#: What a submission sets in a prediction.
SUBMITTED = ("predicted_home", "predicted_away", "submitted_at")


def newer_than_stored(submissions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Submissions made after the stored prediction of their user and match, and those without one."""
    stored = predictions.groupBy("user_id", "match_id").agg(F.max("submitted_at").alias("_stored_at"))
    newer = F.col("_stored_at").isNull() | (F.col("submitted_at") > F.col("_stored_at"))
    return submissions.join(stored, ["user_id", "match_id"], "left").where(newer).select(submissions.columns)


def winning_submissions(admitted: DataFrame) -> DataFrame:
    """Per (user, match): the winning values, its ``(submitted_at, seq)`` and the first seq.

    Rows are dealt out by both keys first; after a join on the match alone Spark
    would group them where they are, a whole match in one task.
    """
    columns = ("user_id", "match_id", "seq", *SUBMITTED)
    return best_by_pair(admitted.select(*columns).repartition("user_id", "match_id"))


def best_by_pair(admitted: DataFrame) -> DataFrame:
    """The aggregation of :func:`winning_submissions`, which copies of a submission don't change."""
    return admitted.groupBy("user_id", "match_id").agg(
        F.max(F.struct("submitted_at", "seq", "predicted_home", "predicted_away")).alias("_w"),
        F.min("seq").alias("_first_seq"),
    )


def _beside_stored(predictions: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored predictions with the winner of their pair, and the winners of pairs without one.

    Both are matched once and kept, as the new ones are then numbered in an order of their own.
    """
    shared_dir(predictions.sparkSession)
    stored = predictions.withColumn("_stored", F.lit(True))
    return stored.join(winners, on=["user_id", "match_id"], how="full").checkpoint()


def merge_winners(predictions: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply per-pair winners to predictions; pairs without a stored row get new ids.

    Every stored prediction of a pair takes the winner's values and time and
    keeps its id and points.  New rows get ids after the largest stored id,
    in the order of each pair's first admitted seq, with null points.
    """
    joined = _beside_stored(predictions, winners)
    hit = F.col("_w").isNotNull()
    updated = joined.where("_stored").select(
        *[F.when(hit, F.col(f"_w.{c}")).otherwise(F.col(c)).alias(c) if c in SUBMITTED else F.col(c) for c in PREDICTION_COLUMNS]
    )
    return updated.unionByName(_new_predictions(joined))


def changed_predictions(predictions: DataFrame, winners: DataFrame) -> DataFrame:
    """Only those rows of :func:`merge_winners` that are new or differ from the stored ones."""
    joined = _beside_stored(predictions, winners)
    differs = ~F.struct(*SUBMITTED).eqNullSafe(F.struct(*[F.col(f"_w.{c}") for c in SUBMITTED]))
    updated = joined.where(F.col("_stored") & F.col("_w").isNotNull() & differs).select(
        *[F.col(f"_w.{c}").alias(c) if c in SUBMITTED else F.col(c) for c in PREDICTION_COLUMNS]
    )
    return updated.unionByName(_new_predictions(joined))


def _new_predictions(joined: DataFrame) -> DataFrame:
    """Winners without a stored row, with new ids in the order of their first admitted seq."""
    fresh = joined.where("_stored IS NULL").select("user_id", "match_id", "_first_seq", *[f"_w.{c}" for c in SUBMITTED])
    return with_new_ids(fresh, [F.asc("_first_seq")], largest_id(joined)).select(
        "id",
        "user_id",
        "match_id",
        "predicted_home",
        "predicted_away",
        F.lit(None).cast("int").alias("points_earned"),
        "submitted_at",
    )


@dataclass
class SaveResult:
    predictions: DataFrame
    refused: DataFrame


def save_predictions(
    predictions: DataFrame, submissions: DataFrame, accounts: DataFrame, fixtures: DataFrame
) -> SaveResult:
    """Admit valid submissions and merge them: one row per user and match, latest wins."""
    checked = check_submissions(submissions, accounts, fixtures)
    admitted = checked.filter(F.col("reason").isNull())
    merged = merge_winners(predictions, winning_submissions(admitted))
    refused = checked.filter(F.col("reason").isNotNull()).dropDuplicates(["seq"]).select(
        "seq", "user_id", "match_id", "submitted_at", "reason"
    )
    return SaveResult(merged, refused)
