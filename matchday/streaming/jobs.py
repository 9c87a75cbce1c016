"""Streams that keep the contest tables current as inputs land.

* :func:`stream_live_results` applies landed live-feed responses and scores
  each match once.  The latch lives in the fixtures snapshot, so no state
  store is needed; each batch runs the batch merge from the last snapshot.
* :func:`stream_predictions` admits and merges prediction submissions.  Spark's
  state store keeps the latest submission of every user and match pair and passes
  on the pairs that a batch touches, so one that arrives later but was made earlier
  never replaces a newer one, and only changed predictions are written.
* :func:`stream_live_standings` also adds the points of each batch to the stored
  totals and publishes the standings, with how far each player has moved.
* :func:`stream_account_requests` applies sign-ups and deletions.  It remembers
  every request it has applied, so one that is delivered again changes nothing, and
  the next batch starts from the ids and names that the last one left.
* :func:`stream_leaderboard` keeps per-user totals of streamed predictions in
  Spark's checkpointed state store and publishes the whole board each batch.

Inputs may land in any order and more than once.  A submission counts by when
it was made, so late and repeated ones need no special care.  Live responses
count in the order of ``response_id``: repeated records are recognised by their
key, and when a late response lands, its batch applies all records so far of the
matches it names again to what was stored of them.  Every batch writes its own snapshots before its commit,
so a run can stop at any point and resume from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import account_changes, feed, fixture_changes, prediction_changes, scoring, standings
from matchday.plans.store import Store
from matchday.schema import ACCOUNT_REQUESTS, FEED_RESPONSES, PREDICTIONS, SUBMISSIONS
from matchday.session import new_run_dir
from matchday.sources.tables import write_snapshot
from matchday.streaming.state import BatchSnapshots, file_stream, landed


def _run(stream: DataFrame, handle, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _started_over(current: DataFrame, before: DataFrame, named: DataFrame, key: str) -> DataFrame:
    """``current``, with the rows of the ``named`` keys as they were ``before``."""
    return current.join(named, key, "left_anti").unionByName(before.join(named, key, "left_semi"))


def _points(predictions: DataFrame, named: DataFrame, sign: int) -> DataFrame:
    """``(user_id, gain)``: the points of predictions on the ``named`` matches, added or taken away."""
    points = F.coalesce(F.col("points_earned").cast("bigint"), F.lit(0)) * sign
    return predictions.join(named, "match_id", "left_semi").select("user_id", points.alias("gain"))


def run_live_results(
    spark: SparkSession,
    store: Store,
    landing: str,
    root: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    publish: Callable[[BatchSnapshots, int, DataFrame], None] | None = None,
) -> BatchSnapshots:
    """Apply live responses landing in ``landing``; state and checkpoint live under ``root``.

    ``publish`` gets each batch before it is committed, with every user's ``gain``
    over the stored points so far.
    """
    snaps = BatchSnapshots(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = feed.parse_feed(feed.live_responses(batch))
        applied = snaps.history(batch_id, "records")
        if applied is not None:
            records = records.join(applied, on=["response_id", "pos"], how="left_anti")
        records = snaps.write(batch_id, "records", records)
        fixtures, last = snaps.current(batch_id, "fixtures", lambda: store.fixtures)
        predictions, _ = snaps.current(batch_id, "predictions", lambda: store.predictions)
        mark = last
        first, newest = records.agg(F.min("response_id"), F.max("response_id")).first()
        undone = None
        if applied is not None and first is not None and first <= last:
            late = records.where(F.col("response_id") <= last).select("api_fixture_id").distinct()
            again = fixture_changes.stored_targets(store.fixtures).join(late, "api_fixture_id")
            if late.join(again, "api_fixture_id", "left_anti").isEmpty():
                # Only the matches that late records name start over, from what was stored of them.
                ids, named = again.select("id"), again.select(F.col("id").alias("match_id"))
                undone = _points(store.predictions, named, 1).unionByName(_points(predictions, named, -1))
                fixtures = _started_over(fixtures, store.fixtures, ids, "id")
                predictions = _started_over(predictions, store.predictions, named, "match_id")
                records = applied.join(late, "api_fixture_id", "left_semi").unionByName(records)
            else:
                # A late record of a match that was not stored can alter the ids of all added ones.
                fixtures, predictions, records = store.fixtures, store.predictions, applied.unionByName(records)
                last = None
        result = fixture_changes.apply_live_results(fixtures, predictions, records)
        if publish:
            results = result.latched.where("_home IS NOT NULL AND _away IS NOT NULL")
            gains = scoring.point_changes(predictions, results).withColumnRenamed("change", "gain")
            if last is not None:
                gains = gains.unionByName(snaps.current(batch_id, "gains", lambda: gains)[0])
                gains = gains if undone is None else gains.unionByName(undone)
            gains = snaps.write(batch_id, "gains", gains.groupBy("user_id").agg(F.sum("gain").alias("gain")))
            publish(snaps, batch_id, gains)
        snaps.write(batch_id, "predictions", result.predictions)
        snaps.write(batch_id, "fixtures", result.fixtures)
        snaps.commit(batch_id, max(mark or 0, newest or 0))

    stream = file_stream(spark, landing, FEED_RESPONSES, file_glob, files_per_batch)
    _run(stream, handle, f"{root}/checkpoint")
    return snaps


def run_live_standings(
    spark: SparkSession,
    store: Store,
    landing: str,
    root: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> BatchSnapshots:
    """Apply live responses and publish the full ``standings`` after each batch."""
    before = write_snapshot(standings.overall_leaderboard(store.accounts, store.predictions), "standings_before")

    def publish(snaps: BatchSnapshots, batch_id: int, gains: DataFrame) -> None:
        snaps.write(batch_id, "standings", standings.moved_standings(store.accounts, before, gains))

    return run_live_results(spark, store, landing, root, file_glob, files_per_batch, publish)


def run_predictions(
    spark: SparkSession,
    store: Store,
    landing: str,
    root: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> BatchSnapshots:
    """Admit and merge submissions landing in ``landing``; state and checkpoint under ``root``."""
    snaps = BatchSnapshots(spark, root, {"predictions": lambda: store.predictions})
    accounts, fixtures = store.accounts.select("id"), store.fixtures.select("id", "kickoff_utc")

    def landing_rows() -> DataFrame:
        return file_stream(spark, landing, SUBMISSIONS, file_glob, files_per_batch)

    def refuse(batch: DataFrame, batch_id: int) -> None:
        refused = prediction_changes.check_submissions(batch, accounts, fixtures).where("reason IS NOT NULL")
        # A batch that is repeated adds copies, which readers drop.
        refused.select("seq", "user_id", "match_id", "submitted_at", "reason").write.mode("append").parquet(f"{root}/refused")

    def handle(winners: DataFrame, batch_id: int) -> None:
        winners = snaps.write(batch_id, "winners", winners)
        known = winners.join(prediction_changes.unknown_users(winners, accounts), "user_id", "left_anti")
        stored = snaps.merged("predictions", before=batch_id)
        snaps.write_changes(batch_id, "predictions", prediction_changes.changed_predictions(stored, known))
        snaps.commit(batch_id, batch_id)

    _run(landing_rows(), refuse, f"{root}/refused_checkpoint")
    # A user without an account has no pair with others, so such users are left out after grouping.
    valid = prediction_changes.check_values(landing_rows(), fixtures).where("reason IS NULL AND user_id IS NOT NULL")
    _run(prediction_changes.best_by_pair(valid), handle, f"{root}/checkpoint", "update")
    return snaps


def refused_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions that the stream under ``root`` refused, each once, with the reason."""
    return spark.read.parquet(f"{root}/refused").dropDuplicates(["seq"])


def run_account_requests(
    spark: SparkSession,
    store: Store,
    landing: str,
    root: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> BatchSnapshots:
    """Apply sign-ups and deletions landing in ``landing``; state and checkpoint live under ``root``.

    Each batch writes its new ``requests``, their ``outcomes`` (refused ones with a
    reason), and what they change in ``accounts`` and ``predictions``.
    """
    snaps = BatchSnapshots(spark, root, {"accounts": lambda: store.users, "predictions": lambda: store.predictions})

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = snaps.last_commit(before=batch_id)
        new = batch.dropDuplicates(["request_id"])
        if last:
            # Only a request no newer than the last one applied can be a repeat.
            doubtful = new.filter(F.col("request_id") <= last[1]).select("request_id")
            seen = snaps.history(batch_id, "requests").select("request_id").join(doubtful, "request_id", "left_semi")
            new = new.join(seen, "request_id", "left_anti")
        new = snaps.write(batch_id, "requests", new)
        users = snaps.merged("accounts", before=batch_id)
        result = account_changes.apply_account_requests(users, new)
        outcomes = snaps.write(batch_id, "outcomes", result.outcomes)
        added, touched = account_changes.changed_accounts(new, outcomes)
        snaps.write_changes(batch_id, "accounts", added, touched)
        deleted = account_changes.deleted_accounts(outcomes)
        orphaned = store.predictions.join(deleted, "user_id", "left_semi")
        snaps.write_changes(batch_id, "predictions", store.predictions.limit(0), orphaned)
        newest = new.agg(F.max("request_id")).first()[0]
        snaps.commit(batch_id, max(x for x in (newest, last[1] if last else 0, 0) if x is not None))

    _run(file_stream(spark, landing, ACCOUNT_REQUESTS, file_glob, files_per_batch), handle, f"{root}/checkpoint")
    return snaps


def run_leaderboard(
    spark: SparkSession,
    accounts: DataFrame,
    landing: str,
    root: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> BatchSnapshots:
    """Keep the overall board current while predictions land; publish it every batch.

    Copies of a prediction id are dropped by the stream's own state, and
    per-user sums of points live in the state store of the aggregation.
    """
    snaps = BatchSnapshots(spark, root)
    stream = file_stream(spark, landing, PREDICTIONS, file_glob, files_per_batch)
    totals = (
        stream.dropDuplicates(["id"])
        .groupBy("user_id")
        .agg(F.sum("points_earned").alias("earned"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        earned = batch.select(
            "user_id", F.coalesce(F.col("earned"), F.lit(0)).cast("bigint").alias("earned")
        )
        points = accounts.select(F.col("id").alias("user_id"), "imported_points").join(
            earned, on="user_id", how="left"
        ).select(
            "user_id",
            (
                F.coalesce(F.col("imported_points").cast("bigint"), F.lit(0))
                + F.coalesce("earned", F.lit(0))
            ).alias("points"),
        )
        snaps.write(batch_id, "board", standings.rank_players(accounts, points))
        snaps.commit(batch_id, batch_id)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snaps


def landed_in(spark: SparkSession, folder: str, name: str, kind: str) -> tuple[str, str, str | None]:
    """Where a stored table lands, a new root for a stream of it, and the files to take."""
    landing, file_glob = landed(spark, folder, name)
    return landing, new_run_dir(spark, kind), file_glob


def _latest_or(snaps: BatchSnapshots, table: str, untouched: Callable[[], DataFrame]) -> DataFrame:
    """The newest snapshot, or the table as it is when nothing has landed."""
    latest = snaps.latest(table)
    return untouched() if latest is None else latest


def stream_live_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed feed responses of ``folder`` through the live-results merge."""
    store = Store(spark, folder)
    snaps = run_live_results(
        spark, store, *landed_in(spark, folder, "feed_responses", "streams/live_results")
    )
    return _latest_or(snaps, "fixtures", lambda: store.fixtures)


def stream_live_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed feed responses of ``folder`` and rank all players by what they bring."""
    store = Store(spark, folder)
    snaps = run_live_standings(spark, store, *landed_in(spark, folder, "feed_responses", "streams/live_standings"))

    def untouched() -> DataFrame:
        board = standings.overall_leaderboard(store.accounts, store.predictions)
        return standings.moved_standings(store.accounts, board, spark.createDataFrame([], "user_id BIGINT, gain BIGINT"))

    return _latest_or(snaps, "standings", untouched)


def stream_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the submissions of ``folder`` through admission and merge."""
    store = Store(spark, folder)
    snaps = run_predictions(
        spark, store, *landed_in(spark, folder, "submissions", "streams/predictions")
    )
    return _latest_or(snaps, "predictions", lambda: store.predictions)


def stream_account_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered sign-ups and deletions of ``folder`` into its accounts."""
    store = Store(spark, folder)
    snaps = run_account_requests(
        spark, store, *landed_in(spark, folder, "account_deliveries", "streams/account_requests")
    )
    return snaps.latest("accounts")


def stream_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the predictions of ``folder`` into a continuously published overall board."""
    store = Store(spark, folder)
    snaps = run_leaderboard(
        spark, store.accounts, *landed_in(spark, folder, "predictions", "streams/leaderboard")
    )
    return _latest_or(snaps, "board", lambda: standings.overall_leaderboard(store.accounts, store.predictions.limit(0)))
