"""Batch jobs that change tables: typing, feed merges, admin changes, submissions, imports.

Each job reads the stored tables of a folder, applies its change log and
writes the next snapshots into new folders of the session's shared folder
(``spark.checkpoint.dir``), never over its input.  When a job changes both
predictions and fixtures, predictions are written first: a crash in between
then leaves scored predictions and an open latch, which the next run closes
without scoring twice, instead of a closed latch without points.  Each job
returns the snapshot it names as its result, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.scoring import is_finished
from matchday.operators import (
    account_changes,
    feed,
    fixture_changes,
    prediction_changes,
    scoring,
)
from matchday.plans.store import Store
from matchday.schema import FIXTURE_COLUMNS
from matchday.session import new_run_dir, shared_dir
from matchday.sources.tables import read_csv_table, write_csv_table, write_snapshot
from matchday.sources.uploads import read_score_upload, read_score_uploads
from matchday.sources.versions import TableVersions

DEFAULT_LEAGUE = "1"
DEFAULT_SEASON = "2026"


def type_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored accounts conformed by name and typed; writes the typed snapshot."""
    return write_snapshot(Store(spark, folder).users, "accounts")


def type_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fixtures conformed by name and typed; writes the typed snapshot."""
    return write_snapshot(Store(spark, folder).fixtures, "fixtures")


def fixtures_as_text(fixtures: DataFrame) -> DataFrame:
    """Typed fixtures in the store's text form, every column as text in table order."""
    cols = []
    for c in FIXTURE_COLUMNS:
        value = F.col(c)
        if c == "kickoff_utc":
            text = F.concat(F.date_format(value, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))
        elif c == "scores_updated":
            text = F.when(value, F.lit("True")).otherwise(F.lit("False"))
        else:
            text = value.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(c))
    return fixtures.select(*cols)


def export_fixtures(
    spark: SparkSession, folder: str, path: str | None = None, exports: str | None = None
) -> DataFrame:
    """Write typed fixtures back as the store's headed CSV and return the written rows.

    The CSV goes to ``path`` (a new folder of the shared folder by default) and, once
    it is complete, takes the place of the last one as the current ``fixtures`` of the
    :class:`TableVersions` under ``exports``.  It is read back as text, so the result
    is what a reader of the file sees.
    """
    text = fixtures_as_text(Store(spark, folder).fixtures)
    target = path or new_run_dir(spark, "exports/fixtures")
    write_csv_table(text, target)
    TableVersions(spark, exports or f"{shared_dir(spark)}/exports/current").switch({"fixtures": target})
    back = read_csv_table(spark, target, text.schema)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FIXTURE_COLUMNS])


def sync_fixtures(
    spark: SparkSession, folder: str, league_id: str = DEFAULT_LEAGUE, season_id: str = DEFAULT_SEASON
) -> DataFrame:
    """Merge the fixture pages of one league and season into fixtures; writes the snapshot."""
    s = Store(spark, folder)
    records = feed.parse_feed(feed.fixture_responses(s.feed_responses, league_id, season_id))
    return write_snapshot(fixture_changes.sync_fixtures(s.fixtures, records), "fixtures")


def _live(s: Store) -> fixture_changes.LiveResult:
    # The parsed records feed several aggregations and two snapshots: parse once.
    records = feed.parse_feed(feed.live_responses(s.feed_responses)).checkpoint()
    return fixture_changes.apply_live_results(s.fixtures, s.predictions, records)


def apply_live_results(spark: SparkSession, folder: str) -> DataFrame:
    """Apply live results, scoring each match once; writes predictions, then fixtures."""
    result = _live(Store(spark, folder))
    write_snapshot(result.predictions, "predictions")
    return write_snapshot(result.fixtures, "fixtures")


def score_live_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions after live results scored every newly latched match."""
    return write_snapshot(_live(Store(spark, folder)).predictions, "predictions")


def score_live_matches_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Goals and counts of 0, 1 and 2 points of each match that live results scored.

    A match whose latch closed with a goal missing was not scored and counts nothing.
    """
    live = _live(Store(spark, folder))
    by_points = [F.count_if(F.col("points_earned") == p).alias(f"_{p}") for p in range(3)]
    counts = live.predictions.groupBy("match_id").agg(*by_points)
    known = F.col("_home").isNotNull() & F.col("_away").isNotNull()
    return live.latched.join(counts, on="match_id", how="left").select(
        "match_id",
        F.col("_home").alias("home_goals"),
        F.col("_away").alias("away_goals"),
        *[F.when(known, F.coalesce(F.col(f"_{p}"), F.lit(0))).otherwise(F.lit(0)).alias(f"points_{p}") for p in range(3)],
    )


def edit_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply valid admin corrections; writes rescored predictions, refused edits and fixtures."""
    s = Store(spark, folder)
    result = fixture_changes.edit_matches(s.fixtures, s.predictions, s.match_edits)
    write_snapshot(fixture_changes.edit_rejects(s.fixtures, s.match_edits), "edit_rejects")
    write_snapshot(result.predictions, "predictions")
    return write_snapshot(result.fixtures, "fixtures")


def edit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Admin corrections refused, with the first rule each breaks."""
    s = Store(spark, folder)
    return fixture_changes.edit_rejects(s.fixtures, s.match_edits)


def patch_matches(spark: SparkSession, folder: str, patches: DataFrame) -> DataFrame:
    """Apply patches that each name their own columns to fixtures; writes the snapshot."""
    return write_snapshot(fixture_changes.patch_matches(Store(spark, folder).fixtures, patches), "fixtures")


def apply_points(spark: SparkSession, folder: str) -> DataFrame:
    """Store the points that admin corrections award; writes the awards, then predictions."""
    s = Store(spark, folder)
    awards = write_snapshot(fixture_changes.correction_awards(s.fixtures, s.predictions, s.match_edits), "awards")
    return write_snapshot(scoring.apply_points(s.predictions, awards), "predictions")


def finalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Set final goals and status from finished edits without scoring; writes fixtures."""
    s = Store(spark, folder)
    return write_snapshot(fixture_changes.finalize_scores(s.fixtures, s.match_edits), "fixtures")


def add_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Add hand-entered matches; writes refused adds and the next fixtures."""
    s = Store(spark, folder)
    result = fixture_changes.add_matches(s.fixtures, s.match_edits)
    write_snapshot(result.refused, "add_rejects")
    return write_snapshot(result.fixtures, "fixtures")


def save_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Admit valid submissions and merge them; writes refused submissions and predictions."""
    s = Store(spark, folder)
    result = prediction_changes.save_predictions(s.predictions, s.submissions, s.accounts, s.fixtures)
    write_snapshot(result.refused, "submission_rejects")
    return write_snapshot(result.predictions, "predictions")


def submission_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused submission with the first rule it breaks."""
    s = Store(spark, folder)
    return prediction_changes.submission_rejects(s.submissions, s.accounts, s.fixtures)


def import_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Replace imported points from uploaded files; writes the next accounts snapshot."""
    s = Store(spark, folder)
    result = account_changes.import_scores(s.users, s.score_imports)
    written = write_snapshot(result.accounts, "accounts")
    raw_names = s.accounts.select("id", F.col("username").alias("_stored_name"))
    return written.join(raw_names, on="id", how="left").select(
        "id", F.col("_stored_name").alias("username"), "imported_points"
    )


def import_uploaded_scores(spark: SparkSession, folder: str, upload: str, import_id: int) -> DataFrame:
    """Replace imported points from one uploaded score file; writes the next accounts snapshot."""
    lines = read_score_upload(spark, upload, import_id)
    return write_snapshot(account_changes.import_scores(Store(spark, folder).users, lines).accounts, "accounts")


def import_score_files(spark: SparkSession, folder: str, uploads: str) -> DataFrame:
    """Import all uploaded score files and report per file what became of its lines.

    ``uploads`` holds one CSV file per upload, in folders ``import_id=<id>``, applied in
    the order of their ids.  Writes the rejected lines and the next accounts snapshot.
    """
    users, lines = Store(spark, folder).users, write_snapshot(read_score_uploads(spark, uploads), "score_lines")
    write_snapshot(account_changes.import_rejects(lines), "import_rejects")
    write_snapshot(account_changes.import_scores(users, lines).accounts, "accounts")
    return account_changes.import_report(users, lines)


def import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines rejected because their points are not an integer."""
    return account_changes.import_rejects(Store(spark, folder).score_imports)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts the batch jobs report: one ``(job, n)`` row per job."""
    s = Store(spark, folder)
    synced = feed.parse_feed(feed.fixture_responses(s.feed_responses, DEFAULT_LEAGUE, DEFAULT_SEASON))
    latched = _live(s).latched
    rescorable = s.fixtures.filter(is_finished("status") & F.col("home_goals").isNotNull())
    imported = account_changes.import_scores(s.users, s.score_imports).matched_lines

    def counted(job: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(job).alias("job"), "n")

    return (
        counted("sync_fixtures", synced)
        .unionByName(counted("apply_live_results", latched))
        .unionByName(counted("rescore_all", rescorable))
        .unionByName(counted("import_scores", imported))
    )


def _account_requests(s: Store) -> account_changes.AccountRequestResult:
    return account_changes.apply_account_requests(s.users, s.account_requests)


def apply_account_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply sign-ups and deletions in order; writes refused requests, predictions and accounts.

    Predictions of deleted accounts are removed in the same run, and written
    before the accounts.
    """
    s = Store(spark, folder)
    result = _account_requests(s)
    write_snapshot(result.refused, "account_request_rejects")
    kept = s.predictions.join(
        result.deleted_ids.withColumnRenamed("user_id", "_gone"),
        on=F.col("user_id") == F.col("_gone"),
        how="left_anti",
    )
    write_snapshot(kept, "predictions")
    return write_snapshot(result.accounts, "accounts")


def account_request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups and deletions that are refused, with the reason."""
    return _account_requests(Store(spark, folder)).refused


def deleted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions removed because their account was deleted."""
    s = Store(spark, folder)
    gone = _account_requests(s).deleted_ids.withColumnRenamed("user_id", "_gone")
    return s.predictions.join(gone, on=F.col("user_id") == F.col("_gone"), how="left_semi")


def add_match_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-entered matches refused by add_matches, with the reason."""
    s = Store(spark, folder)
    return fixture_changes.add_matches(s.fixtures, s.match_edits).refused
