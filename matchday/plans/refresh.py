"""Jobs that save the contest's tables in place: bringing all up to date, and repairing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import account_changes, feed, fixture_changes, prediction_changes, repairs, scoring, standings
from matchday.operators.typed import store_accounts, store_fixtures
from matchday.plans.store import Store
from matchday.session import new_run_dir, shared_dir
from matchday.sources.tables import write_snapshot
from matchday.sources.versions import TableVersions

#: Change logs, and the column that numbers their rows in order of arrival.
LOGS = {
    "account_requests": "request_id",
    "score_imports": "import_id",
    "feed_responses": "response_id",
    "match_edits": "edit_id",
    "submissions": "seq",
}


def contest_refresh(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Apply everything that has landed, save the contest's tables in place and rank all players.

    Sign-ups and deletions come first, then uploaded scores, fixture pages, hand-entered
    matches, predictions, live results and corrections; at last every finished match is
    scored anew.  ``accounts``, ``fixtures`` and ``predictions`` under ``saved`` (a new
    folder of the shared one by default) are replaced together, with the lists of what
    was refused: ``refused_requests``, ``refused_score_lines``, ``refused_matches``,
    ``refused_submissions`` and ``refused_edits``.

    The first run starts from the tables in ``folder``.  Later runs start from the saved
    ones and apply only rows that have landed since, so a run without news changes
    nothing, and one that fails can simply be repeated.  A save that lands later than a
    newer one of the same player and match no longer counts then.
    """
    shared_dir(spark)
    versions = TableVersions(spark, saved or new_run_dir(spark, "contest"))
    before = versions.current()
    store = Store(spark, folder, before)
    news, applied = {}, {}
    for name, order in LOGS.items():
        log, done = store.raw(name), before.applied.get(name)
        upto = log.agg(F.max(order)).first()[0]
        if upto is not None:
            applied[name] = max(upto, done or upto)
        new = F.col(order) <= F.lit(upto)
        news[name] = log.where(new if done is None else new & (F.col(order) > done))

    requests = account_changes.apply_account_requests(store.users, news["account_requests"])
    users = account_changes.import_scores(requests.accounts, news["score_imports"]).accounts.checkpoint()
    predictions = store.predictions.join(requests.deleted_ids, "user_id", "left_anti")

    pages = feed.parse_feed(news["feed_responses"].where(F.col("endpoint") == "fixtures"))
    # Fixtures are written and read back: Spark then knows their size and sends them to the predictions.
    synced = write_snapshot(fixture_changes.sync_fixtures(store.fixtures, pages), "fixtures")
    adds = fixture_changes.add_matches(synced, news["match_edits"])
    fixtures = write_snapshot(adds.fixtures, "fixtures")

    submissions = news["submissions"]
    if before.number:
        submissions = prediction_changes.newer_than_stored(submissions, predictions)
    saves = prediction_changes.save_predictions(predictions, submissions, users, fixtures)

    records = feed.parse_feed(feed.live_responses(news["feed_responses"])).checkpoint()
    live = fixture_changes.apply_live_results(fixtures, saves.predictions.checkpoint(), records)
    played = write_snapshot(live.fixtures, "fixtures")
    edits = fixture_changes.edit_matches(played, live.predictions, news["match_edits"])

    after = versions.replace(
        {
            "accounts": store_accounts(users),
            "fixtures": store_fixtures(edits.fixtures),
            "predictions": scoring.rescore_all(edits.predictions, edits.fixtures),
            "refused_requests": requests.refused,
            "refused_score_lines": account_changes.import_rejects(news["score_imports"]),
            "refused_matches": adds.refused,
            "refused_submissions": saves.refused,
            "refused_edits": fixture_changes.edit_rejects(played, news["match_edits"]),
        },
        applied,
    )
    now = Store(spark, folder, after)
    return standings.overall_leaderboard(now.accounts, now.predictions)


def repair_contest(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Repair the stored tables and return the predictions that are left.

    Fixtures that share a feed id become the one with the lowest id, and their predictions
    move to it. Predictions of unknown players or on unknown matches go, and so do all but
    the latest of a player and match. At last every finished match is scored anew.

    ``fixtures`` and ``predictions`` under ``saved`` (a new folder of the shared one by
    default) are replaced together, with ``replaced_fixtures``, which names the fixture that
    each removed one became, and ``dropped_predictions`` with the reasons. Tables already
    saved there are the ones repaired, so a second run changes nothing.
    """
    shared_dir(spark)
    versions = TableVersions(spark, saved or new_run_dir(spark, "contest"))
    store = Store(spark, folder, versions.current())
    replaced = repairs.replaced_fixtures(store.fixtures).checkpoint()
    judged = repairs.judged_predictions(store.predictions, store.accounts, store.fixtures, replaced).checkpoint()
    gone = replaced.select(F.col("match_id").alias("id"))
    left = judged.where(F.col("reason").isNull()).drop("reason")
    after = versions.replace(
        {
            "fixtures": store.raw_fixtures.join(gone, "id", "left_anti"),
            "predictions": scoring.rescore_all(left, store.fixtures.join(gone, "id", "left_anti")),
            "replaced_fixtures": replaced,
            "dropped_predictions": judged.where(F.col("reason").isNotNull()),
        }
    )
    return Store(spark, folder, after).predictions
