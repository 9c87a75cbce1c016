"""Streams equal their batch jobs however inputs are split, replayed or restarted."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import normalise
from conftest import data_dir

from matchday.operators import prediction_changes, standings
from matchday.plans.store import Store
from matchday.schema import ACCOUNT_REQUESTS, RAW_ACCOUNTS
from matchday.streaming import jobs

FOLDER = "sf0.01"


def land(source: str, key: str, landing: str, bounds: list[int], replay: int) -> list[str]:
    """Split ``source`` into files by ``key`` ranges; the last file repeats ``replay`` old rows."""
    table = pq.read_table(source)
    files = []
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = table.filter(pc.and_(pc.greater_equal(table[key], lo), pc.less(table[key], hi)))
        if i == len(bounds) - 2 and replay:
            again = table.filter(pc.less(table[key], bounds[1])).slice(0, replay)
            part = pa.concat_tables([part, again])
        files.append((os.path.join(landing, f"chunk_{i:03d}.parquet"), part))
    return files


def split_points(spark, path, key, parts):
    values = sorted(r[0] for r in spark.read.parquet(path).select(key).distinct().collect())
    step = max(1, len(values) // parts)
    return [values[0]] + [values[i] for i in range(step, len(values), step)][: parts - 1] + [values[-1] + 1]


def run_in_two_sessions(runner, files, root):
    """Land the first files, run, then land the rest and run again from the same checkpoint.

    Files land a second apart, as streams take them by their time.
    """
    half, now = len(files) // 2, int(time.time())
    for i, (path, part) in enumerate(files):
        if i == half:
            runner(root)
        pq.write_table(part, path)
        os.utime(path, (now + i, now + i))
    return runner(root)


@pytest.fixture(scope="module")
def store(spark):
    return Store(spark, data_dir(FOLDER))


def test_stream_predictions_equals_batch(spark, store):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(data_dir(FOLDER), "submissions.parquet")
    files = land(source, "seq", landing, split_points(spark, source, "seq", 4), replay=50)
    snaps = run_in_two_sessions(
        lambda r: jobs.run_predictions(spark, store, landing, r, files_per_batch=1), files, root
    )
    expected = prediction_changes.save_predictions(
        store.predictions, store.submissions, store.accounts, store.fixtures
    )
    assert normalise(snaps.latest("predictions").collect()) == normalise(expected.predictions.collect())
    assert normalise(jobs.refused_submissions(spark, root).collect()) == normalise(expected.refused.collect())


def test_stream_leaderboard_equals_batch(spark, store):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(data_dir(FOLDER), "predictions.parquet")
    files = land(source, "id", landing, split_points(spark, source, "id", 3), replay=20)
    snaps = run_in_two_sessions(
        lambda r: jobs.run_leaderboard(spark, store.accounts, landing, r, files_per_batch=1), files, root
    )
    expected = standings.overall_leaderboard(store.accounts, store.predictions)
    assert normalise(snaps.latest("board").collect()) == normalise(expected.collect())


def test_submissions_that_land_in_reverse_equal_batch_but_for_new_ids(spark, store):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(data_dir(FOLDER), "submissions.parquet")
    files = land(source, "seq", landing, split_points(spark, source, "seq", 3), replay=50)
    snaps = run_in_two_sessions(
        lambda r: jobs.run_predictions(spark, store, landing, r, files_per_batch=1), files[::-1], root
    )
    expected = prediction_changes.save_predictions(
        store.predictions, store.submissions, store.accounts, store.fixtures
    )
    found = snaps.latest("predictions")
    assert found.count() == found.select("id").distinct().count()
    assert normalise(found.drop("id").collect()) == normalise(expected.predictions.drop("id").collect())


def test_a_late_first_delivery_is_applied_and_a_repeat_is_not(spark, tmp_path):
    # Made-up requests: 2 deletes the newest account, whose id a later sign-up takes; then 2 is delivered again.
    t0 = dt.datetime(2026, 7, 1)
    users = [(7, "ana", None, "False", 0, None)]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(users, RAW_ACCOUNTS).write.parquet(f"{folder}/accounts.parquet")
    small = Store(spark, folder)

    def request(i, name=None, user_id=None):
        return (i, t0, "signup" if name else "delete", user_id, name, None, None)

    landing = tmp_path / "landing"
    for part in ([request(2, user_id=7)], [request(5, "ben")], [request(2, user_id=7), request(3, "cy")]):
        spark.createDataFrame(part, ACCOUNT_REQUESTS).coalesce(1).write.mode("append").parquet(str(landing))
        snaps = jobs.run_account_requests(spark, small, str(landing), str(tmp_path / "stream"))
    found = snaps.latest("accounts").select("id", "username")
    assert sorted(map(tuple, found.collect())) == [(1, "ben"), (2, "cy")]
