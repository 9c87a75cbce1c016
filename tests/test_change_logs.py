"""Order-dependent jobs equal applying their change logs one row at a time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import normalise
from conftest import data_dir

from matchday.operators import  fixture_changes, prediction_changes, scoring
from matchday.plans.store import Store
from matchday.schema import (
    PREDICTIONS,
    RAW_ACCOUNTS,
    SUBMISSIONS,
)

FOLDERS = ["sf0.01", "odd"]


def dicts(df):
    return [r.asDict() for r in df.collect()]


def as_rows(records, columns):
    return normalise([tuple(r[c] for c in columns) for r in records])


@pytest.fixture(scope="module", params=FOLDERS)
def store(request, spark):
    return Store(spark, data_dir(request.param))


def test_awards_of_corrections_are_what_edit_matches_writes(store):
    awards = fixture_changes.correction_awards(store.fixtures, store.predictions, store.match_edits)
    stored = scoring.apply_points(store.predictions, awards)
    expected = fixture_changes.edit_matches(store.fixtures, store.predictions, store.match_edits).predictions
    assert awards.count() > 0
    assert normalise(stored.collect()) == normalise(expected.collect())
    assert normalise(scoring.apply_points(stored, awards).collect()) == normalise(expected.collect())


def test_submissions_are_matched_with_predictions_once(spark, tmp_path):
    at = dt.datetime(2026, 7, 1, 12)
    tables = {
        "accounts": ([(1, "ana", None, "False", 0, None), (2, "ben", None, "False", 0, None)], RAW_ACCOUNTS),
        "predictions": ([(5, 1, 1, 0, 0, None, at)], PREDICTIONS),
        "submissions": ([(1, 2, 1, 1, 1, at), (2, 1, 1, 2, 1, at), (2, 1, 1, 2, 1, at), (3, 9, 1, 0, 0, at), (3, 9, 1, 0, 0, at)], SUBMISSIONS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    read = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in tables}
    fixtures = spark.createDataFrame([(1, at + dt.timedelta(hours=1))], "id long, kickoff_utc timestamp")
    result = prediction_changes.save_predictions(read["predictions"], read["submissions"], read["accounts"], fixtures)
    # What was matched is kept: neither table is read and shuffled again for the rows returned.
    assert "FileScan" not in result.predictions._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.id, r.user_id, r.predicted_home) for r in result.predictions.collect()) == [(5, 1, 2), (6, 2, 1)]
    assert [(r.seq, r.reason) for r in result.refused.collect()] == [(3, "unknown_user")]


def test_submissions_are_not_shuffled_to_check_their_users(spark):
    at = dt.datetime(2026, 7, 1, 12)
    accounts = spark.createDataFrame([(i, f"user{i}") for i in range(1000)], "id long, username string")
    submissions = spark.createDataFrame([(i, i + 1, 1, 1, 1, at) for i in range(1000)], SUBMISSIONS)
    fixtures = spark.createDataFrame([(1, at + dt.timedelta(hours=1))], "id long, kickoff_utc timestamp").limit(1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
        checked = prediction_changes.check_submissions(submissions, accounts, fixtures)
        plan = checked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(user_id" not in plan
    assert [(r.user_id, r.reason) for r in checked.where("reason IS NOT NULL").collect()] == [(1000, "unknown_user")]
