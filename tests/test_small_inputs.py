"""Lookups, feed reports, slates, sketches and job counts against values worked out by hand.

All accounts, matches, feed bodies and predictions are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from matchday.operators import  fixture_changes, scoring, standings, stats
from matchday.plans import jobs, reports
from matchday.schema import (
    FEED_RESPONSES,
    MATCH_EDITS,
    PREDICTIONS,
    RAW_ACCOUNTS,
    RAW_FIXTURES,
    SCORE_IMPORTS,
    SUBMISSIONS,
    TYPED_FIXTURES,
)

T0 = dt.datetime(2026, 7, 1, 18)


def fixture(i, feed_id, status="NS", home=None, away=None, kickoff=T0):
    return (i, feed_id, f"H{i}", f"A{i}", None, None, kickoff, "Cup", status, home, away, False)


def record(match_id, status, home, away):
    return {"match_id": match_id, "status": status, "score": {"home": home, "away": away}}


def response(i, endpoint, date, *records):
    return (i, endpoint, "1", "2026", date, T0, json.dumps({"data": list(records)}))


@pytest.fixture(scope="module")
def responses(spark):
    rows = [
        response(1, "live", "2026-07-01", record("11", "live", 1, 0), record("0", "live", 9, 9)),
        response(2, "live", "2026-07-01", record("11", "finished", 2, None), record("12", "finished", 0, 0)),
        response(3, "live", "2026-07-02", record("11", "finished", 3, 1), record("12", "finished", None, None)),
        response(4, "fixtures", None, record("13", "upcoming", None, None), record("", "upcoming", None, None)),
    ]
    return spark.createDataFrame([*rows, rows[1]], FEED_RESPONSES)


@pytest.fixture(scope="module")
def folder(spark, responses, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("contest"))
    kickoff = "2026-07-01 18:00:00+00:00"
    stored = [
        (1, "11", "H1", "A1", None, None, kickoff, "Cup", "NS", None, None, "False"),
        (2, "20", "H2", "A2", None, None, kickoff, "Cup", "FT", 1, 0, "False"),
        (3, "21", "H3", "A3", None, None, kickoff, "Cup", "FT", None, None, "False"),
    ]
    accounts = [(1, "admin", None, "True", 0, None), (2, "ana", None, "False", 3, None), (3, "ben", None, "False", 5, None)]
    tables = {
        "fixtures": (stored, RAW_FIXTURES),
        "accounts": (accounts, RAW_ACCOUNTS),
        "score_imports": ([(1, 1, " ana", "4"), (1, 2, "nobody", "5"), (1, 3, "ben", "x")], SCORE_IMPORTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    responses.write.parquet(f"{path}/feed_responses.parquet")
    return path


def test_select_feed_takes_live_records_of_one_date(spark, folder):
    rows = reports.select_feed(spark, folder, "2026-07-01").collect()
    assert {(r.response_id, r.pos, r.api_fixture_id, r.status) for r in rows} == {(1, 0, "11", "1H"), (2, 0, "11", "FT"), (2, 1, "12", "FT")}
    assert len(rows) == 3


def test_run_summary_counts_each_job(spark, folder):
    # One usable fixture record, matches 11 and 12 latched, one finished match with goals, one matched upload line.
    got = {r.job: r.n for r in jobs.run_summary(spark, folder).collect()}
    assert got == {"sync_fixtures": 1, "apply_live_results": 2, "rescore_all": 1, "import_scores": 1}


def test_import_of_an_uploaded_file(spark, folder, tmp_path):
    upload = tmp_path / "scores.csv"
    upload.write_text("username,total_points\nana,7\n ben ,8\nben,9\nana,bad\n", encoding="utf-8")
    got = {r.username: r.imported_points for r in jobs.import_uploaded_scores(spark, folder, str(upload), 1).collect()}
    assert got == {"admin": 0, "ana": 7, "ben": 9}


def test_refused_adds_have_one_reason_each(spark):
    def add(i, feed_id):
        return (i, T0, "add", None, feed_id, "H", "A", "Cup", None, None, None, T0)

    fixtures = spark.createDataFrame([fixture(1, "11"), fixture(2, "11")], TYPED_FIXTURES)
    edits = spark.createDataFrame([add(1, "11"), add(2, ""), add(3, None), add(4, "30"), add(5, "30")], MATCH_EDITS)
    result = fixture_changes.add_matches(fixtures, edits)
    assert sorted((r.edit_id, r.reason) for r in result.refused.collect()) == [
        (1, "feed_id_taken"), (2, "no_feed_id"), (3, "no_feed_id"), (5, "feed_id_taken"),
    ]
    assert [(r.id, r.api_fixture_id) for r in result.fixtures.collect() if r.id > 2] == [(3, "30")]


def test_sketches_are_exact_on_few_values(spark):
    submissions = spark.createDataFrame([(i, i % 40, i % 2, 1, 0, T0) for i in range(400)], SUBMISSIONS)
    assert {tuple(r) for r in stats.approx_distinct_predictors(submissions).collect()} == {(0, 20), (1, 20)}
    accounts = spark.createDataFrame([(i, f"user{i}", None, "False", i, None) for i in range(1, 1001)], RAW_ACCOUNTS)
    rows = standings.approx_points_percentiles(accounts, spark.createDataFrame([], PREDICTIONS)).collect()
    assert {tuple(r) for r in rows} == {(50.0, 500), (90.0, 900), (99.0, 990), (99.9, 999)}


def test_apply_points_changes_named_predictions_only(spark):
    predictions = spark.createDataFrame([(1, 2, 1, 2, 1, None, T0), (2, 3, 1, 0, 0, 1, T0)], PREDICTIONS)
    points = spark.createDataFrame([(1, 2), (9, 1)], "id long, points int")
    assert {r.id: r.points_earned for r in scoring.apply_points(predictions, points).collect()} == {1: 2, 2: 1}
