"""Query plans stay on the JVM: no Python evaluation anywhere in the library's plans."""

from __future__ import annotations

import pytest
from conftest import data_dir

from matchday.plans import jobs, reports, standings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    standings.total_points,
    standings.overall_leaderboard,
    standings.position_history,
    reports.player_kpis,
    reports.match_history,
    reports.cumulative_points,
    reports.parse_feed,
    reports.feed_latest_state,
    reports.prediction_slate,
    jobs.submission_rejects,
    jobs.edit_rejects,
    jobs.import_rejects,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, capsys, query):
    query(spark, data_dir("sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.strip()
    assert not any(node in plan for node in PYTHON_NODES)


def test_feed_filters_reach_the_scan(spark, capsys):
    reports.select_feed(spark, data_dir("sf0.001"), "2026-07-09").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(endpoint,live)" in plan and "EqualTo(query_date,2026-07-09)" in plan


def test_each_feed_body_is_parsed_once(spark):
    plan = reports.parse_feed(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_a_hot_match_is_split_in_joins_before_a_grouping(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        counts = reports.late_submissions_by_match(spark, data_dir("sf0.01"))
        counts.collect()
        assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
