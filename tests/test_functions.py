"""Column expressions and the distributed ordering helpers on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from conftest import data_dir
from pyspark.sql import functions as F

from matchday.functions.parsing import parse_feed_timestamp, parse_int_text, parse_kickoff
from matchday.functions.scoring import prediction_points
from matchday.operators.ordering import number_rows, running_total
from matchday.plans import jobs
from matchday.plans.store import Store


def _points(ph, pa, h, a):
    if ph is None or pa is None:
        return 0
    if (ph, pa) == (h, a):
        return 2
    return 1 if ph - pa == h - a else 0


def test_scoring_rule_on_every_small_score(spark):
    guesses = spark.range(-1, 21).select(F.col("id").cast("int").alias("ph")).crossJoin(
        spark.range(-1, 21).select(F.col("id").cast("int").alias("pa"))
    )
    guesses = guesses.select(
        F.when(F.col("ph") >= 0, F.col("ph")).alias("ph"), F.when(F.col("pa") >= 0, F.col("pa")).alias("pa")
    )
    results = spark.range(0, 31).select(F.col("id").cast("int").alias("h")).crossJoin(
        spark.range(0, 31).select(F.col("id").cast("int").alias("a"))
    )
    scored = guesses.crossJoin(results).select(
        "ph", "pa", "h", "a", prediction_points("ph", "pa", "h", "a").alias("p")
    )
    rows = scored.collect()
    assert len(rows) == 22 * 22 * 31 * 31
    assert all(r.p == _points(r.ph, r.pa, r.h, r.a) for r in rows)


def test_kickoff_forms(spark):
    utc = dt.datetime(2026, 6, 27, 22, 0)
    cases = [
        ("6/27/2026 22:00", utc),
        ("2026-06-27T22:00:00Z", utc),
        ("2026-06-28 00:00:00+02:00", utc),
        ("2026-06-27 22:00:00", utc),
        ("2026-06-27T22:00:00+00:00", utc),
        ("2026-06-27T19:00:00-03:00", utc),
        ("7/4/2026 9:05", dt.datetime(2026, 7, 4, 9, 5)),
        ("TBD", None), ("", None), (None, None), ("2026", None), ("22:00", None),
        ("2026-06-27", None), ("2026-02-30 10:00:00", None), (" 2026-06-27 22:00:00", None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "k STRING")
    got = [r.t for r in df.select(parse_kickoff("k").alias("t")).collect()]
    assert got == [b for _, b in cases]


def test_feed_dates_and_integers(spark):
    df = spark.createDataFrame(
        [("2026-06-15T20:00:00Z", "+4"), ("2026-06-15", " 5"), ("soon", "2.0"), ("2026-06-15 20:00", "99999999999")],
        "d STRING, n STRING",
    )
    rows = df.select(parse_feed_timestamp("d").alias("t"), parse_int_text(F.trim("n")).alias("i")).collect()
    assert [r.t for r in rows] == [
        dt.datetime(2026, 6, 15, 20, 0), dt.datetime(2026, 6, 15), None, dt.datetime(2026, 6, 15, 20, 0)
    ]
    assert [r.i for r in rows] == [4, 5, None, None]


def test_numbering_and_running_totals_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", i, rnd.choice([None, 1, 2, 5])) for i in range(6000)]
    rows += [(f"g{k}", i, rnd.choice([None, 0, 3])) for k in range(40) for i in range(rnd.randint(1, 30))]
    rows += [(None, i, 1) for i in range(5)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g STRING, k INT, v INT")
    got = running_total(
        df, F.col("v").cast("bigint"), [F.desc("k")], by=["g"], name="run", number="n"
    ).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: -r[1])
        total = None
        for n, (_, k, v) in enumerate(members, start=1):
            total = v if total is None else (total if v is None else total + v)
            expected[(g, k)] = (n, total)
    assert {(r.g, r.k): (r.n, r.run) for r in got} == expected


def test_global_numbering_is_one_to_n(spark):
    df = spark.range(0, 20000).select(((F.col("id") * 7919) % 20000).alias("x"), (F.col("id") % 3).alias("y"))
    got = number_rows(df, [F.asc("y"), F.desc("x")], name="pos").collect()
    expected = sorted(((r.y, -r.x) for r in df.collect()))
    by_key = {(r.y, -r.x): r.pos for r in got}
    assert [by_key[k] for k in expected] == list(range(1, 20001))


def test_feed_times_in_basic_form_and_with_long_fractions(spark):
    texts = ["20260615T200000Z", "2026-06-15T22:00:00+0200", "2026-06-15T20:00:00.0000009Z", "2026-06-15T20:00:00+00:00", "soon"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.t for r in df.orderBy("i").select(parse_feed_timestamp("t").cast("string").alias("t")).collect()]
    assert got == ["2026-06-15 20:00:00"] * 4 + [None]


def test_live_summary_counts_every_prediction_of_a_scored_match(spark):
    folder = data_dir("sf0.01")
    stored = {r.match_id: r["count"] for r in Store(spark, folder).predictions.groupBy("match_id").count().collect()}
    rows = jobs.score_live_matches_summary(spark, folder).collect()
    assert rows and len(rows) == len({r.match_id for r in rows})
    for r in rows:
        scored = r.home_goals is not None and r.away_goals is not None
        assert r.points_0 + r.points_1 + r.points_2 == (stored.get(r.match_id, 0) if scored else 0)
