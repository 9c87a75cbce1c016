"""Reading uploads and patching matches on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import normalise
from pyspark.sql import functions as F

from matchday.operators.fixture_changes import patch_matches
from matchday.schema import TYPED_FIXTURES


def test_patch_matches_last_patch_wins(spark):
    kick = dt.datetime(2026, 7, 1, 18)
    fixtures = spark.createDataFrame(
        [(1, "1001", "A", "B", None, None, kick, "Cup", "NS", None, None, False),
         (2, "1002", "C", "D", None, None, kick, "Cup", "FT", 1, 0, True)],
        TYPED_FIXTURES,
    )
    patches = spark.createDataFrame(
        [(1, 1, "1H", 0), (1, 2, "HT", None), (9, 3, "FT", 4)], "id BIGINT, seq BIGINT, status STRING, home_goals INT"
    )
    got = patch_matches(fixtures, patches).select("id", "status", "home_goals", "away_goals", "scores_updated")
    assert normalise(got.collect()) == normalise([(1, "HT", None, None, False), (2, "FT", 1, 0, True)])
    assert patch_matches(fixtures, patches).filter(F.col("id") == 9).count() == 0


def test_patches_name_their_own_columns(spark):
    kick = dt.datetime(2026, 7, 1, 18)
    fixtures = spark.createDataFrame([(1, "1001", "A", "B", None, None, kick, "Cup", "NS", None, None, False)], TYPED_FIXTURES)
    patches = spark.createDataFrame(
        [(1, 1, ["status", "home_goals"], "1H", 1), (1, 2, ["home_goals"], None, None), (1, 3, [], "FT", 9), (None, 4, ["status"], "FT", 0)],
        "id BIGINT, seq BIGINT, names ARRAY<STRING>, status STRING, home_goals INT",
    )
    got = patch_matches(fixtures, patches)
    assert [(r.status, r.home_goals, r.home_team) for r in got.collect()] == [("1H", None, "A")]
    split = patches.selectExpr("id", "seq", "explode(names) AS name", "status", "home_goals").selectExpr("*", "array(name) AS names")
    assert normalise(patch_matches(fixtures, split).collect()) == normalise(got.collect())
