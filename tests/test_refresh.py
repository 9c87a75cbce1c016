"""Tables saved in place, and the contest refreshed from everything that has landed."""

from __future__ import annotations

import pytest
from compare import normalise
from conftest import data_dir
from pyspark.sql import functions as F

from matchday.operators import scoring, stats
from matchday.plans import refresh
from matchday.plans.store import Store
from matchday.schema import  STORED
from matchday.sources.versions import TableVersions


def dicts(df):
    return [r.asDict() for r in df.collect()]


def as_rows(records, columns):
    return normalise([tuple(r[c] for c in columns) for r in records])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_repaired_tables_have_no_faults_left(spark, tmp_path, folder):
    folder, saved = data_dir(folder), str(tmp_path / "saved")
    left = refresh.repair_contest(spark, folder, saved)
    before, version = Store(spark, folder), TableVersions(spark, saved).current()
    now = Store(spark, folder, version)
    assert stats.orphan_predictions(now.predictions, now.accounts, now.fixtures).isEmpty()
    assert stats.duplicate_predictions(now.predictions).isEmpty()
    assert scoring.scoring_gaps(now.fixtures, now.predictions).isEmpty()
    dropped, replaced = (spark.read.parquet(version.paths[name]) for name in ("dropped_predictions", "replaced_fixtures"))
    assert dropped.count() + left.count() == before.predictions.count()
    assert {r.reason for r in dropped.select("reason").distinct().collect()} <= {"unknown_user", "unknown_match", "saved_again"}
    assert replaced.count() + now.fixtures.count() == before.fixtures.count()
    assert now.raw_fixtures.exceptAll(before.raw_fixtures).isEmpty()

    rows = normalise(left.collect())
    assert normalise(refresh.repair_contest(spark, folder, saved).collect()) == rows
    assert spark.read.parquet(TableVersions(spark, saved).current().paths["dropped_predictions"]).isEmpty()


def test_readers_find_old_or_new_tables_only(spark, tmp_path, monkeypatch):
    versions = TableVersions(spark, str(tmp_path / "saved"))
    assert versions.current().number == 0

    def tables(n):
        accounts = spark.range(n).toDF("id").withColumn("username", F.lit(f"v{n}"))
        return {"accounts": accounts, "predictions": spark.range(10 * n).toDF("id")}

    def seen(version):
        store = Store(spark, str(tmp_path / "none"), version)
        return store.accounts.count(), store.predictions.count()

    first = versions.replace(tables(1), {"submissions": 5})
    assert seen(versions.current()) == (1, 10)

    def die(*_):
        raise RuntimeError("made-up crash just before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(TableVersions, "switch", die)
        with pytest.raises(RuntimeError, match="made-up crash"):
            versions.replace(tables(2))
    assert seen(versions.current()) == (1, 10)

    second = versions.replace(tables(3), {"match_edits": 2})
    assert seen(first) == (1, 10) and seen(versions.current()) == (3, 30)
    assert dict(versions.current().applied) == {"submissions": 5, "match_edits": 2} and second.number == 2
    versions.switch({"accounts": first.paths["accounts"]})
    assert seen(versions.current()) == (1, 30)


def test_every_log_has_a_stored_layout():
    assert all(column in STORED[name].names for name, column in refresh.LOGS.items())


def test_spark_knows_how_few_fixtures_it_joins(spark, tmp_path, monkeypatch):
    fixtures = [(i, str(i), "Home", "Away", None, None, "2026-07-01T18:00:00Z", "Cup", "NS", None, None, None) for i in range(1, 4)]
    spark.createDataFrame(fixtures, STORED["fixtures"]).write.parquet(f"{tmp_path}/fixtures.parquet")
    spark.createDataFrame([(1, "ana", None, "False", 0, None)], STORED["accounts"]).write.parquet(f"{tmp_path}/accounts.parquet")
    files, save = [], refresh.prediction_changes.save_predictions

    def saved(predictions, submissions, accounts, fixtures):
        files.append(fixtures.inputFiles())
        return save(predictions, submissions, accounts, fixtures)

    monkeypatch.setattr(refresh.prediction_changes, "save_predictions", saved)
    assert [r.username for r in refresh.contest_refresh(spark, str(tmp_path)).collect()] == ["ana"]
    # Spark takes the size of a table from its files; of rows kept in a checkpoint it only has a guess.
    assert len(files) == 1 and files[0]
