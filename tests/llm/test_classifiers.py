"""Held-out accuracy of the classifiers, their arithmetic, their odd rows, and the corpus pipeline built on them."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm.filter_queries import document_quality, document_toxicity
from matchday.llm.quality import fit_factorisation_machine, measured, score_quality, train_quality
from matchday.llm.text_features import distinct_words
from matchday.llm.toxicity import risk, risk_step, score_toxicity, train_toxicity

FOLDER = "sf0.01"


@pytest.mark.parametrize(("query", "label", "least"), [(document_quality, "quality", 0.85), (document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, query, label, least):
    found = query(spark, data_dir(FOLDER))
    assert found.count() == spark.read.parquet(f"{data_dir(FOLDER)}/documents.parquet").count()
    known = found.where("held_out").join(spark.read.parquet(f"{data_dir(FOLDER)}/labels.parquet"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_both_kinds_of_toxicity_are_recognised(spark):
    known = document_toxicity(spark, data_dir("sf0.1")).where("held_out").join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id")
    right = {r.toxic: r.right for r in known.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("right")).collect()}
    assert right[0] >= 0.97 and right[1] >= 0.8


def test_good_and_bad_texts_are_both_recognised(spark):
    known = document_quality(spark, data_dir("sf0.1")).where("held_out").join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id")
    right = {r.quality: r.right for r in known.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right")).collect()}
    assert right[1] >= 0.97 and right[0] >= 0.8


def test_words_are_told_apart_by_all_their_bytes():
    texts = pa.array(["internationally Internationalism internationally", "internationalist", "x" * 99 + "a " + "x" * 99 + "b", None, ""])
    words = distinct_words(texts)
    assert words.total.tolist() == [3, 1, 2, 0, 0]
    assert np.bincount(words.row).tolist() == [2, 1, 2] and len(set(words.word.tolist())) == 5
    assert sorted(words.count[words.row == 0].tolist()) == [1, 2]


def test_marks_beyond_ascii_end_words_and_characters_without_spaces_are_words():
    words = distinct_words(pa.array(["“café”—café\u00a0bar", "東京の天気", "한국어 문장", "สวัส", "a東b", "你", "好"]))
    assert words.total.tolist() == [3, 5, 2, 4, 3, 1, 1]
    assert len(set(words.word[words.row == 0].tolist())) == 2


def test_pair_products_equal_their_explicit_sum():
    texts, labels = pa.array(["good plain words here", "bad bad | junk <> 77", "", None, "words"]), np.array([1.0, 0, 0, 1, 1])
    words, form = measured(texts, np.array([[1.0], [np.nan], [0], [3], [2]]))
    model = fit_factorisation_machine(words, form, labels, ["size"], epochs=3)
    inputs = model.inputs(texts, np.array([[1.0], [np.nan], [0], [3], [2]]))
    expected = []
    for start, end in itertools.pairwise(inputs.bounds):
        place, value = inputs.place[start:end], inputs.value[start:end]
        pairs = sum(model.vectors[place[i]] @ model.vectors[place[j]] * value[i] * value[j] for i, j in itertools.combinations(range(len(place)), 2))
        expected.append(model.bias + model.weights[place] @ value + pairs)
    np.testing.assert_allclose(model.odds(inputs), expected)


@pytest.mark.parametrize(("scale", "negative"), [(0.1, False), (3.0, True)])
def test_steps_follow_the_risk(scale, negative):
    """Where the second part is negative the step leads away from it alone."""
    toxic, unlabelled = np.array([[2.0, 0, 1], [1, 1, 1]]), np.array([[0.0, 0, 1], [0, 1, 1], [1, 0, 1]])
    weights, prior = scale * np.array([2.0, -1.0, -1.0]), 0.5

    def goal(w):
        missed, false_alarms = risk(toxic @ w, unlabelled @ w, prior)
        return -false_alarms if negative else missed + false_alarms

    assert (risk(toxic @ weights, unlabelled @ weights, prior)[1] < 0) == negative
    slope = [(goal(weights + d) - goal(weights - d)) / 2e-6 for d in 1e-6 * np.eye(3)]
    np.testing.assert_allclose(risk_step(weights, toxic, unlabelled, prior), slope, atol=1e-6)


def test_odd_rows_and_missing_labels_get_a_score(spark):
    rows = [(1, None, None, 0.5), (1, "", 3, 0.5), (None, "some words here", 15, 0.5), (2, "x" * 100_000, None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for scored in (score_quality(docs, train_quality(docs, labels, ["n_chars"])), score_toxicity(docs, train_toxicity(docs, labels, 0.1))):
        found = scored.collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 for r in found) and set(scored.columns) == set(docs.columns)
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels, 0.1)).count() == 0


def test_pipeline_packs_some_of_the_documents(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty()
    whole = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n"))
    assert whole.where("n <> doc_tokens").isEmpty()
