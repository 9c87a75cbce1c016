"""Single stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def prose(start: int, count: int) -> str:
    return " ".join(f"w{i:04d}" for i in range(start, start + count))


def test_passages_of_51_words_are_cut_and_of_50_stay(spark):
    long, short = prose(0, 51), prose(100, 50)
    texts = [f"one {long} two {short} three", f"four {short} five {long} six", long]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], SCHEMA)
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert {i: r.text for i, r in left.items()} == {0: f"one two {short} three", 1: f"four {short} five six"}
    assert all(r.n_chars == len(r.text) for r in left.values())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = {name: prose(1000 * i, 80) for i, name in enumerate(["with and without id", "unique", "same row", "no id at all", "other ids"])}
    rows = [
        (None, "with and without id"), (7, "with and without id"), (None, "unique"), (3, "same row"), (3, "same row"),
        (None, "no id at all"), (None, "no id at all"), (9, "other ids"), (8, "other ids"), (8, "other ids"),
    ]
    docs = spark.createDataFrame([(i, texts[name], len(texts[name])) for i, name in rows] + [(None, None, None), (None, "", 0)], SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    left = corpus_pipeline.cut_repeats(spark, kept, "")
    want = {(7, "with and without id"), (None, "unique"), (3, "same row"), (None, "no id at all"), (8, "other ids")}
    found = [(r.doc_id, r.text) for r in left.collect() if r.text]
    assert len(found) == len(want) and set(found) == {(i, texts[name]) for i, name in want}
    assert kept.count() == len(want) + 2


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_further_columns_whatever_their_names(spark, stage):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = spark.read.parquet(f"{folder}/documents.parquet").limit(40)
    names = ["_score", "score", "_row", "class_id", "n_links", "n_bytes", "n_removed", "block", "node"]
    docs = stored.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    odd = docs.limit(1).withColumns({"text": F.lit(None).cast("string"), "doc_id": F.lit(None).cast("long")})
    left = stage(spark, docs.union(odd), folder)
    rows = [r for r in left.collect() if r.doc_id is not None]
    assert left.columns == docs.columns and len(rows) > 20
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_packing_closes_missing_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", 0)], SCHEMA).withColumn("length", F.lit("x"))
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.start, r.length, bytes(r.ids)) for r in packed) == [("1", 0, 1, b"\2\0\0\0"), ("None", 0, 1, b"\2\0\0\0")]
    assert corpus_pipeline.pack(spark, docs.limit(0), "").collect() == []
