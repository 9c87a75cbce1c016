"""From raw documents to training sequences, in five stages.

Documents of low quality and toxic ones go, one document of each group of near
duplicates stays, passages that occur more than once are cut out, and what is left
is packed into sequences. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.filter_queries import GOOD_FROM, TOXIC_FROM, quality_model, toxicity_model
from matchday.llm.packing import power_of_two_sequences
from matchday.llm.quality import score_quality
from matchday.llm.repeated_passages import without_repeated_passages
from matchday.llm.shingle_join import near_duplicate_texts
from matchday.llm.toxicity import score_toxicity
from matchday.llm.vocabularies import vocabulary_bytes
from matchday.session import new_run_dir

#: Words from which on a passage that occurs again is cut out.
REPEATED_WORDS = 51


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all further columns under names that no stage uses."""
    return docs.toDF(*(c if c in ("doc_id", "text", "n_chars") else f"_further{i}" for i, c in enumerate(docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects; a missing text is judged as an empty one."""
    scored = score_quality(_set_aside(docs), quality_model(spark, sf_dir))
    return scored.where(F.col("score") >= GOOD_FROM).drop("score").toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model takes for toxic; missing and empty texts stay."""
    scored = score_toxicity(_set_aside(docs), toxicity_model(spark, sf_dir))
    return scored.where(F.col("score") < TOXIC_FROM).drop("score").toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, any id before none.

    Rows are told apart by a key of their own, since ids can be missing or recur. The
    key is written with the rows, so that it stays the same however often they are read.
    """
    path = new_run_dir(spark, "corpus/rows")
    _set_aside(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    linked = near_duplicate_texts(rows, id_col="_row").where("n_links > 0").select("_row", "class_id")
    grouped = linked.join(rows.select("_row", "doc_id"), "_row").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = grouped.groupBy("class_id").agg(first.alias("first")).select("first._row")
    others = grouped.select("_row").join(kept, "_row", "left_anti")
    return rows.join(others, "_row", "left_anti").drop("_row").toDF(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out every passage of more than 50 words that occurs more than once; a document with nothing left goes."""
    named = _set_aside(docs)
    left = without_repeated_passages(named, REPEATED_WORDS, words=True).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(named.columns).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of power-of-two lengths with their ids, each document closed by id 2."""
    return power_of_two_sequences(docs, vocabulary_bytes("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
