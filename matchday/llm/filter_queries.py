"""Quality and toxicity of every document, learned from labelled rows and scored on all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.labelled import fold
from matchday.llm.quality import QualityModel, score_quality, train_quality
from matchday.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

#: A document is taken for good from this score, and for toxic from that one.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Trained on four fifths of the labels; a fifth is held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) != 0)
    return train_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels, ["n_chars"])


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Trained on the toxic examples among two thirds of the labels; a third is held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 3) != 1)
    share = labels.agg(F.avg("toxic")).first()[0]
    prior = min(max(share or 0.0, 0.01), 0.5)
    return train_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("toxic = 1"), prior)


def _decided(scored: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score, decision and fold of every document by the quality model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "n_chars")
    return _decided(score_quality(docs, quality_model(spark, folder)), fold("doc_id", 5) == 0, GOOD_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score, decision and fold of every document by the toxicity model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return _decided(score_toxicity(docs, toxicity_model(spark, folder)), fold("doc_id", 3) == 1, TOXIC_FROM)
