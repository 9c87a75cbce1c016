"""Nearest and near-duplicate vectors of the stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.centroid_search import cluster_vectors
from matchday.llm.multi_index import nearest_vectors
from matchday.llm.pivot_index import near_duplicate_vectors


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 20 == 0, 20)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.95)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components in 8 clusters after 10 rounds, with a hash of each centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), clusters=8, rounds=10)
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")
