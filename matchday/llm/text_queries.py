"""Near-duplicate texts and repeated passages of all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.repeated_lines import without_repeated_lines
from matchday.llm.repeated_passages import without_repeated_passages
from matchday.llm.shingle_join import near_duplicate_texts


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, by five-word n-grams at a similarity of 0.8."""
    return near_duplicate_texts(spark.read.parquet(f"{folder}/documents.parquet"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice, as a hash."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = without_repeated_passages(docs, 400, as_text=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines of 10 characters or more that an earlier one has, as a hash."""
    left = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
