"""Main text of every stored page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.llm.main_text import extract_main_text


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Page, address, main text and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
