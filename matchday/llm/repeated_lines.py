"""Lines that stand in several documents, kept only in the first of them.

Every line is reduced to a key without outer white space and ASCII capitals. Keys
travel as 128-bit hashes. Distinct documents are counted for each hash; where
they reach the threshold, the line's places in all later documents are gathered
by document, and the text is put together again from the other places.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that is stripped from both ends of a line.
OUTER_SPACE = " \t\n\v\f\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without outer white space, its ASCII capitals lower-cased and nothing else changed."""
    stripped = F.btrim(line, F.lit(OUTER_SPACE))
    only_ascii = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(only_ascii, F.lower(stripped)).otherwise(
        F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


def without_repeated_lines(
    docs: DataFrame, least_documents: int = 2, least_length: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every line found in ``least_documents`` documents or more, except from the one with the smallest id.

    Lines are equal if their keys are; keys under ``least_length`` code points always
    stay. Returns per row the document's id, ``n_lines`` (before dropping), ``n_dropped``
    and ``text`` (the lines left, joined by line feeds).

    A null text is an empty one. Rows with the same id are one document, and so are
    rows without an id, which comes after all others. Lines that recur within one
    document only are kept. Other columns are ignored, and an empty table stays empty.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    lines = rows.select("doc", "version", F.posexplode(text_lines(F.col("text"))).alias("place", "line"))
    keys = lines.select("doc", "version", "place", line_key(F.col("line")).alias("key")).where(
        F.char_length("key") >= least_length
    )
    hashed = keys.select("doc", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    repeated = (
        hashed.select("h1", "h2", "doc").distinct()
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.min("doc").alias("first"))
        .where(F.col("documents") >= least_documents)
    )
    dropped = (
        hashed.join(repeated.select("h1", "h2", "first"), ["h1", "h2"])
        .where(~F.col("doc").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc").alias("in_doc"), F.col("version").alias("in_version"))
        .agg(F.collect_set("place").alias("dropped"))
    )
    same = F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version"))
    split = rows.join(dropped, same, "left").withColumn("lines", text_lines(F.col("text")))
    n_lines = F.size("lines")
    left = F.transform(
        F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("dropped")), lambda place: F.get("lines", place)
    )
    return split.select(
        F.col("doc").alias(id_col),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(left, "\n")).alias("text"),
    )
