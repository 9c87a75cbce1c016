"""Reading stored tables and writing their next snapshots.

A stored table is conformed **by column name** to its layout: missing columns
are added as nulls, extra ones dropped, the rest cast to the stored type.
Reading by name (never by position) keeps a reordered file from swapping
columns.  A missing table reads as an empty one.

Snapshots are never written over the folder they were read from: each write
goes to a new folder, which is read back so that later steps start from the
written rows instead of recomputing their lineage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.schema import STORED
from matchday.session import new_run_dir


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, adding absent ones as nulls."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table conformed to ``schema``; a missing path is an empty table."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return conform(df, schema)


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return read_parquet_table(spark, f"{folder.rstrip('/')}/{name}.parquet", STORED[name])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV file of the store, read as text and conformed by name.

    Every cell is read as text and only an empty cell is null; white space
    around values is kept.
    """
    try:
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .csv(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return conform(df, schema)


def write_snapshot(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot in the shared folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"snapshots/{kind}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_csv_table(df: DataFrame, path: str) -> str:
    """Write text columns as a headed CSV the way the store keeps a table.

    Values keep their outer spaces and an empty or null value is an empty
    cell.  The folder must be new.  It is complete once it holds Spark's
    ``_SUCCESS`` file; readers on other clusters should wait for that.
    """
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .mode("errorifexists")
        .csv(path)
    )
    return path
