"""Per-batch snapshots for streams that update tables.

A stream keeps its tables as snapshots named by micro-batch id under one
folder: ``<root>/batches/<id>/<table>``.  After a batch has written all its
tables it appends a row to ``<root>/commits`` holding the batch id and the
highest ordering key applied so far.  A batch always starts from the latest
committed batch before it, so a batch that is retried after a failure repeats
cleanly.

A large table of which a batch changes little is kept as changes: each batch
writes the rows it adds, alters or removes, and readers lay them over the table
as it was before.  Now and then a batch writes the whole table anew, which bounds
how many changes a reader has to merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.sources.tables import read_stored

#: Every so many batches, a table kept as changes is written whole.
WHOLE_EVERY = 20

COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("high_water", T.LongType())]
)


class BatchSnapshots:
    """Snapshots and commits of one stream under ``root``.

    ``changing`` names the tables that are kept as changes, each with the table as it
    was before the stream.
    """

    def __init__(self, spark: SparkSession, root: str, changing: dict[str, Callable[[], DataFrame]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.changing = changing or {}

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def last_commit(self, before: int | None = None) -> tuple[int, int] | None:
        """(batch_id, high_water) of the latest commit before batch ``before``."""
        commits = self._commits()
        if before is not None:
            commits = commits.filter(F.col("batch_id") < before)
        row = commits.orderBy(F.desc("batch_id")).limit(1).collect()
        return (row[0].batch_id, row[0].high_water) if row else None

    def path(self, batch_id: int, table: str) -> str:
        return f"{self.root}/batches/{batch_id}/{table}"

    def table(self, batch_id: int, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(batch_id, table))

    def write(self, batch_id: int, table: str, df: DataFrame) -> DataFrame:
        """Write (or rewrite, on a retry) one table of a batch and read it back."""
        df.write.mode("overwrite").parquet(self.path(batch_id, table))
        return self.table(batch_id, table)

    def commit(self, batch_id: int, high_water: int) -> None:
        row = self.spark.createDataFrame([(batch_id, high_water)], COMMIT_SCHEMA)
        row.write.mode("append").parquet(f"{self.root}/commits")

    def current(
        self, batch_id: int, table: str, initial: Callable[[], DataFrame]
    ) -> tuple[DataFrame, int | None]:
        """The table as of the last commit before ``batch_id`` and that commit's high-water mark."""
        last = self.last_commit(before=batch_id)
        if last is None:
            return initial(), None
        return self.table(last[0], table), last[1]

    def _batches(self, before: int | None) -> list[int]:
        commits = self._commits()
        if before is not None:
            commits = commits.filter(F.col("batch_id") < before)
        return sorted(row.batch_id for row in commits.select("batch_id").distinct().collect())

    def merged(self, table: str, before: int | None = None) -> DataFrame:
        """A table kept as changes by ``id``, as all batches (those before ``before``) left it."""
        done = self._batches(before)
        whole = [b for b in done if b % WHOLE_EVERY == WHOLE_EVERY - 1]
        base = self.table(whole[-1], table) if whole else self.changing[table]()
        later = [self.path(b, f"{table}_changes") for b in done if not whole or b > whole[-1]]
        return lay_over(base, self.spark.read.parquet(*later)) if later else base

    def write_changes(self, batch_id: int, table: str, changed: DataFrame, removed: DataFrame | None = None) -> None:
        """Write the rows a batch adds or alters and the ``id`` of those it removes."""
        rows = changed.withColumn("_gone", F.lit(False))
        if removed is not None:
            gone = removed.select("id").join(changed.select("id"), "id", "left_anti").distinct()
            rows = rows.unionByName(gone.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
        changes = self.write(batch_id, f"{table}_changes", rows.withColumn("_batch", F.lit(batch_id)))
        if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
            self.write(batch_id, table, lay_over(self.merged(table, before=batch_id), changes))

    def history(self, batch_id: int, table: str) -> DataFrame | None:
        """One table of all committed batches before ``batch_id`` together."""
        commits = self._commits().filter(F.col("batch_id") < batch_id).select("batch_id").distinct().collect()
        paths = [self.path(row.batch_id, table) for row in commits]
        return self.spark.read.parquet(*paths) if paths else None

    def latest(self, table: str) -> DataFrame | None:
        """A table as the last committed batch left it; None if there is none and nothing to start from."""
        if table in self.changing:
            return self.merged(table)
        last = self.last_commit()
        return None if last is None else self.table(last[0], table)


def lay_over(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base`` with the last change of every ``id``: new values, or no row where it is gone."""
    row = F.struct(*base.columns, "_gone")
    last = changes.groupBy("id").agg(F.max_by(row, "_batch").alias("_row"))
    kept = last.where("NOT _row._gone").select("_row.*").select(*base.columns)
    return base.join(last.select("id"), "id", "left_anti").select(*base.columns).unionByName(kept)


def landed(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stored table's files land, and what to take there: the table is one file or a folder of them."""
    files = read_stored(spark, folder, name).inputFiles()
    if files and not files[0].endswith(f"/{name}.parquet"):
        return f"{folder}/{name}.parquet", None
    return folder, f"{name}.parquet"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
