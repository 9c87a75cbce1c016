"""Tables that are replaced together, in place.

Files of a table cannot be swapped for others in one step, and files of several
tables even less so.  Here each new version of some tables is written to folders of
its own, and one small file then says where all current tables are.  That file
appears whole or not at all, so a reader gets the old tables or the new ones, never
a mix, and a job that dies before it leaves the old ones current.  A reader that has
opened a version keeps it, whatever is saved meanwhile.

One job at a time may save to a root; readers need not know of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SWITCH = "version long, paths map<string,string>, applied map<string,long>"


@dataclass(frozen=True)
class Version:
    """Where the tables of one version are, and how far each change log was applied to them."""

    number: int = 0
    paths: Mapping[str, str] = field(default_factory=dict)
    applied: Mapping[str, int] = field(default_factory=dict)


class TableVersions:
    """Versions of tables under ``root``, the newest of which is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Version:
        """The current version; number 0 without tables if nothing was saved yet."""
        try:
            switches = self.spark.read.schema(SWITCH).parquet(f"{self.root}/versions")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return Version()
        newest = switches.orderBy(F.desc("version")).first()
        return Version(newest.version, newest.paths, newest.applied) if newest else Version()

    def switch(self, paths: Mapping[str, str], applied: Mapping[str, int] | None = None) -> Version:
        """Make complete tables at ``paths`` current in one step; tables not named stay as they are."""
        old = self.current()
        new = Version(old.number + 1, {**old.paths, **paths}, {**old.applied, **(applied or {})})
        row = self.spark.createDataFrame([(new.number, dict(new.paths), dict(new.applied))], SWITCH)
        # One partition gives one file, which Spark moves into place once it is complete.
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return new

    def replace(self, tables: Mapping[str, DataFrame], applied: Mapping[str, int] | None = None) -> Version:
        """Write new tables beside the current ones and make them all current together."""
        folder = f"{self.root}/tables/{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
        return self.switch({name: f"{folder}/{name}" for name in tables}, applied)
