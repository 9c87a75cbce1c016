"""Session settings the jobs rely on, and the shared working folder.

Every job reads and writes times in UTC, so the session zone is pinned.
Snapshots and checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``. Only a session on one machine may leave that unset; it
uses a folder under its warehouse.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read and write timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def split_hot_matches(spark: SparkSession) -> None:
    """Let adaptive execution split a hot match in a join even if a grouping by match follows.

    By default Spark keeps the partitions of such a join to save a later shuffle,
    so one task would get every prediction on a final.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def accept_repeated_json_keys(spark: SparkSession) -> None:
    """Read a JSON object that names a key twice by its last value, instead of refusing it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and snapshots of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/matchday-work"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"
