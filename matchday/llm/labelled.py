"""Bounded samples of labelled documents for training, and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of training text turned into features at once.
TRAINING_BYTES = 500_000


def fold(column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text (null as empty), modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def sampled(rows: DataFrame, column: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``column`` and so the same ones each time."""
    return rows.orderBy(F.xxhash64(column), column).limit(most)
