"""Groups of linked rows, and blocks of rows that may link, without listing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import shared_dir


def pair_blocks(rows: DataFrame, keys: Sequence[str], id_col: str, size: int) -> DataFrame:
    """Copy rows into blocks in which any two rows that share the keys meet exactly once.

    Rows alone under their keys are left out. A group of more than about ``size``
    rows is dealt into parts, with a block for each pair of parts, so that no task
    gets a whole large group. Adds ``left`` and ``right``, the parts of the block, and
    ``part``, that of the row; with ``left`` = ``right`` all its rows meet, otherwise those of
    one part meet those of the other.
    """
    counts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"), F.count(F.lit(1)).alias("_n"))
    parted = rows.join(counts.where("_n > 1").drop("_n"), list(keys))
    dealt = parted.withColumn("part", F.pmod(F.xxhash64(id_col, F.lit(7)), F.col("parts")).cast("int"))
    paired = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return paired.withColumns({"left": F.least("part", "_other"), "right": F.greatest("part", "_other")}).drop("_other", "parts")


def lowest_reachable(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For places 0 to ``size`` - 1 linked in pairs, the lowest place reachable from each."""
    lowest = np.arange(size)
    while True:
        before = lowest.copy()
        both = np.minimum(lowest[first], lowest[second])
        np.minimum.at(lowest, first, both)
        np.minimum.at(lowest, second, both)
        lowest = lowest[lowest]
        if np.array_equal(before, lowest):
            return lowest


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``id`` and ``component``.

    ``links`` has the ids ``a`` and ``b``. Labels spread to neighbours and then jump to
    the label of the label, so that the number of steps grows with the logarithm
    of the longest chain. Each step is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b")
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component"))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        ahead = spread.select(F.col("id").alias("new"), F.col("new").alias("ahead"))
        stepped = spread.join(ahead, "new").select("id", "old", F.least("new", "ahead").alias("component")).checkpoint()
        labels = stepped.select("id", "component")
        if stepped.where("old <> component").isEmpty():
            return labels
