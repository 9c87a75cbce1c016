"""Positions and running totals in a total order, spread over the cluster.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task, and a window partitioned by user sends a very active user's rows to one
task as well.  Both helpers here instead range-partition the rows on
``(group, order)``, so every partition ("chunk") holds a contiguous, balanced
slice of the order even when one group holds most rows.  Each chunk numbers or
sums its own slice, and only the groups that cross a chunk boundary (at most
one per boundary, so at most ``2 × partitions`` rows of bookkeeping) get an
offset from the chunks before them.  That offset table is broadcast: its size
is bounded by the partition count, not by the data.

The chunked rows are checkpointed into the shared folder, which fixes the
chunk of every row once and cuts the lineage for recovery.

The order must be total within a group (end it with a unique key), otherwise
the numbering of equal rows is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import shared_dir

_CHUNK = "_chunk"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_measures(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    number: str | None = None,
    running: dict[str, Column] | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add a 1-based row number and/or running sums within each ``by`` group.

    ``order`` is a list of sort expressions (``F.desc(...)``, ``F.asc_nulls_last(...)``).
    ``number`` names the row-number column; ``running`` maps output names to
    the value summed from the first row of the group up to the current one.
    """
    running = dict(running or {})
    by = list(by)
    shared_dir(df.sparkSession)

    ranged = df.repartitionByRange(_partitions(df), *[F.col(c) for c in by], *order)
    if number and not by and not running:
        # Spark numbers the sorted rows of a chunk where they are; its numbers hold the chunk in the upper bits.
        numbered = ranged.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
        in_chunk = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
        local = numbered.select(
            *df.columns, F.shiftright("_at", 33).cast("int").alias(_CHUNK), in_chunk.alias(f"_n_{number}")
        )
    else:
        ranged = ranged.withColumn(_CHUNK, F.spark_partition_id())
        within = Window.partitionBy(_CHUNK, *by).orderBy(*order)
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = ranged
        if number:
            local = local.withColumn(f"_n_{number}", F.row_number().over(within).cast("bigint"))
    for name, value in running.items():
        local = local.withColumn(f"_s_{name}", F.sum(value).over(upto))
        local = local.withColumn(f"_v_{name}", value)
    local = local.checkpoint(eager=True)

    sizes = [F.count(F.lit(1)).alias("_rows")]
    sizes += [F.sum(f"_v_{name}").alias(f"_t_{name}") for name in running]
    chunks = local.groupBy(_CHUNK, *by).agg(*sizes)
    if by:
        crossing = (
            chunks.groupBy(*by).agg(F.count(F.lit(1)).alias("_parts")).filter("_parts > 1")
        )
        chunks = chunks.join(crossing.select(*by), on=by, how="left_semi")
    before = Window.partitionBy(*by).orderBy(_CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunks.select(
        _CHUNK,
        *by,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_o_rows"),
        *[
            F.sum(f"_t_{name}").over(before).alias(f"_o_{name}")
            for name in running
        ],
    )

    joined = local.alias("l").join(
        F.broadcast(offsets.alias("o")),
        on=[F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}")) for c in [_CHUNK, *by]],
        how="left",
    )
    out = [F.col(f"l.{c}") for c in df.columns]
    if number:
        out.append(
            (F.col(f"l._n_{number}") + F.coalesce(F.col("o._o_rows"), F.lit(0)))
            .cast(kind)
            .alias(number)
        )
    for name in running:
        local_sum = F.col(f"l._s_{name}")
        carried = F.col(f"o._o_{name}")
        out.append(
            F.when(carried.isNull(), local_sum)
            .when(local_sum.isNull(), carried)
            .otherwise(local_sum + carried)
            .alias(name)
        )
    return joined.select(*out)


def number_rows(
    df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "row_no", kind: str = "int"
) -> DataFrame:
    """Number rows 1..n within each ``by`` group (the whole frame when empty), as type ``kind``."""
    return ordered_measures(df, order, by, number=name, kind=kind)


def running_total(
    df: DataFrame,
    value: Column,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "running",
    number: str | None = None,
) -> DataFrame:
    """Running sum of ``value`` within each ``by`` group, optionally numbered too."""
    return ordered_measures(df, order, by, number=number, running={name: value})
