"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference vectors. Two close vectors have
most of these in common, so the inverted lists, one for each pair of references,
bring together just the vectors that share two or more. What meets there is
verified by the true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.labelled import sampled
from matchday.llm.links import components, lowest_reachable, pair_blocks
from matchday.llm.vectors import comparable, matrix, one_per_id

#: Reference vectors, how many of the nearest describe a vector, and the cosine that references stay below.
PIVOTS, NEAREST, APART = 128, 6, 0.8
#: Vectors from which references are chosen.
SAMPLE = 2000
#: Vectors of a list compared in one task, and rows compared at once.
BLOCK, TILE = 2048, 512


def spread_pivots(sample: np.ndarray) -> np.ndarray:
    """Reference directions from a sample, none close to another.

    References within one dense group would be nearest to all its members in ever
    other orders. Where the sample has too few, fixed random directions are added.
    """
    width = max(sample.shape[1], 1)
    chosen = np.zeros((0, width))
    for vector in np.concatenate([sample.reshape(-1, width), np.random.default_rng(0).normal(size=(PIVOTS, width))]):
        unit = vector / np.linalg.norm(vector)
        if len(chosen) < PIVOTS and (chosen @ unit < APART).all():
            chosen = np.concatenate([chosen, unit[None]])
    more = np.random.default_rng(1).normal(size=(PIVOTS - len(chosen), width))  # vectors of one or two numbers only
    return np.concatenate([chosen, more / np.linalg.norm(more, axis=1)[:, None]])


def _shares(masks: np.ndarray, low: int, high: int) -> np.ndarray:
    """Of each description, the references up to ``high``; two vectors first meet in list (low, high) if only these two are common."""
    upto = np.zeros(PIVOTS, bool)
    upto[: high + 1] = True
    return masks & upto


def _linked(table: pa.Table, least: float) -> pa.Table:
    """Links found in one block: for each vector the weight of its partners and the lowest id of its group."""
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    table = table.sort_by("id")
    ids, weights, part = table["id"].to_numpy(), table["copies"].to_numpy(), table["part"].to_numpy()
    vectors = matrix(table["vector"])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    described = np.zeros((len(ids), PIVOTS), bool)
    np.put_along_axis(described, np.stack(table["pivots"].combine_chunks().flatten().to_numpy().reshape(-1, min(NEAREST, PIVOTS))), True, axis=1)
    common = _shares(described, low, high).astype(np.float32)
    apart = table["left"][0].as_py() != table["right"][0].as_py()
    links, firsts, seconds = np.zeros(len(ids), np.int64), [], []
    for start in range(0, len(ids), TILE):
        rows = slice(start, start + TILE)
        found = (units[rows] @ units[start:].T >= least) & (common[rows] @ common[start:].T < 2.5)
        if apart:
            found &= part[rows, None] != part[None, start:]
        first, second = np.nonzero(np.triu(found, 1))
        firsts.append(first + start)
        seconds.append(second + start)
        links += np.bincount(firsts[-1], weights[seconds[-1]], len(ids)).astype(np.int64)
        links += np.bincount(seconds[-1], weights[firsts[-1]], len(ids)).astype(np.int64)
    lowest = lowest_reachable(len(ids), np.concatenate(firsts), np.concatenate(seconds))
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "lowest": ids[lowest][some]})


def near_duplicate_vectors(rows: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and find the groups they form.

    Returns one row for each id: ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is
    its own). Equal vectors are compared once and counted each. Vectors that are
    null, zero, of an unusual length, or not finite link with nothing, as does a
    null id. Repeated rows are one vector. The index is fitted to a sample of
    ``SAMPLE`` vectors and holds all.
    """
    every = one_per_id(rows, id_col, vector_col)
    copies = comparable(every).groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    pivots = spread_pivots(matrix(sampled(copies.select("first", "vector"), "first", SAMPLE).toArrow()["vector"]))
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argpartition(-(matrix(batch.column("vector")) @ shared.value.T), NEAREST, axis=1)[:, :NEAREST]
                lists = pa.array(list(np.sort(near, axis=1).astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "copies", "pivots"])

    kind = every.schema["id"].dataType.simpleString()
    described = copies.select(F.col("first").alias("id"), "vector", "copies").mapInArrow(
        describe, f"id {kind}, vector {every.schema['vector'].dataType.simpleString()}, copies long, pivots array<int>"
    )
    pairs = F.array(*(F.struct(F.col("pivots")[a].alias("low"), F.col("pivots")[b].alias("high")) for a, b in combinations(range(NEAREST), 2)))
    listed = described.select("*", F.inline(pairs))
    blocks = pair_blocks(listed, ["low", "high"], "id", BLOCK)
    found = blocks.groupBy("low", "high", "left", "right").applyInArrow(lambda table: _linked(table, least), f"id {kind}, links long, lowest {kind}").checkpoint()

    groups = components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = copies.join(links, F.col("first") == F.col("id"), "left").drop("id").join(groups, F.col("first") == F.col("id"), "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("group"))
    full = comparable(every).join(known, "vector").select("id", "links", "group")
    out = every.select("id").join(full, "id", "left")
    group = F.coalesce("group", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), group.alias("component_id"), group.eqNullSafe(F.col("id")).alias("kept"))
