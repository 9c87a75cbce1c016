"""Nearest vectors by an inverted multi-index.

The two halves of every vector are quantised separately, which divides the space
into as many cells as there are pairs of centroids. A query visits the cells in
order of their summed nearness, found with a heap over the two sorted lists,
until they hold a set share of all vectors; what lies there is ranked by the true
inner product.

A large group of copies must not use up that share, nor the centroids, at the cost of
all other vectors. So equal vectors count once and a crowded cell counts as a few usual
ones, though all its vectors are compared, and centroids are fitted without near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.labelled import sampled
from matchday.llm.vectors import comparable, matrix, one_per_id

#: Centroids of each half, vectors they are fitted to, and the share of all vectors that a query visits.
CENTROIDS, SAMPLE, VISITED = 64, 20_000, 0.5
#: Usual cells that one cell counts for at most, and the squared distance of near copies as a share of their squared lengths.
CROWDED, NEAR = 4, 0.1
#: Vectors, and queries, compared in one task.
BLOCK = 8192


def without_near_copies(vectors: np.ndarray) -> np.ndarray:
    """The first vector of each group of near copies, or all distinct ones where fewer than ``CENTROIDS`` are left."""
    squares = (vectors**2).sum(axis=1)
    kept = np.zeros(0, np.int64)
    for start in range(0, len(vectors), 1024):
        block = np.arange(start, min(start + 1024, len(vectors)))
        near = lambda a, b: 2 * vectors[a] @ vectors[b].T >= (1 - NEAR) * (squares[a][:, None] + squares[b][None, :])
        block = block[~near(block, kept).any(axis=1)]
        kept = np.append(kept, block[~np.tril(near(block, block), -1).any(axis=1)])
    return vectors[kept] if len(kept) >= CENTROIDS else np.unique(vectors, axis=0)


def stop_weights(distinct: np.ndarray) -> np.ndarray:
    """What each cell counts towards the share to visit, from its number of distinct vectors."""
    return np.minimum(distinct, int(np.ceil(CROWDED * np.median(distinct[distinct > 0]))))


def fit_centroids(half: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Centroids of half vectors by k-means from a fixed start."""
    random = np.random.default_rng(0)
    centres = half[random.choice(len(half), min(CENTROIDS, len(half)), replace=False)]
    for _ in range(rounds):
        nearest = nearest_centroid(half, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in half.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centroid(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (half @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, weights: np.ndarray, enough: int) -> np.ndarray:
    """Cells in order of falling summed nearness until their weights reach ``enough``, as a table of flags."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    near, also = first[rows].tolist(), second[columns].tolist()
    sizes = weights[np.ix_(rows, columns)].tolist()
    visited = np.zeros(weights.shape, bool)
    heap, reached = [(-near[0] - also[0], 0, 0)], 0
    while heap and reached < enough:
        _, i, j = heappop(heap)
        visited[rows[i], columns[j]] = True
        reached += sizes[i][j]
        if j + 1 < len(also):
            heappush(heap, (-near[i] - also[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heappush(heap, (-near[i + 1] - also[0], i + 1, 0))
    return visited


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, open_to: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` largest inner products of each query with the vectors open to it: query place, vector place, score."""
    scores = np.where(open_to & (query_ids[:, None] != ids[None, :]), queries @ vectors.T, -np.inf)
    if scores.shape[1] > most:
        bar = np.partition(scores, -most, axis=1)[:, -most]
    else:
        bar = np.full(len(scores), -np.inf)
    # Sums differ in the last digits by the shape of the product, so near ties are computed again row by row.
    query, vector = np.nonzero((scores >= (bar - 1e-9 * (1 + np.abs(np.nan_to_num(bar, neginf=0))))[:, None]) & np.isfinite(scores))
    exact = (queries[query] * vectors[vector]).sum(axis=1)
    order = np.lexsort([ids[vector], -exact, query])
    query, vector, exact = query[order], vector[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < most], vector[place < most], exact[place < most]


def nearest_vectors(rows: DataFrame, queries: Column, most: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", visited: float = VISITED) -> DataFrame:
    """The ``most`` vectors with the largest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, the id and ``score`` in double precision, ties to
    the smaller id. A query is compared with every other vector of the cells it
    visits, which hold the share ``visited`` of all; 1 compares every vector and gives the
    exact result. Vectors that are null, zero, of an unusual length or not finite take no
    part, nor do null ids; repeated rows are one vector. The codebooks are fitted to
    at most ``SAMPLE`` vectors; every vector is indexed.
    """
    spark = rows.sparkSession
    usable = comparable(one_per_id(rows, id_col, vector_col))
    sample = matrix(sampled(usable, "id", SAMPLE).toArrow()["vector"])
    kind, vector_kind = usable.schema["id"].dataType.simpleString(), usable.schema["vector"].dataType.simpleString()
    result = f"query_id {kind}, best array<struct<score:double,id:{kind}>>"
    if len(sample) < 2:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    sample = without_near_copies(sample)
    middle = sample.shape[1] // 2 or 1
    books = fit_centroids(sample[:, :middle]), fit_centroids(sample[:, middle:]) if sample.shape[1] > 1 else np.zeros((1, 0))
    shape = len(books[0]), len(books[1])
    shared = spark.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = matrix(batch.column("vector"))
                cells = [nearest_centroid(half, book).astype(np.int32) for half, book in zip((table[:, :middle], table[:, middle:]), shared.value, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)], ["id", "vector", "row", "column"])

    indexed = usable.mapInArrow(assign, f"id {kind}, vector {vector_kind}, row int, column int")
    counts, distinct = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    equal = indexed.groupBy("row", "column", F.xxhash64("vector").alias("same")).count()
    for cell in equal.groupBy("row", "column").agg(F.sum("count").alias("all"), F.count(F.lit(1)).alias("distinct")).collect():  # a row for each cell at most
        counts[cell.row, cell.column], distinct[cell.row, cell.column] = cell["all"], cell["distinct"]
    weights = stop_weights(distinct)
    enough = int(np.ceil(visited * weights.sum())) + most

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = matrix(batch.column("vector"))
            for i, query in enumerate(table):
                near = query[:middle] @ shared.value[0].T, query[middle:] @ shared.value[1].T
                flags = visited_cells(*near, weights, enough)
                at = np.flatnonzero(flags.any(axis=1))
                open_columns = pa.array([np.packbits(flags[r]).tobytes() for r in at], pa.binary())
                same = np.full(len(at), i)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(same), batch.column("vector").take(same), pa.array(at.astype(np.int32)), open_columns], ["query_id", "query", "row", "open"])

    parts = spark.createDataFrame([(r, int(-(-n // BLOCK)) or 1) for r, n in enumerate(counts.sum(axis=1))], "row int, parts int")
    asked = usable.withColumnRenamed(id_col, "id").where(queries)
    groups = int(-(-asked.count() // BLOCK)) or 1
    visits = asked.mapInArrow(traverse, f"query_id {kind}, query {vector_kind}, row int, open binary").join(F.broadcast(parts), "row")
    visits = visits.withColumns({"part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "asked": F.pmod(F.xxhash64("query_id"), F.lit(groups))})
    held = indexed.join(F.broadcast(parts), "row").withColumns({"part": F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), "asked": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))})

    def compare(asking: pa.Table, stored: pa.Table) -> pa.Table:
        names = ["query_id", "best"]
        if not asking.num_rows or not stored.num_rows:
            return pa.table([pa.array([], asking["query_id"].type), pa.array([], best_type)], names)
        flags = np.unpackbits(np.frombuffer(b"".join(asking["open"].to_pylist()), np.uint8).reshape(asking.num_rows, -1), axis=1).astype(bool)
        ids, query_ids = stored["id"].to_numpy(), asking["query_id"].to_numpy()
        query, vector, score = best_of(matrix(asking["query"]), query_ids, matrix(stored["vector"]), ids, flags[:, stored["column"].to_numpy()], most)
        best = pa.StructArray.from_arrays([pa.array(score), pa.array(ids[vector])], ["score", "id"])
        found, counted = np.unique(query, return_counts=True)
        offsets = np.concatenate([[0], np.cumsum(counted)]).astype(np.int32)
        return pa.table([pa.array(query_ids[found]), pa.ListArray.from_arrays(offsets, best)], names)

    best_type = pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())]))
    keys = ["row", "part", "asked"]
    near = visits.select(*keys, "query_id", "query", "open").groupBy(*keys).cogroup(held.select(*keys, "id", "vector", "column").groupBy(*keys)).applyInArrow(compare, result)
    ordered = F.array_sort(F.flatten(F.collect_list("best")), lambda a, b: F.when(a.score > b.score, -1).when(a.score < b.score, 1).when(a.id < b.id, -1).otherwise(1))
    top = near.groupBy("query_id").agg(F.slice(ordered, 1, most).alias("best"))
    return top.select("query_id", F.posexplode("best").alias("place", "found")).select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(id_col), "found.score")
