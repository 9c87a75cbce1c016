"""Clusters of vectors around centroids, exact in integers.

Vectors and centroids are compared by their Walsh-Hadamard coefficients, whose
squared differences sum to the squared distance times the number of components.
Coefficients are taken coarse to fine. The sum so far never exceeds the final
one, so a centroid whose sum has passed the whole distance of another is
strictly worse and drops out; those that are left are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.session import new_run_dir

#: Below this, the squared coefficient differences of 64 scaled components sum to a 64-bit integer.
LARGEST = 2**24
#: Pairs of a vector and a centroid compared at once.
PAIRS = 250_000
#: Coefficients by which the first centroid to be compared in full is chosen.
FIRST = 4


def coefficients(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of integer rows, from the coarsest coefficient to the finest.

    The number of columns is a power of two. Transforming twice gives the rows times
    that number, in the order of the transform.
    """
    count, size = rows.shape
    step = size // 2
    while step:
        halves = rows.reshape(count, -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(count, size)
        step //= 2
    return rows[:, coarse_first(size)]


def coarse_first(size: int) -> np.ndarray:
    """Places of coefficients in order of the scale they compare: halves, then quarters, and so on."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([order * 2, order * 2 + 1])
    return order


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector, all given by their coefficients.

    Of equally near centroids the one with the smallest number counts.
    """
    size = vectors.shape[1]
    so_far = _squares(vectors[:, None, :FIRST] - centroids[None, :, :FIRST])
    leader = so_far.argmin(axis=1)
    known = _squares(vectors - centroids[leader])
    row, centroid = np.nonzero(so_far <= known[:, None])
    sums, done = so_far[row, centroid], min(FIRST, size)
    while done < size:
        upto = min(2 * done, size)
        sums = sums + _squares(vectors[row, done:upto] - centroids[centroid, done:upto])
        near = sums <= known[row]
        row, centroid, sums, done = row[near], centroid[near], sums[near], upto
    full = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    full[row, centroid] = sums
    nearest = full.argmin(axis=1)
    return nearest, full[np.arange(len(vectors)), nearest] // size


def _squares(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of vectors with their coefficients, centroids and distances."""
    rows, size = max(1, PAIRS // len(centroids)), centroids.shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            vectors = part.column("coefficients").flatten().to_numpy().reshape(-1, size)
            yield part, vectors, *nearest_centroids(vectors, centroids)


def cluster_vectors(
    rows: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: str = "3",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign each vector to the nearest of some centroids after ``rounds`` of moving them.

    Components x become integers floor(``scale`` * x). Centroids start as the vectors
    whose id has the smallest sha256 after ``seed`` and a colon, in that order. Each round
    moves every centroid that has vectors to their mean, rounded down in each component;
    the others stay where they are.

    Returns per vector its id, ``cluster``, ``distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over all)
    and ``centroid``. Vectors that are null, of another length, or hold a null, a
    non-finite or a scaled component of 2**24 or more are left out. Rows with equal ids
    all take part; those without an id do too but start no centroid unless ids run out.
    With fewer vectors than clusters there are fewer centroids, and with none no rows. A
    sum of distances that no 64-bit integer holds is given as the largest one.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the number of components must be a power of two")
    spark = rows.sparkSession
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    within = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < F.lit(float(LARGEST)), F.lit(False)) & ~F.isnan(x))
    usable = rows.where((F.size(vector_col) == size) & within).select(F.col(id_col).alias("id"), scaled.alias("whole"))
    kept = T.StructType([T.StructField("id", rows.schema[id_col].dataType), T.StructField("coefficients", T.ArrayType(T.LongType()))])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = coefficients(batch.column("whole").flatten().to_numpy().reshape(-1, size))
            bounds = np.arange(0, found.size + 1, size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(bounds, found.ravel())], kept.names)

    path = new_run_dir(spark, "clusters")
    usable.mapInArrow(transform, kept).write.parquet(path)
    vectors = spark.read.parquet(path)
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = vectors.orderBy(first.asc_nulls_last(), "coefficients").limit(clusters).collect()
    if not starts:
        return _labelled(vectors.limit(0), np.zeros((0, size), np.int64), {}, id_col)
    centroids = np.array([row.coefficients for row in starts], np.int64)
    for _ in range(rounds):
        # Coefficients of the rounded means: back to components, rounded down, and forth again.
        for number, (count, sums, _) in _totals(vectors, centroids).items():
            mean = np.array([value // (size * count) for value in _components(sums)], np.int64)
            centroids[number] = coefficients(mean[None])[0]
    return _labelled(vectors, centroids, _totals(vectors, centroids), id_col)


def _components(found: list[int]) -> list[int]:
    """The components behind coefficients, times their number."""
    natural = np.empty(len(found), object)
    natural[coarse_first(len(found))] = found
    back = coefficients(natural[None])[0]
    components = np.empty(len(found), object)
    components[coarse_first(len(found))] = back
    return list(components)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int], int]]:
    """Of each centroid with vectors: how many, the sums of their coefficients, and of their distances."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 2), object)
        for _, vectors, number, distance in _assigned(batches, centroids):
            for i in np.unique(number):
                mine = number == i
                sums[i] += np.array([*vectors[mine].sum(axis=0), int(mine.sum()), distance[mine].sum()], object)
        used = np.flatnonzero(sums[:, size])
        columns = [np.repeat(used, size + 2), np.tile(np.arange(size + 2), len(used))]
        total = pa.array([int(x) for x in sums[used].ravel()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), total], ["cluster", "place", "total"])

    parts = vectors.mapInArrow(add, "cluster long, place long, total decimal(38,0)")
    # As many rows as there are centroids and components, however many vectors.
    found: dict[int, dict[int, int]] = {}
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        found.setdefault(row.cluster, {})[row.place] = int(row.total)
    return {c: (v[size], [v[i] for i in range(size)], v[size + 1]) for c, v in found.items()}


def _labelled(vectors: DataFrame, centroids: np.ndarray, totals: dict, id_col: str) -> DataFrame:
    """Every vector with its centroid and the sums of distances."""
    schema = T.StructType([vectors.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in _assigned(batches, centroids):
            columns = [part.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    largest = np.iinfo(np.int64).max
    whole = min(largest, sum(distance for _, _, distance in totals.values()))
    about = []
    for number, (_, _, distance) in totals.items():
        components = [value // centroids.shape[1] for value in _components(list(map(int, centroids[number])))]
        about.append((number, min(largest, distance), whole, components))
    clusters = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    labelled = vectors.mapInArrow(label, schema).join(F.broadcast(clusters), "cluster")
    return labelled.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
