"""Texts that share most of their word n-grams, found by banded MinHash signatures.

Each distinct set of n-grams gets a MinHash signature, dealt over several bands. Sets
that agree on all of any band are candidates. All bands have one depth, the largest at
which a pair at the threshold is still found with the target recall. Candidates whose signatures agree are gathered in clusters,
and within these the true Jaccard similarity is computed for every pair. Large
buckets and clusters are dealt into blocks, and blocks return sums and the lowest
partner of each set, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.links import components, lowest_reachable, pair_blocks
from matchday.llm.ragged import run_starts, text_slices
from matchday.llm.text_features import word_sequence

#: Bands, the most hashes in each, and the share of pairs at the threshold that must meet in some band.
BANDS, DEPTH, RECALL = 16, 6, 0.999
#: Candidates stay if their signatures agree as at this many standard errors below the threshold.
MARGIN = 5.0
#: Sets compared in one task, by signature and by n-grams, and n-grams counted at once.
BUCKET, CLUSTER, COLUMNS = 2048, 256, 4096
SLICE_BYTES = 4_000_000


def matched_depth(least: float) -> int:
    """The most hashes in a band by which a pair of similarity ``least`` still meets with the target recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - least**depth) ** BANDS < RECALL:
        depth -= 1
    return depth


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each whole text as 32-bit hashes in ascending order, and the offsets between texts.

    Words are runs of letters and digits without regard to case. A text with fewer
    than ``n`` words has one n-gram of them all; one without words has none.
    """
    row, word = word_sequence(texts)
    totals = np.bincount(row, minlength=len(texts))
    ends = run_starts(totals)
    place = np.arange(len(word))
    padded, gram = np.append(word, np.zeros(n, np.uint64)), np.zeros(len(word), np.uint64)
    for k in range(n):
        inside = place + k < ends[1:][row]
        gram = _mixed(gram + np.where(inside, padded[k : k + len(word)], 0).astype(np.uint64) + np.uint64(k + 1))
    whole = place - ends[:-1][row] <= np.maximum(totals - n, 0)[row]
    keys = np.unique((row[whole].astype(np.uint64) << np.uint64(32)) | (gram[whole] >> np.uint64(32)))
    return keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))


def signatures(grams: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of each set; all ones for an empty set."""
    factors = np.random.default_rng(0).integers(1, 2**31, (2, count), np.int64).astype(np.uint32) * 2 + 1
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(bounds) - 1, count), 0xFFFFFFFF, np.uint32)
    mixed = grams ^ (grams >> np.uint32(15))
    for i in range(count if len(full) else 0):
        out[full, i] = np.minimum.reduceat((mixed * factors[0, i]) ^ factors[1, i], bounds[:-1][full])
    return out


def _near(table: pa.Table, least: float) -> pa.Table:
    """The lowest set that each set of a bucket resembles by signature, directly or through others."""
    table = table.sort_by("node")
    nodes, part = table["node"].to_numpy(), table["part"].to_numpy()
    marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(nodes), -1)
    apart = table["left"][0].as_py() != table["right"][0].as_py()
    needed = marks.shape[1] * (least - MARGIN * np.sqrt(least * (1 - least) / marks.shape[1]))
    firsts, seconds = [], []
    for start in range(0, len(nodes), 256):
        same = np.zeros((min(256, len(nodes) - start), len(nodes) - start), np.uint8)
        for column in marks.T:
            same += column[start : start + 256, None] == column[None, start:]
        found = np.triu(same >= needed, 1)
        if apart:
            found &= part[start : start + 256, None] != part[None, start:]
        first, second = np.nonzero(found)
        firsts.append(first + start)
        seconds.append(second + start)
    lowest = lowest_reachable(len(nodes), np.concatenate(firsts), np.concatenate(seconds))
    moved = lowest != np.arange(len(nodes))
    return pa.table({"a": nodes[moved], "b": nodes[lowest][moved]})


def _verified(table: pa.Table, least: float) -> pa.Table:
    """Weight of the partners of each set in a block by true similarity, and the lowest of its group."""
    table = table.sort_by("node")
    nodes, copies, part = table["node"].to_numpy(), table["copies"].to_numpy(), table["part"].to_numpy()
    sets = [np.frombuffer(grams, np.uint32) for grams in table["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[some], column[some] - start] = 1
        common += held @ held.T
    found = common >= least * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(found, False)
    if table["left"][0].as_py() != table["right"][0].as_py():
        found &= part[:, None] != part[None, :]
    links = found @ copies
    lowest = lowest_reachable(len(sets), *np.nonzero(np.triu(found)))
    some = links > 0
    return pa.table({"node": nodes[some], "links": links[some].astype(np.int64), "lowest": nodes[lowest][some]})


def near_duplicate_texts(docs: DataFrame, least: float = 0.8, n: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of word n-grams have a Jaccard similarity of at least ``least``.

    Returns one row for each row of ``docs``: the id, ``class_id`` (the smallest id among
    all texts reachable by links, itself included) and ``n_links`` (other rows linked
    directly, equal texts too). Null, empty and wordless texts link with nothing.
    Equal sets are compared once, so copies cost nothing more; null ids come last
    for ``class_id``. Other columns are ignored.
    """
    depth = matched_depth(least)
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("size", T.LongType()), *(T.StructField(c, T.BinaryType()) for c in ("grams", "marks")), T.StructField("bands", T.ArrayType(T.LongType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                grams, bounds = word_ngrams(part.column(text_col), n)
                found = signatures(grams, bounds, BANDS * depth)
                prefixes = np.zeros((part.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for level in found.reshape(-1, BANDS, depth).transpose(2, 0, 1):
                    prefixes = _mixed(prefixes + level)
                sets = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(bounds * 4), pa.py_buffer(grams)]).cast(pa.binary())
                marks = pa.array([m.tobytes() for m in (found >> np.uint32(3)).astype(np.uint8)], pa.binary())
                bands = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS, pa.array(prefixes.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(np.diff(bounds)), sets, marks, bands], schema.names)

    described = docs.select(id_col, text_col).mapInArrow(describe, schema).withColumn("node", F.xxhash64("size", "grams")).checkpoint()
    full = described.where("size > 0")
    one = full.groupBy("node").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    sets = full.select("node", "marks", "bands").dropDuplicates(["node"])
    bucketed = sets.select("node", "marks", F.explode("bands").alias("prefix"))
    resembling = pair_blocks(bucketed, ["prefix"], "node", BUCKET).groupBy("prefix", "left", "right").applyInArrow(lambda t: _near(t, least), "a long, b long")
    clusters = components(resembling)

    members = clusters.withColumnRenamed("id", "node").join(one.select("node", "copies"), "node")
    grams = full.select("node", "grams").join(clusters.select(F.col("id").alias("node")), "node", "left_semi").dropDuplicates(["node"])
    blocks = pair_blocks(members, ["component"], "node", CLUSTER).join(grams, "node")
    verified = blocks.groupBy("component", "left", "right").applyInArrow(lambda t: _verified(t, least), "node long, links long, lowest long").checkpoint()

    groups = components(verified.select(F.col("node").alias("a"), F.col("lowest").alias("b"))).withColumnRenamed("id", "node")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = one.join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = known.groupBy("component").agg(F.min("first").alias("class"))
    known = known.join(lowest, "component").select("node", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = described.select("id", F.when(F.col("size") > 0, F.col("node")).alias("node")).join(known, "node", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
