"""Token files with directly addressable codes.

An id is split into bytes, lowest first. Level 0 holds the lowest byte of every
id; a bitmap says which ids go on, and level 1 holds the next byte of just
those, and so forth. Frequent small ids take one byte, and a directory of bit
counts finds the place of any id on the next level, so that a single token is
read without decoding its neighbours.

A file set is a Parquet table of segments, each holding the tokens of
consecutive documents. Parquet lets every store that Spark can reach hold it,
and a write is complete only when all its tasks are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.ragged import run_starts, text_slices
from matchday.llm.vocabularies import word_ids

#: Bits between two entries of a rank directory.
RANK_BITS = 512
#: Bytes of text in a segment; a longer document has a segment of its own.
SEGMENT_BYTES = 4_000_000


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of ids: ``codes``, ``more`` (a bitmap) and ``ranks`` (set bits before each block)."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        going_on = rest > 0xFF
        bits = np.packbits(going_on, bitorder="little")
        padded = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, np.uint8)
        padded[: len(rest)] = going_on
        ranks = run_starts(padded.reshape(-1, RANK_BITS).sum(axis=1, dtype=np.int64))
        levels.append({"codes": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        rest = rest[going_on] >> 8
        if not len(rest):
            return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        higher, codes = ids, np.frombuffer(level["codes"], np.uint8)
        ids = codes.astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(codes), bitorder="little").view(bool)
        ids[more] |= higher << 8
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place`` of a segment, read from one byte, bit and directory entry a level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["codes"][place] << (8 * depth)
        if not level["more"][place // 8] >> (place % 8) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
        bits = int.from_bytes(level["more"][block * RANK_BITS // 8 : place // 8 + 1], "little")
        place = before + (bits & ((1 << (place - block * RANK_BITS)) - 1)).bit_count()
    return value


#: Tokens in a stretch by which wanted positions find their segment.
STRETCH = 1_000_000

LEVELS = "array<struct<codes:binary,more:binary,ranks:binary>>"


def write_token_files(
    docs: DataFrame, vocabulary: bytes, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenise every text and write the ids to ``path`` in ascending order of ``id_col``.

    ``end_id`` closes each document; a null or empty text is that id alone. Null
    document ids come first and repeated ones are ordered by their text. Other
    columns are ignored. An empty table gives an empty file set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = T._parse_datatype_string(f"part int, segment int, first_token long, n_tokens long, counts array<long>, levels {LEVELS}")
    schema = T.StructType([*key.fields[:4], T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)), *key.fields[4:]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, segment, before = word_ids(shared), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows in text_slices(batch, text_col, SEGMENT_BYTES):
                ids, counts = words.encode(rows.column(text_col))
                levels = encode_levels(np.insert(ids, run_starts(counts)[1:], end_id))
                total = len(ids) + len(counts)
                row = {"part": part, "segment": segment, "first_token": before, "n_tokens": total}
                row |= {"doc_ids": rows.column(id_col).to_pylist(), "counts": (counts + 1).tolist(), "levels": levels}
                yield pa.RecordBatch.from_pylist([row], schema=arrow)
                segment, before = segment + 1, before + total

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    order = [F.col(id_col), F.xxhash64(text_col)]
    ordered = docs.select(id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, schema).write.parquet(path)


def _with_part_starts(segments: DataFrame) -> DataFrame:
    """Segments with ``part_start``, the ids of all written partitions before theirs."""
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per written partition, so this window stays small however large the files are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select(F.col("part"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    return segments.join(F.broadcast(firsts), "part")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers with the end id.
    """
    segments = spark.read.parquet(path)
    placed = _with_part_starts(segments)
    kind = segments.schema["doc_ids"].dataType.elementType
    names = ["start", "n_tokens"]
    schema = T.StructType([T.StructField("doc_id", kind), *(T.StructField(n, T.LongType()) for n in names), T.StructField("ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = decode_levels(row.column("levels")[0].as_py()).astype("<u4")
                counts = row.column("counts").flatten().to_numpy()
                bounds = run_starts(counts)
                data = [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]
                blobs = pa.Array.from_buffers(pa.large_binary(), len(counts), data).cast(pa.binary())
                first = row.column("first_token")[0].as_py() + row.column("part_start")[0].as_py()
                columns = [row.column("doc_ids").flatten(), pa.array(bounds[:-1] + first), pa.array(counts), blobs]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return placed.select("first_token", "part_start", "doc_ids", "counts", "levels").mapInArrow(decode, schema)


def read_tokens_at(spark: SparkSession, path: str, positions: DataFrame, position_col: str = "position") -> DataFrame:
    """The single ids at wanted positions of a file set: ``position`` (from 0) and ``token``.

    Each id is read from its segment without decoding any other. Every position gives
    one row however often it is wanted; null ones and those outside the files give none.
    """
    segments = spark.read.parquet(path)
    first = F.col("part_start") + F.col("first_token")
    spans = _with_part_starts(segments.select("part", "segment", "first_token", "n_tokens")).select(
        "part", "segment", first.alias("first"), (first + F.col("n_tokens")).alias("end")
    )
    stretches = F.sequence(F.floor(F.col("first") / STRETCH), F.floor((F.col("end") - 1) / STRETCH))
    wanted = positions.select(F.col(position_col).cast("long").alias("position")).distinct()
    found = wanted.withColumn("stretch", F.floor(F.col("position") / STRETCH)).join(
        spans.withColumn("stretch", F.explode(stretches)), "stretch"
    )
    # A segment has at most as many distinct positions as ids, so these lists are bounded.
    inside = found.where("position >= first and position < end").groupBy("part", "segment", "first")
    reads = inside.agg(F.collect_list("position").alias("positions")).join(segments.select("part", "segment", "levels"), ["part", "segment"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                levels, first = row.column("levels")[0].as_py(), row.column("first")[0].as_py()
                places = row.column("positions").flatten()
                tokens = [token_at(levels, place - first) for place in places.to_pylist()]
                yield pa.RecordBatch.from_arrays([places, pa.array(tokens, pa.int64())], ["position", "token"])

    return reads.select("first", "positions", "levels").mapInArrow(look_up, "position long, token long")
