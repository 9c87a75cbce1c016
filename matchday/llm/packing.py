"""Training sequences by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one for each set bit of what is left,
long ones first. A piece is a sequence of its own, so no sequence crosses
documents and none needs padding. Sequences of one length form a bucket, from
which a trainer draws batches of equal shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.ragged import run_starts, text_slices
from matchday.llm.vocabularies import word_ids

#: Bytes of text tokenised at once.
SLICE_BYTES = 2_000_000


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs into powers of two up to ``longest``: run, start in it and length of each piece."""
    whole = lengths // longest
    rest = lengths % longest
    bits = 1 << np.arange(longest.bit_length() - 2, -1, -1)
    counts = np.column_stack([whole, (rest[:, None] & bits) > 0]).astype(np.int64)
    sizes = np.broadcast_to(np.concatenate([[longest], bits]), counts.shape)
    run = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    length = np.repeat(sizes.ravel(), counts.ravel())
    ends = np.cumsum(length)
    return run, ends - length - run_starts(lengths)[run], length


def power_of_two_sequences(
    docs: DataFrame,
    vocabulary: bytes,
    end_id: int,
    longest: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every text and cut it into sequences of power-of-two lengths.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length`` (also the bucket), ``doc_tokens`` (all its ids with the end
    id), ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` (unique) and
    ``offset`` (0, as a piece fills its sequence). A null or empty text is the end
    id alone. Rows with equal or null ids are packed separately, other columns are
    ignored, and an empty table gives no sequences.
    """
    if longest < 2 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = [
        T.StructField(id_col, docs.schema[id_col].dataType),
        *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens")),
        T.StructField("ids", T.BinaryType()),
    ]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared)
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                ids, counts = words.encode(part.column(text_col))
                full = np.insert(ids, run_starts(counts)[1:], end_id).astype("<u4")
                counts = counts + 1
                run, start, length = binary_pieces(counts, longest)
                bounds = run_starts(length) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(full)])
                columns = [part.column(id_col).take(pa.array(run)), start, length, counts[run], data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [f.name for f in fields])

    pieces = docs.select(id_col, text_col).mapInArrow(cut, T.StructType(fields))
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, each holding rows of one shape."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
