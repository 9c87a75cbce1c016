"""Passages that occur more than once, by bucket-pointer refinement of suffixes.

Every offset starts in the bucket of its first byte. A bucket is refined by the
buckets that later offsets are in: the bucket for twice the length is named by that
of the offset and that of the offset one length on, and these new names serve the
next step in turn. Names depend on the bytes alone, so all documents share them
without being sorted together, and overlapping names give the bucket for any length.

Not all offsets travel. The smallest short bucket in each passage is its anchor,
equal passages have it at the same place, and passages that start close together
under one anchor are compared as one group: first by the bytes they have in common (the
core), and by all bytes they cover (the hull). Only where a repeated core has
different hulls around it are its passages compared one by one.

Passages are counted in bytes or in words. Words take the place of bytes in all of the above.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.ragged import run_starts, text_bytes, text_slices
from matchday.session import shared_dir

#: Bytes of text compared with the rest at once; a longer document is compared alone.
SLICE_BYTES = 4_000_000

NOTHING, REPEATED, SHOWN, ASKED = range(4)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The name of a bucket refined by another."""
    name = first * np.uint64(0x9E3779B97F4A7C15)
    name += second
    name ^= name >> np.uint64(32)
    name *= np.uint64(0xD6E8FEB86659FD93)
    name ^= name >> np.uint64(29)
    return name


def name_lengths(length: int) -> tuple[int, int, int]:
    """Lengths of an anchor and of the names kept, and offsets compared as one group, for passages of ``length``.

    A name must fit into what a group has in common, and two must cover all that it spans.
    """
    group = max(1, length * 4 // 25)
    most = length - group + 1
    power = 1 << (most.bit_length() - 1)
    return max(1, power // 8), power if 2 * power >= length + group - 1 else most, group


def byte_names() -> np.ndarray:
    """A name for each value of a byte."""
    return np.random.default_rng(0).integers(0, 2**63, 256, np.int64).astype(np.uint64)


def word_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Offset of each word, with the space after it, and the total at the end.

    Words lie between spaces. In Chinese, Japanese, Thai, Lao, Burmese and Khmer, which
    are written without spaces, each character is one.
    """
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    if (raw >= 0xE0).any():
        after = np.append(raw[1:], np.uint8(0))
        begins |= (raw >= 0xE3) & (raw <= 0xE9)
        begins |= (raw == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
        begins |= (raw == 0xE1) & np.isin(after, [0x80, 0x81, 0x82, 0x9E, 0x9F])
        begins |= (raw == 0xF0) & (after >= 0xA0)
    begins[bounds[:-1][bounds[:-1] < len(raw)]] = True
    return np.append(np.flatnonzero(begins), len(raw))


def word_names(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each word by all its bytes, whatever space follows."""
    if not len(raw):
        return np.zeros(0, np.uint64)
    values = byte_names()
    values[[9, 10, 11, 12, 13, 32]] = 0
    sizes = np.diff(starts)
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.add.reduceat(values[raw] * powers[np.arange(len(raw)) - np.repeat(starts[:-1], sizes)], starts[:-1])
    return _joined(sums, sums >> np.uint64(32))


def symbols(texts: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Names of all bytes or words of some texts, and the offsets between the texts."""
    raw, bounds = text_bytes(texts)
    if not words:
        return byte_names()[raw], bounds
    starts = word_starts(raw, bounds)
    return word_names(raw, starts), np.searchsorted(starts, bounds)


def bucket_names(names: np.ndarray, anchor: int, named: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the buckets of ``anchor`` and of ``named`` symbols from each offset."""
    length, short = 1, names
    while length < named:
        step = min(length, named - length)
        names = _joined(names[:-step], names[step:])
        length += step
        if length == anchor:
            short = names
    return short, names


def anchors(names: np.ndarray, width: int) -> np.ndarray:
    """Offset of the smallest name among ``width`` from each offset on, the first one if it recurs."""
    bits = np.uint64(int(len(names)).bit_length())
    keyed = ((names >> bits) << bits) | np.arange(len(names), dtype=np.uint64)
    grid = np.full(-(-len(names) // width) * width, np.iinfo(np.uint64).max)
    grid[: len(names)] = keyed
    grid = grid.reshape(-1, width)
    upto = np.minimum.accumulate(grid, axis=1).ravel()
    onward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(names) - width + 1
    return (np.minimum(onward[:count], upto[width - 1 : width - 1 + count]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


@dataclass
class Groups:
    """Passages of some texts in groups: first and last offset, and the names of core and hull in order."""

    first: np.ndarray
    last: np.ndarray
    entry: np.ndarray  #: place of each group in the arrays below
    core: np.ndarray
    hull: np.ndarray
    count: np.ndarray
    names: np.ndarray


def passage_groups(single: np.ndarray, bounds: np.ndarray, length: int) -> Groups:
    """Group all passages of ``length`` symbols, given by their names, that lie within one text."""
    short_length, named, size = name_lengths(length)
    none = np.zeros(0, np.int64)
    starts, ends = bounds[:-1], bounds[1:]
    long = ends - starts >= length
    if not long.any():
        return Groups(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none, none.astype(np.uint64))
    short, names = bucket_names(single, short_length, named)
    anchor = anchors(short, length - short_length + 1)
    inside = np.zeros(len(anchor) + 1, np.int8)
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    part = (anchor - np.arange(len(anchor))) // size
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (inside[1:] != inside[:-1])
    change[starts[long]] = True
    edges = np.flatnonzero(change)
    first, last = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]] - 1

    latest = anchor[first] - part[first] * size
    earliest = latest - size + 1
    # The distance to the anchor is part of the name: two groups of one place must not pass for a repeat.
    core = _joined(_joined(names[latest], names[earliest + length - named]), part[first].astype(np.uint64))
    text = np.searchsorted(bounds, first, "right") - 1
    low, high = np.maximum(earliest, bounds[text]), np.minimum(latest + length, bounds[text + 1])
    hull = _joined(_joined(names[low], names[high - named]), ((low - earliest) * size + latest + length - high).astype(np.uint64))
    order = np.lexsort([hull, core])
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(core[order]) != 0) | (np.diff(hull[order]) != 0)
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(fresh) - 1
    return Groups(first, last, entry, core[order][fresh], hull[order][fresh], np.bincount(entry), names)


def judge_groups(core: np.ndarray, hull: np.ndarray, count: np.ndarray) -> np.ndarray:
    """What is known of each group from all groups with its core.

    ``NOTHING`` is repeated in a group whose core is unique. With one hull all passages are
    ``REPEATED``. Among several hulls one group of each repeated hull is ``SHOWN`` to the
    others, and one whose hull is unique is ``ASKED`` about, passage by passage.
    """
    order = np.lexsort([hull, core])
    core, hull, count = core[order], hull[order], count[order]
    new_core = np.append(True, core[1:] != core[:-1])
    new_hull = new_core | np.append(True, hull[1:] != hull[:-1])
    by_core, by_hull = np.cumsum(new_core) - 1, np.cumsum(new_hull) - 1
    hulls, total = np.bincount(by_core, new_hull)[by_core], np.bincount(by_core, count)[by_core]
    repeated = np.bincount(by_hull, count)[by_hull] > 1
    known = np.where(repeated, np.where(new_hull & (hulls > 1), SHOWN, REPEATED), np.where(total > 1, ASKED, NOTHING))
    out = np.empty(len(order), np.uint8)
    out[order] = known
    return out


def _messages(block: int, names: np.ndarray, others: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted names of a block as one row for each range of names that it has."""
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    firsts = np.flatnonzero(np.append(True, np.diff(bucket) != 0)) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(firsts[1:], len(bucket))[: len(firsts)]
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(firsts, ends, strict=True)], pa.binary())
    columns = [pa.array(bucket[firsts].astype(np.int32)), pa.array(np.full(len(firsts), block)), cut(names), cut(others), cut(np.minimum(counts, 2).astype(np.uint8))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "block", "names", "others", "counts"])


MESSAGE = "bucket int, block long, names binary, others binary, counts binary"


def _answers(table: pa.Table) -> pa.Table:
    """Judge all names of one range together and answer each block in its own order."""
    read = lambda column, kind: np.frombuffer(b"".join(table[column].to_pylist()), kind)
    names, counts = read("names", np.uint64), read("counts", np.uint8)
    others = read("others", np.uint64)
    codes = judge_groups(names, others if len(others) else np.zeros(len(names), np.uint64), counts)
    bounds = run_starts(np.array([len(c) for c in table["counts"].to_pylist()]))
    answer = [codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "codes": pa.array(answer, pa.binary())})


def _answered(messages: DataFrame, name: str) -> DataFrame:
    """All answers to a block, in order of its names, as one binary column."""
    answers = messages.groupBy("bucket").applyInArrow(_answers, "block long, bucket int, codes binary")
    ordered = F.array_sort(F.collect_list(F.struct("bucket", "codes")))
    return answers.groupBy("block").agg(F.transform(ordered, lambda x: x.codes).alias(name))


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column[0].as_py() or []), np.uint8)


def _rows(block: pa.Array) -> pa.RecordBatch:
    return pa.ipc.open_stream(block[0].as_buffer()).read_next_batch()


def without_repeated_passages(docs: DataFrame, length: int = 400, text_col: str = "text", as_text: bool = True, words: bool = False) -> DataFrame:
    """Remove each byte that lies in a passage of ``length`` bytes, or ``words``, that also starts elsewhere.

    Passages are judged on the UTF-8 bytes of the given texts, within one document each,
    and all their occurrences go, overlapping ones and those within one document
    too. All rows and columns are kept, with what is left in ``text_col``: as text
    without characters that were cut through, or as bytes if ``as_text`` is false. The
    columns ``n_bytes``, ``n_removed`` and ``n_spans`` (unbroken removed runs) are added or
    replaced. A null text counts as empty, and a text under ``length`` stays whole. Words
    are compared without the space between them, and go with the space that follows.
    """
    if length < 1:
        raise ValueError("passages must have at least one of the bytes or words they are counted in")
    _, named, _ = name_lengths(length)
    spark = docs.sparkSession
    shared_dir(spark)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("n_bytes", "n_removed", "n_spans")
    fields = [f if f.name != text_col else T.StructField(text_col, T.StringType() if as_text else T.BinaryType()) for f in docs.schema.fields]
    schema = T.StructType([*fields, *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "rows"])
                number += 1

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = passage_groups(*symbols(_rows(batch.column("rows").slice(i, 1)).column(text_col), words), length)
                yield _messages(batch.column("block")[i].as_py(), found.core, found.hull, found.count, buckets)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Messages about single passages (``state`` null), and what is known of each block so far."""
        for batch in batches:
            for i in range(batch.num_rows):
                row, block = batch.slice(i, 1), batch.column("block")[i].as_py()
                found = passage_groups(*symbols(_rows(row.column("rows")).column(text_col), words), length)
                code = _codes(row.column("codes"))[found.entry]
                _, one = np.unique(found.entry, return_index=True)
                show = np.zeros(len(code), bool)
                show[one] = code[one] == SHOWN
                take = np.flatnonzero(show | (code == ASKED))
                sizes = found.last[take] - found.first[take] + 1
                offsets = np.repeat(found.first[take] - run_starts(sizes)[:-1], sizes) + np.arange(sizes.sum())
                passages = _joined(found.names[offsets], found.names[offsets + length - named])
                names, place, counts = np.unique(passages, return_inverse=True, return_counts=True)
                # A shown group stands for at least two.
                counts[place[np.repeat(code[take] == SHOWN, sizes)]] = 2
                asked = np.repeat(code[take] == ASKED, sizes)
                sure = (code == REPEATED) | (code == SHOWN)
                state = [found.first[sure], found.last[sure], offsets[asked], place[asked]]
                message = _messages(block, names, np.zeros(0, np.uint64), counts, buckets)
                yield pa.RecordBatch.from_arrays([*message.columns, pa.nulls(message.num_rows, states)], [*message.schema.names, "state"])
                known = pa.array([state], states)
                yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([block]), *(pa.nulls(1, pa.binary()) for _ in range(3)), known], [*message.schema.names, "state"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                rows = _rows(row.column("rows"))
                raw, bounds = text_bytes(rows.column(text_col))
                first, last, asked, place = (np.array(x, np.int64) for x in row.column("state")[0].as_py())
                again = asked[_codes(row.column("singles"))[place] != NOTHING] if len(asked) else asked
                starts = word_starts(raw, bounds) if words else None
                depth = np.zeros(len(starts) if words else len(raw) + 1, np.int64)
                np.add.at(depth, np.concatenate([first, again]), 1)
                np.add.at(depth, np.concatenate([last, again]) + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                if words:
                    gone = np.repeat(gone, np.diff(starts))
                sums = run_starts(gone)
                removed = sums[bounds[1:]] - sums[bounds[:-1]]
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = bounds[:-1][bounds[:-1] < len(raw)]
                begins[inner] = gone[inner]
                spans = np.diff(run_starts(begins)[bounds])
                left, sizes = raw[~gone].tobytes(), np.diff(bounds) - removed
                ends = run_starts(sizes)
                texts = [left[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                kept = pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string()) if as_text else pa.array(texts, pa.binary())
                columns = [kept if name == text_col else rows.column(name) for name in rows.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (np.diff(bounds), removed, spans))], schema.names)

    states = pa.list_(pa.list_(pa.int64()))
    blocks = docs.mapInArrow(pack, "block long, rows binary").checkpoint()
    codes = _answered(blocks.mapInArrow(group, MESSAGE), "codes")
    looked = blocks.join(codes, "block", "left").mapInArrow(single, f"{MESSAGE}, state array<array<long>>").checkpoint()
    singles = _answered(looked.where("bucket >= 0").drop("state"), "singles")
    known = looked.where("bucket < 0").select("block", "state").join(singles, "block", "left")
    return blocks.join(known, "block").mapInArrow(remove, schema)
