"""Which tokens of two vocabularies cover the same bytes of a text.

Every text is encoded by both vocabularies. Where tokens of both end at the same
byte, the text is cut into groups. Over long stretches tokens match one to one,
so their end arrays are equal at a constant shift between the places: comparing
ever longer slices at that shift jumps such a stretch in a few steps. Only
groups of unequal tokens are walked token by token, after which the shift is new.

The last tokens of a group are linked. Links are counted over all texts; the
counts of frequent pairs, of which there can only be so many, go to every task, and
links of rarer pairs are joined to theirs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.byte_tokens import ByteIds, read_ranks
from matchday.llm.ragged import run_starts, take_runs, text_bytes, text_slices
from matchday.session import new_run_dir

SLICE_BYTES = 1_000_000
#: Distinct words kept with their pieces; beyond it the table starts afresh, which costs time only.
KEPT_WORDS = 200_000
#: Pairs with more than this share of all links, one in so many, have their counts sent to every task.
FREQUENT_PAIRS = 250_000
#: How a space is written inside pieces.
SPACE = "▁"


class PieceIds:
    """Ids of texts by a ``sentencepiece`` model that puts a space before each text.

    If no piece of the model goes on across the start of white space, each word with
    the spaces before it is encoded on its own, and once however often it recurs.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        plain = [i for i in range(len(names)) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.by_word = not any(SPACE in names[i].lstrip(SPACE) for i in plain)
        self.space = names.index(SPACE) if SPACE in names else None
        tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.widths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.pool = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        found = self.model.encode([word[1:].decode() for word in words], num_threads=1)
        return [ids or [self.space] for ids in found]

    def _learn(self, words: list[bytes]) -> None:
        found = self._encode_words(words)
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words)), strict=True))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.pool = np.concatenate([self.pool, np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))])

    def encode(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that already start with a space, one after another, and how many each has."""
        if not self.by_word or self.space is None:
            texts = [raw[a:b].tobytes()[1:].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            found = self.model.encode(texts, num_threads=1)
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum())), counts
        blank = raw == 0x20
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[bounds[:-1]] = True
        starts = np.flatnonzero(starts)
        data = [None, pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)]
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), data).dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.codes) > KEPT_WORDS:
            self._forget()
        if fresh := [word for word in words if word not in self.codes]:
            self._learn(fresh)
        code = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        lengths = np.diff(self.starts)[code]
        return take_runs(self.pool, self.starts[code], lengths), np.diff(run_starts(lengths)[np.searchsorted(starts, bounds)])


def irregular_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Groups that are not one token on each side: first and last place in ``ends_a``, then in ``ends_b``.

    Both arrays ascend and have the same last value.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    bytes_a, bytes_b, width = ends_a.tobytes(), ends_b.tobytes(), ends_a.itemsize
    groups: list[int] = []
    i, j, last = 0, 0, len(a)
    while i < last:
        if a[i] == b[j]:
            # Double the compared slice while it is equal, then narrow down where the stretch ends.
            step = 1
            i, j = i + 1, j + 1
            while i < last and bytes_a[i * width : (i + step) * width] == bytes_b[j * width : (j + step) * width]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:
                step //= 2
                if i < last and bytes_a[i * width : (i + step) * width] == bytes_b[j * width : (j + step) * width]:
                    i, j = i + step, j + step
            i, j = min(i, last), min(j, len(b))
            continue
        first_a, first_b = i, j
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        groups += (first_a, i, first_b, j)
        i, j = i + 1, j + 1
    return np.array(groups, np.int64).reshape(-1, 4)


def closing_tokens(count: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``count`` tokens end a group, given the places of the groups with several tokens."""
    closing = np.ones(count, bool)
    inner = last - first
    closing[take_runs(np.arange(count), first, inner)] = False
    return closing


class GroupTexts:
    """Ids of groups as text: ids of one side joined by commas, sides by ``|`` and groups by ``;``."""

    def __init__(self, size: int) -> None:
        numbers = [str(i) for i in range(size)]
        self.size = size
        self.texts = np.array([n + mark for mark in ",|;" for n in numbers], object)

    def hashes(self, a: np.ndarray, b: np.ndarray, closing_a: np.ndarray, closing_b: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The sha256 of each text's groups, where ``bounds`` are offsets into the tokens of both sides together."""
        groups_a, groups_b = np.flatnonzero(closing_a) + 1, np.flatnonzero(closing_b) + 1
        group_of_a = np.cumsum(closing_a) - closing_a
        group_of_b = np.cumsum(closing_b) - closing_b
        parts = np.empty(len(a) + len(b), object)
        before = np.concatenate([[0], groups_b])
        parts[np.arange(len(a)) + before[group_of_a]] = self.texts[a + self.size * closing_a]
        parts[np.arange(len(b)) + groups_a[group_of_b]] = self.texts[b + 2 * self.size * closing_b]
        parts = parts.tolist()
        return [hashlib.sha256("".join(parts[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


class Aligner:
    """Both vocabularies, and the groups that they cut texts into."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.a, self.b = ByteIds(ranks), PieceIds(model)
        tokens = read_ranks(ranks)
        self.widths = np.zeros(max(tokens.values()) + 1, np.int64)
        self.widths[list(tokens.values())] = list(map(len, tokens))
        self.texts = GroupTexts(max(len(self.widths), len(self.b.widths)))

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Counts, hashed groups and links of every text."""
        raw, bounds = text_bytes(texts)
        sizes = np.diff(bounds)
        filled = sizes > 0
        # One space before every text that has one byte or more.
        spaced = np.insert(raw, bounds[:-1][filled], 0x20)
        ends = run_starts(sizes + filled)
        ids_b, n_b = self.b.encode(spaced, run_starts((sizes + filled)[filled])) if filled.any() else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        n_b = _spread(n_b, filled)
        same = self._same_bytes(ids_b, n_b, spaced, ends)
        ids_b = ids_b[np.repeat(same, n_b)]
        n_b = np.where(same, n_b, 0)
        every = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(spaced)])
        kept = pc.if_else(pa.array(same), every, pa.scalar("", pa.large_string()))
        ids_a, n_a = self.a.encode(kept)
        groups = irregular_groups(np.cumsum(self.widths[ids_a]), np.cumsum(self.b.widths[ids_b]))
        closing_a = closing_tokens(len(ids_a), groups[:, 0], groups[:, 1])
        closing_b = closing_tokens(len(ids_b), groups[:, 2], groups[:, 3])
        n_groups = np.diff(run_starts(closing_a)[run_starts(n_a)])
        hashes = self.texts.hashes(ids_a.astype(np.int64), ids_b.astype(np.int64), closing_a, closing_b, run_starts(n_a + n_b))
        links = ids_a[closing_a].astype(np.int64) * len(self.b.widths) + ids_b[closing_b]
        pairs = pa.ListArray.from_arrays(run_starts(n_groups).astype(np.int32), links)
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(hashes), pairs]

    def _same_bytes(self, ids: np.ndarray, counts: np.ndarray, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which texts the pieces give back byte by byte."""
        widths = self.b.widths[ids]
        written = np.diff(run_starts(widths)[run_starts(counts)])
        same = (written == np.diff(ends)) & (counts > 0)
        told = take_runs(self.b.bytes, run_starts(self.b.widths)[ids], widths)
        if len(told) == len(raw) and same[counts > 0].all():
            wrong = np.flatnonzero(told != raw)
            same[np.searchsorted(ends, wrong, "right") - 1] = False
            return same
        starts = run_starts(written)
        for i in np.flatnonzero(same):
            same[i] = np.array_equal(told[starts[i] : starts[i + 1]], raw[ends[i] : ends[i + 1]])
        return same


def _spread(values: np.ndarray, where: np.ndarray) -> np.ndarray:
    out = np.zeros(len(where), values.dtype)
    out[where] = values
    return out


@lru_cache(maxsize=1)
def _aligner(ranks: Broadcast[bytes], model: Broadcast[bytes]) -> Aligner:
    """The vocabularies of one job; a Python worker keeps them, so tasks of that job share known words."""
    return Aligner(ranks.value, model.value)


def aligned_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of every whole text, encoded with a space before it by both vocabularies.

    ``ranks`` is a byte-level vocabulary and ``model`` a ``sentencepiece`` one. Returns
    per row the document's id, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups_sha256`` (of ids like ``a1,a2|b1;a3|b2,b3``) and ``links`` (for each group
    the id of its last token on the first side times the size of the second
    vocabulary, plus the id of its last token there).

    Texts that are null or empty, or that the pieces do not give back byte by byte, have
    no tokens: zeros, an empty text and no links. Rows with equal or null ids are kept
    apart, other columns are ignored, and an empty table stays empty.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(ranks), context.broadcast(model)
    counts = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")]
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), *counts, T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _aligner(*shared)
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                columns = both.align(part.column(text_col))
                yield pa.RecordBatch.from_arrays([part.column(id_col), *columns], [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(align, T.StructType(fields))


def link_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """How often each ``pair`` is linked in all texts, and whether that is the highest count of its second id."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % second_size))
    return counts.select("pair", "count", (F.col("count") == highest).alias("best"))


def weigh_links(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Align all texts and add how common their links are.

    To the columns of :func:`aligned_tokens` but ``links`` this adds ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its second id, ties
    included) and ``count_sum`` (their pairs' counts, summed over the links).
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "alignment")
    aligned_tokens(docs, ranks, model, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    link_counts(texts, PieceIds(model).widths.size).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    links = texts.select("_row", F.explode("links").alias("pair"))
    n_links = pairs.agg(F.sum("count")).first()[0] or 0
    common = F.broadcast(pairs.where(F.col("count") * frequent > n_links))
    sums = [F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("count").alias("count_sum")]
    found = links.join(common, "pair").groupBy("_row").agg(*sums)
    rare = links.join(common, "pair", "left_anti").join(pairs, "pair").groupBy("_row").agg(*sums)
    found = found.unionByName(rare)
    total = found.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(total, "_row", "left").select(
        id_col, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")], "groups_sha256",
    )
