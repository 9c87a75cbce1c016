"""Byte-level BPE without a regular expression.

The usual split pattern takes contractions, runs of letters, of numbers and of
marks (each with one space before it), and white space. Here every codepoint
becomes a symbol by its class and its next neighbours, and each symbol is a
function on the few states that a match can be in. Composing functions is
associative, so whole arrays are scanned block by block to find the state
before every codepoint and with it the places where a match starts. Distinct
slices are merged once and their ids reused.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from matchday.llm.ragged import run_starts, take_runs, text_bytes, text_slices

SLICE_BYTES = 4_000_000
#: Distinct slices kept with their ids; beyond it the table starts afresh, which costs time only.
KEPT_SLICES = 1_500_000
#: Codepoints scanned one after another; blocks of them are scanned side by side.
BLOCK = 64

# Classes of codepoints.
LETTER, NUMBER, MARK, BLANK = range(4)
#: Codepoints with the Unicode property White_Space, as ranges.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))

# States: what the next codepoint may join.
NONE, IN_LETTERS, IN_NUMBERS, IN_MARKS, IN_BLANKS, AFTER_SPACE, ONE_LEFT, TWO_LEFT = STATES = range(8)
# Symbols besides the three visible classes: white space inside a run, before
# something visible, or a space there; an apostrophe before one or two letters of a contraction.
INNER_BLANK, LAST_BLANK, LAST_SPACE, SHORT, LONG = range(3, 8)
SYMBOLS = 8


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a match starts there."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (NONE if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG):
        if state in (IN_MARKS, AFTER_SPACE):
            return IN_MARKS, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == LAST_BLANK:
        return NONE, True
    if symbol == LAST_SPACE:
        return AFTER_SPACE, True
    run = (IN_LETTERS, IN_NUMBERS, IN_MARKS, IN_BLANKS)[symbol]
    return run, state not in (run, AFTER_SPACE)


@cache
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Functions reachable by composition: their compositions, values, where matches start, and the code of each symbol.

    Function ``symbol`` is that of the symbol itself, and ``SYMBOLS + symbol`` the
    same at the start of a text, where the state before does not count.
    """
    steps = [tuple(_step(s, symbol)[0] for s in STATES) for symbol in range(SYMBOLS)]
    steps += [(f[NONE],) * len(STATES) for f in steps]
    known = list(dict.fromkeys(steps))
    for f in known:
        for g in steps:
            if (both := tuple(g[x] for x in f)) not in known:
                known.append(both)
    code = {f: i for i, f in enumerate(known)}
    composed = np.array([[code[tuple(g[x] for x in f)] for g in known] for f in known], np.uint16)
    starts = np.array([[_step(s, symbol)[1] for symbol in range(SYMBOLS)] for s in STATES])
    first = np.array([code[f] for f in steps], np.uint16)
    return composed, np.array(known, np.uint8), np.concatenate([starts, np.ones_like(starts)], axis=1), first


@cache
def codepoint_classes() -> np.ndarray:
    """The class of every codepoint."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], MARK) for c in range(0x110000)), np.uint8, 0x110000)
    for first, last in WHITE_SPACE:
        table[first : last + 1] = BLANK
    return table


def _scan(functions: np.ndarray) -> np.ndarray:
    """The composition of all functions up to and with each place."""
    composed = _machine()[0]
    if len(functions) <= 1:
        return functions
    blocks = -(-len(functions) // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.uint16)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
    for i in range(1, BLOCK):
        grid[i] = composed[grid[i - 1], grid[i]]
    if blocks > 1:
        before = _scan(grid[-1, :-1])
        grid[:, 1:] = composed[before[None, :], grid[:, 1:]]
    return grid.T.ravel()[: len(functions)]


def match_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a match of the split pattern starts at each codepoint.

    ``bounds`` are the offsets between texts, from 0 to ``len(points)``.
    """
    kinds = codepoint_classes()[points]
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    visible_next = np.zeros(len(points), bool)
    visible_next[:-1] = kinds[1:] != BLANK
    visible_next[last] = False
    symbols = kinds.copy()
    symbols[(kinds == BLANK) & visible_next] = LAST_BLANK
    symbols[(points == ord(" ")) & visible_next] = LAST_SPACE
    quotes = np.flatnonzero((points == ord("'")) & visible_next)
    room = bounds[np.searchsorted(bounds, quotes, "right")] - quotes
    padded = np.append(points, 0)
    one, two = padded[quotes + 1], padded[np.minimum(quotes + 2, len(points))]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    symbols[quotes[pairs & (room > 2)]] = LONG
    _, values, starts, own = _machine()
    symbols[first] += SYMBOLS
    after = values[_scan(own[symbols]), NONE]
    before = np.concatenate([np.zeros(1, np.uint8), after[:-1]])
    return starts[before, symbols]


def read_ranks(contents: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, contents.splitlines())}


class ByteIds:
    """Ids of whole texts by byte-level merge ranks."""

    def __init__(self, contents: bytes) -> None:
        import tiktoken

        # The slices are given, so the library only merges pairs within each.
        self.merger = tiktoken.Encoding("slices", pat_str=r"(?s).+", mergeable_ranks=read_ranks(contents), special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, slices: list[bytes]) -> None:
        found = [self.merger.encode_ordinary(s.decode()) for s in slices]
        self.codes.update(zip(slices, range(len(self.codes), len(self.codes) + len(slices)), strict=True))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null as empty), one text after another, and how many each has."""
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")
        leads = np.flatnonzero((raw & 0xC0) != 0x80)
        starts = leads[match_starts(points, np.searchsorted(leads, bounds))]
        data = [None, pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw.tobytes())]
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), data).dictionary_encode()
        unique = coded.dictionary.to_pylist()
        if len(self.codes) > KEPT_SLICES:
            self._forget()
        if fresh := [s for s in unique if s not in self.codes]:
            self._learn(fresh)
        code = np.fromiter(map(self.codes.__getitem__, unique), np.int64, len(unique))[coded.indices.to_numpy()]
        lengths = (self.starts[1:] - self.starts[:-1])[code]
        ids = take_runs(self.pool, self.starts[code], lengths)
        return ids, np.diff(run_starts(lengths)[np.searchsorted(starts, bounds)])


def _blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each run of 32-bit values as binary."""
    data = [None, pa.py_buffer(run_starts(counts) * 4), pa.py_buffer(values.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), data).cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte-level ids of every whole text.

    Returns per row the document's id, ``n_tokens``, ``ids`` and ``ends`` (where each
    token's bytes end in the text), both as little-endian unsigned 32-bit integers.
    A null text is encoded as an empty one, with no ids. Rows with equal or null
    ids are kept apart, other columns are ignored, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kinds = {id_col: docs.schema[id_col].dataType, "n_tokens": T.LongType(), "ids": T.BinaryType(), "ends": T.BinaryType()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteIds(shared.value)
        widths = _token_table(shared.value)[1]
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                ids, counts = encoder.encode(part.column(text_col))
                ends = np.cumsum(widths[ids])
                before = np.concatenate([[0], ends])[run_starts(counts)[:-1]]
                ends -= np.repeat(before, counts)
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(counts), _blobs(ids, counts), _blobs(ends, counts)], list(kinds))

    return docs.select(id_col, text_col).mapInArrow(encode, T.StructType([T.StructField(n, k) for n, k in kinds.items()]))


def _token_table(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens in order of their ids, and the length of each."""
    tokens = read_ranks(ranks)
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    lengths[list(tokens.values())] = list(map(len, tokens))
    return np.frombuffer(b"".join(sorted(tokens, key=tokens.get)), np.uint8), lengths


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Put the bytes of every encoded row together again, as a column ``decoded`` after the others.

    The row's ``ends`` say where each token lies, so all are placed at once.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, widths = _token_table(shared.value)
        places = run_starts(widths)
        for batch in batches:
            texts = []
            for ids, ends in zip(batch.column("ids"), batch.column("ends"), strict=True):
                ids, ends = np.frombuffer(ids.as_buffer(), "<u4"), np.frombuffer(ends.as_buffer(), "<u4").astype(np.int64)
                texts.append(take_runs(pool, places[ids], np.diff(ends, prepend=0)).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
