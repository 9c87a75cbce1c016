"""Words and structure of texts as numpy arrays, for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchday.llm.ragged import run_starts, text_bytes

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: An odd base for hashes of byte strings, and its inverse modulo 2 ** 64.
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _kinds(*members: tuple[str, int]) -> bytes:
    table = bytearray(256)
    for characters, kind in members:
        for code in characters.encode():
            table[code] = kind
    return bytes(table)


#: Bytes that belong to words: ASCII letters and digits, and everything beyond ASCII.
IN_WORD = bytes(chr(c).isalnum() or c > 127 for c in range(256))
LOWER = bytes(range(256)).lower()


def hashed(keys: np.ndarray, bits: int) -> np.ndarray:
    """Place of each 64-bit key in a table of 2 ** ``bits`` rows."""
    mixed = (keys ^ (keys >> np.uint64(32))) * _MIX
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * _MIX) >> np.uint64(64 - bits)).astype(np.int32)


@dataclass
class Words:
    """Distinct words of each text, in order of the texts."""

    row: np.ndarray  #: index of the text
    head: np.ndarray  #: first eight bytes, lower case, as a number
    word: np.ndarray  #: a 64-bit hash of all bytes, lower case
    length: np.ndarray  #: bytes
    count: np.ndarray  #: times it occurs in the text
    total: np.ndarray  #: words of each text, repeated ones counted


def wide_characters(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of marks and spaces beyond ASCII, and starts of characters of scripts without spaces.

    The first are Latin-1 signs, general and Chinese punctuation; the second are Thai,
    Lao, kana and Chinese characters, of three bytes each.
    """
    lead = np.flatnonzero((raw[:-1] == 0xC2) | ((raw[:-1] >= 0xE0) & (raw[:-1] <= 0xE9)))
    first, second = raw[lead], raw[lead + 1]
    two = lead[first == 0xC2]
    three = lead[((first == 0xE2) & (second <= 0x81)) | ((first == 0xE3) & (second == 0x80))]
    alone = lead[((first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)) | ((first >= 0xE3) & ((first > 0xE3) | (second > 0x80)))]
    return np.concatenate([two, two + 1, three, three + 1, three + 2]), alone


def word_runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of letters and digits starts and ends; none crosses the end of a text.

    In scripts without spaces each character is a word.
    """
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[:-1] = np.frombuffer(raw.tobytes().translate(IN_WORD), np.int8)
    marks, alone = wide_characters(raw)
    inside[marks] = 0
    edge = np.diff(inside, prepend=0)
    # A word that ends where the next text begins is two words.
    border = np.concatenate([bounds[1:-1], alone, alone + 3]) if len(alone) else bounds[1:-1]
    border = border[(border > 0) & (border < len(raw))]
    starts = np.union1d(np.flatnonzero(edge == 1), border[inside[border] == 1])
    return starts, np.union1d(np.flatnonzero(edge == -1), border[inside[border - 1] == 1])


def word_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words in order: the index of the text, and a 64-bit hash of all bytes in lower case."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_runs(raw, bounds)
    lower = np.frombuffer(raw.tobytes().translate(LOWER), np.uint8)
    sums = np.zeros(len(raw) + 1, np.uint64)
    powers, inverse = (np.cumprod(np.full(len(raw) + 1, base, np.uint64)) for base in (_BASE, _BASE_INVERSE))
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return np.searchsorted(bounds, starts, "right") - 1, (sums[ends] - sums[starts]) * inverse[starts] * _MIX


def word_hashes(lower: bytes, starts: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first eight bytes of each word as a number, and a hash of all its bytes, read eight at a time."""
    eights = np.ndarray((len(lower) + 1,), "<u8", np.frombuffer(lower + bytes(8), np.uint8), strides=(1,))

    def read(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        unused = np.uint64(64) - np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        return eights[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> unused)

    head = read(starts, length)
    word = (head + length.astype(np.uint64) * _MIX) * _MIX
    word = (word ^ (word >> np.uint64(31))) * _MIX
    done, longer = 8, np.flatnonzero(length > 8)
    while len(longer):
        mixed = (word[longer] ^ read(starts[longer] + done, length[longer] - done)) * _MIX
        word[longer] = (mixed ^ (mixed >> np.uint64(31))) * _MIX
        done += 8
        longer = longer[length[longer] > done]
    return head, word


def distinct_words(texts: pa.Array) -> Words:
    """Distinct words of each whole text (null as empty), told apart by all their bytes."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_runs(raw, bounds)
    length = ends - starts
    head, word = word_hashes(raw.tobytes().translate(LOWER), starts, length)
    row = np.searchsorted(bounds, starts, "right") - 1
    key = (row.astype(np.uint64) << np.uint64(40)) | (word >> np.uint64(24))
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    return Words(row[first], head[first], word[first], length[first], count, np.bincount(row, minlength=len(texts)))


#: Counted bytes of a text: capitals, digits, brackets and bars, other marks, line feeds, bytes beyond ASCII.
BYTE_KINDS = _kinds(
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), ("0123456789", 2), ("|<>[]{}()\\/_=", 3), ("!\"#$%&'*+,-.:;?@^`~", 4), ("\n", 5)
)


def structure(texts: pa.Array, words: Words) -> np.ndarray:
    """Shares and means that describe the form of each text, one column each.

    Shares of capitals, digits, brackets, marks and line feeds among the bytes,
    of distinct among all words and of the commonest word; mean bytes a word; and the
    number of words. An empty text has zeros.
    """
    raw, bounds = text_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    kinds = np.frombuffer(raw.tobytes().translate(BYTE_KINDS), np.uint8)
    columns = []
    for kind in range(1, 6):
        places = np.flatnonzero(kinds == kind)
        columns.append(np.diff(np.searchsorted(places, bounds)) / size)
    rows, total = len(texts), np.maximum(words.total, 1)
    distinct = np.bincount(words.row, minlength=rows)
    commonest = np.zeros(rows)
    np.maximum.at(commonest, words.row, words.count)
    letters = np.bincount(words.row, words.count * words.length, rows)
    return np.column_stack([*columns, distinct / total, commonest / total, letters / total, words.total])


def row_bounds(row: np.ndarray, rows: int) -> np.ndarray:
    """Offsets of each row's entries, which are in order of ``row``."""
    return run_starts(np.bincount(row, minlength=rows))
