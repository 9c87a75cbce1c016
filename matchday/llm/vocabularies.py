"""Public tokenizer files: where they are and how their ids are looked up piece by piece."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from matchday.llm.ragged import run_starts, take_runs, text_bytes

#: Distinct pieces kept with their ids; beyond it the table starts afresh, which costs time only.
KEPT_PIECES = 300_000

_SPACE, _MARK, _LETTER = 1, 2, 3


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder`` (by default the one named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_kinds() -> bytes:
    """Spaces and line feeds, ASCII marks but the apostrophe, ASCII letters and digits; 0 for the rest."""
    kinds = bytearray(256)
    for code in range(33, 127):
        kinds[code] = _LETTER if chr(code).isalnum() else _MARK
    kinds[ord("'")] = 0
    kinds[ord(" ")] = kinds[ord("\n")] = _SPACE
    return bytes(kinds)


def _cuts() -> bytes:
    """For a pair of kinds, written as 4 * before + after: 1 where no token can span the border."""
    cuts = bytearray(256)
    for before in range(4):
        cuts[4 * before + _SPACE] = before != _SPACE
    cuts[4 * _LETTER + _MARK] = cuts[4 * _MARK + _LETTER] = 1
    return bytes(cuts)


KINDS, CUTS = _byte_kinds(), _cuts()
LOWER = bytes(range(256)).lower()


def separable_pieces(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of pieces that a lower-casing word vocabulary encodes independently.

    Borders are the ends of texts, the starts of white space, and the places
    where a run of letters or digits meets a run of marks. Letters are ASCII and
    Latin-1; anything else stays with its neighbours.
    """
    kinds = np.frombuffer(bytearray(raw.tobytes().translate(KINDS)), np.uint8)
    lead = np.flatnonzero(raw[:-1] == 0xC3)
    lead = lead[(raw[lead + 1] != 0x97) & (raw[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    pairs = kinds[:-1] << 2
    pairs |= kinds[1:]
    cut = np.zeros(len(raw), np.uint8)
    cut[1:] = np.frombuffer(pairs.tobytes().translate(CUTS), np.uint8)
    cut[bounds[:-1][bounds[:-1] < len(raw)]] = 1
    return np.flatnonzero(cut.view(bool))


class WordIds:
    """Ids of whole texts by a ``tokenizers`` file that lower-cases and drops white space.

    Each distinct piece between borders that no token can span is encoded once;
    its ids are reused wherever it recurs. The strings of special tokens are
    ordinary text.
    """

    def __init__(self, vocabulary: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        self.codes.update(zip(pieces, range(len(self.codes), len(self.codes) + len(pieces)), strict=True))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null as empty), one text after another, and how many each has."""
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = separable_pieces(raw, bounds)
        offsets = np.append(starts, len(raw))
        data = [None, pa.py_buffer(offsets), pa.py_buffer(raw.tobytes().translate(LOWER))]
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), data).dictionary_encode()
        unique = coded.dictionary.to_pylist()
        if len(self.codes) > KEPT_PIECES:
            self._forget()
        if fresh := [p for p in unique if p not in self.codes]:
            self._learn(fresh)
        code = np.fromiter(map(self.codes.__getitem__, unique), np.int64, len(unique))[coded.indices.to_numpy()]
        lengths = (self.starts[1:] - self.starts[:-1])[code]
        ids = take_runs(self.pool, self.starts[code], lengths)
        return ids, np.diff(run_starts(lengths)[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=1)
def word_ids(vocabulary: Broadcast[bytes]) -> WordIds:
    """The encoder of one job's vocabulary; a Python worker keeps it, so tasks of that job share known pieces."""
    return WordIds(vocabulary.value)
