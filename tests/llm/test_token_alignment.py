"""Aligned tokens against the tokenizer libraries and a plain comparison of all ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from matchday.llm.token_alignment import PieceIds, irregular_groups, weigh_links
from matchday.llm.vocabularies import vocabulary_bytes

#: Made-up texts with runs of spaces, marks, special-token strings, other scripts and the sign for a space.
TEXTS = [
    None, "", " ", "   ", "a", "Hello world, it's unbelievably good.", "  two  spaces \n\n end  ", "<s> </s> <|endoftext|> <unk>",
    "日本語のテキスト! Ünïcödé ‰ 😀😀", "sign ▁ of a space", "tab\tand other blanks", "x" * 3000, "unbelievably good, " * 4000,
    "Die Schifffahrtsgesellschaft meldete Verspätungen.", "zero \x00 byte", "Hello world, it's unbelievably good.",
]


@pytest.fixture(scope="module")
def libraries():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return a, b


def byte_level_decoder():
    """Bytes behind the signs of a byte-level vocabulary: visible Latin-1 signs are themselves, the others start at 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_groups(text, a, b):
    """Groups of one text as ([ids of a], [ids of b]), from the set of common ends."""
    decoder = byte_level_decoder()
    whole = (" " + (text or "")).encode()
    ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    told_a = [bytes(decoder[c] for c in a.id_to_token(i)) for i in ids_a]
    told_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(told_a) != whole or b"".join(told_b) != whole:
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in told_a]), np.cumsum([len(t) for t in told_b])
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
        k, m = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
        groups.append((ids_a[i:k], ids_b[j:m]))
        i, j = k, m
    return groups


@pytest.mark.parametrize("frequent", [1, 50, 10**9])
def test_links_equal_a_plain_comparison(spark, libraries, frequent):
    rows = [(i if i != 3 else None, text, "other") for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    groups = [plain_groups(text, *libraries) for _, text, _ in rows]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = []
    for (doc, _, _), g in zip(rows, groups, strict=True):
        links = [(a[-1], b[-1]) for a, b in g]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        hashed = hashlib.sha256(written.encode()).hexdigest() if g else ""
        sizes = sum(len(a) for a, _ in g), sum(len(b) for _, b in g)
        best = sum(counts[x] == highest[x[1]] for x in links)
        expected.append((doc, *sizes, len(g), len(links), best, sum(counts[x] for x in links), hashed))
    found = weigh_links(docs, vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model"), frequent=frequent)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert sum(not g for g in groups) >= 3


def test_groups_of_random_ends():
    rng = np.random.default_rng(3)
    for share in (0.05, 0.5, 0.95):
        for _ in range(200):
            ends = np.arange(1, rng.integers(2, 200))
            a, b = (np.append(ends[rng.random(len(ends)) < share], len(ends) + 1) for _ in range(2))
            common = sorted(set(a.tolist()) & set(b.tolist()))
            expected, i, j = [], 0, 0
            for end in common:
                k, m = int(np.searchsorted(a, end)), int(np.searchsorted(b, end))
                if k > i or m > j:
                    expected.append((i, k, j, m))
                i, j = k + 1, m + 1
            assert irregular_groups(a, b).tolist() == [list(g) for g in expected]


def test_words_can_be_encoded_on_their_own(libraries):
    assert PieceIds(vocabulary_bytes("piece_bpe_32k.model")).by_word


def test_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(docs, vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model")).count() == 0
