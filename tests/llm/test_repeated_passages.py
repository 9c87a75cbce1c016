"""Removal of repeated passages against brute force on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from matchday.llm import repeated_passages
from matchday.llm.repeated_passages import without_repeated_passages

LENGTH = 400


def texts() -> list[str | None]:
    """Random texts with copies, near copies, shared passages of many lengths, periods and accents."""
    chance = random.Random(11)
    fresh = lambda n: "".join(chance.choice("abcdé ") for _ in range(n))
    passages = [fresh(n) for n in (330, 380, 402, 430, 700, 1500)]
    out: list[str | None] = [None, "", "short", "ab" * 500, "xyz" * 135, "xyz" * 134, fresh(3000)]
    for _ in range(60):
        text = fresh(chance.randrange(0, 300))
        for _ in range(chance.randrange(4)):
            passage = chance.choice(passages)
            start = chance.randrange(0, 40) if chance.random() < 0.5 else 0
            text += passage[start : len(passage) - chance.randrange(0, 40)] + fresh(chance.randrange(0, 30))
        out.append(text)
    whole = fresh(2500)
    for place in (0, 300, 700, 1249, 2499):
        out.append(whole[:place] + "!" + whole[place + 1 :])
    return [*out, whole, whole, out[9]]


def expected(made: list[str | None], length: int = LENGTH) -> list[tuple[int, int, int, bytes]]:
    raws = [(t or "").encode() for t in made]
    counts = Counter(raw[i : i + length] for raw in raws for i in range(len(raw) - length + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if counts[raw[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for part in bytes(gone).split(b"\0") if part)
        out.append((len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("slice_bytes", [4_000_000, 3000])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", slice_bytes)
    made = texts()
    docs = spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(made)], "doc_id long, text string, rows string, n_bytes int").repartition(3)
    found = {r.doc_id: r for r in without_repeated_passages(docs, LENGTH, as_text=False).collect()}
    for i, want in enumerate(expected(made)):
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].text)) == want, i
        assert found[i].rows == "kept"


def test_text_without_cut_characters_and_an_empty_table(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert found == {i: want[3].decode("utf-8", "ignore") for i, want in enumerate(expected(made))}
    assert without_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="bytes"):
        without_repeated_passages(docs, 0)


@pytest.mark.parametrize("length", [3, 50, 256, 300, 1000])
def test_passages_of_any_length_equal_brute_force(spark, length):
    made = texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in without_repeated_passages(docs, length, as_text=False).collect()}
    assert [(found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].text)) for i in range(len(made))] == expected(made, length)


def test_passages_counted_in_words_equal_brute_force(spark):
    chance = random.Random(4)
    fresh = lambda n: [chance.choice(["a", "of", "été", "house", "considerable"]) + str(chance.randrange(900)) for _ in range(n)]
    passages = [fresh(n) for n in (50, 51, 52, 70, 140)]
    made = [[], fresh(3), ["again"] * 60, *([*fresh(chance.randrange(40)), *chance.choice(passages), *fresh(chance.randrange(9)), *chance.choice(passages)] for _ in range(40))]
    counts = Counter(tuple(words[i : i + 51]) for words in made for i in range(len(words) - 50))
    want = {}
    for place, words in enumerate(made):
        gone = {j for i in range(len(words) - 50) if counts[tuple(words[i : i + 51])] > 1 for j in range(i, i + 51)}
        want[place] = [w for j, w in enumerate(words) if j not in gone]
    docs = spark.createDataFrame([(i, chance.choice([" ", "\n", "  "]).join(words)) for i, words in enumerate(made)], "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text.split() for r in without_repeated_passages(docs, 51, words=True).collect()} == want


def test_characters_count_as_words_where_no_spaces_are_written(spark):
    passage = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    docs = spark.createDataFrame([(1, "前" + passage + "后"), (2, passage), (3, passage[:50])], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_passages(docs, 51, words=True).collect()} == {1: "前后", 2: "", 3: passage[:50]}
