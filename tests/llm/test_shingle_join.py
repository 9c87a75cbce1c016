"""Near-duplicate texts against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from matchday.llm import shingle_join
from matchday.llm.shingle_join import matched_depth, near_duplicate_texts


def texts() -> list[str | None]:
    """Unrelated texts, a group of near copies with one to twelve changed words, exact copies and short ones."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choice("abcdefghij") for _ in range(chance.choice([3, 6, 14])))
    base = [word() for _ in range(150)]
    out = [" ".join(word() for _ in range(80)) for _ in range(20)]
    for i in range(60):
        changed = list(base)
        for _ in range(1 + i % 12):
            changed[chance.randrange(150)] = word()
        out.append(" ".join(changed))
    return [*out, out[25], out[25].upper() + "!", " ".join(base[:70]), None, "", " . ", "one two", "One, two", "one", "a b c d e"]


def grams(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("block", [2048, 16])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BUCKET", block)
    monkeypatch.setattr(shingle_join, "CLUSTER", block)
    made = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id long, text string, node string").repartition(3)
    found = {r.doc_id: r for r in near_duplicate_texts(docs).collect()}
    sets = [grams(t) for t in made]
    near = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    lowest = list(range(len(made)))
    for _ in made:
        lowest = [min([lowest[i], *(lowest[j] for j in near[i])]) for i in range(len(made))]
    assert {i: r.n_links for i, r in found.items()} == {i: len(n) for i, n in enumerate(near)}
    assert {i: r.class_id for i, r in found.items()} == dict(enumerate(lowest))


def test_prefix_is_shortened_until_recall_is_met():
    depth = matched_depth(0.8)
    assert 1 - (1 - 0.8**depth) ** shingle_join.BANDS >= shingle_join.RECALL > 1 - (1 - 0.8 ** (depth + 1)) ** shingle_join.BANDS
    assert matched_depth(0.99) == shingle_join.DEPTH


def test_empty_table(spark):
    assert near_duplicate_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
