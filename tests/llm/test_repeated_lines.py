"""Repeated lines against a plain count over small made-up documents."""

from __future__ import annotations

from collections import defaultdict

import pytest

from matchday.llm.repeated_lines import without_repeated_lines

#: Made-up documents: (doc_id, text, an extra column whose name clashes with one used inside).
DOCS = [
    (4, "Read our newsletter\nfirst story\n\nRead our newsletter", "x"),
    (2, "  READ OUR NEWSLETTER\t\r\nshort\nÉcole de Paris!", "x"),
    (9, "école de paris!\nshort\nread our newsletter ", "x"),
    (7, "École de paris!\x0b\n\x0cfirst story\n123456789 ", None),
    (8, "123456789 \nfirst story", "x"),
    (None, "first story\nonly without an id", "x"),
    (None, "only without an id\n123456789", "x"),
    (5, None, "x"),
    (6, "", "x"),
    (10, "\n".join(f"line number {i}" for i in range(20_000)), "x"),
    (11, "\n".join(f"Line number {i}" for i in range(0, 30_000, 2)), "x"),
    (11, "\n".join(f"Line number {i}" for i in range(0, 30_000, 2)), "x"),
    (11, "first story again\nLine number 1", "x"),
]


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def expected(docs, least_documents):
    holders = defaultdict(set)
    for doc, text, _ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc is None, doc or 0))
    rows = []
    for doc, text, _ in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < least_documents or min(holders[key(x)]) == (doc is None, doc or 0)]
        rows.append((doc, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("least_documents", [2, 3])
def test_lines_stay_in_the_first_document_only(spark, least_documents):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, place string").repartition(4)
    found = without_repeated_lines(docs, least_documents)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(DOCS, least_documents)


def test_empty_table_stays_empty(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
