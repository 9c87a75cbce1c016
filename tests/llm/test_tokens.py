"""Packing, byte-level ids and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm.byte_tokens import decode_ids, encode_texts, read_ranks
from matchday.llm.packing import power_of_two_sequences, write_buckets
from matchday.llm.token_files import decode_levels, encode_levels, read_token_files, read_tokens_at, token_at, write_token_files
from matchday.llm.vocabularies import vocabulary_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts with contractions, combining marks, special-token strings, long runs and white space.
TEXTS = [
    None, "", " ", "\n\n x", "it's 'll we'LL don't!'s", "É! é! café?", "<|endoftext|> 12 345", "a\tb c 　 d",
    "日本語!abc", "≠! ≠!", "x" * 5000, "word, " * 3000, "word, " * 3000, "…!ab×!÷ İ! ΑΣ!", "  two  spaces \n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, text, "other") for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "repeated row")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def words():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sequences_cover_each_document_once_in_powers_of_two(docs, words):
    rows = power_of_two_sequences(docs, vocabulary_bytes("word_bpe_49k.json"), 2, longest=512).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = {}
    for r in sorted(rows, key=lambda r: (r.start, r.length)):
        assert r.length <= 512 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length and r.offset == 0
        found.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(TEXTS):
        whole = np.array([*words(text), 2], "<u4").tobytes()
        pieces = found[i if i != 3 else None]
        copies = 2 if i == 5 else 1
        assert b"".join(p.ids for p in pieces[::copies]) == whole
        assert [p.start for p in pieces[::copies]] == list(np.cumsum([0, *(p.length for p in pieces[::copies])])[:-1])
        assert all(p.doc_tokens == len(whole) // 4 for p in pieces)


def test_buckets_hold_one_length(docs, tmp_path, spark):
    sequences = power_of_two_sequences(docs, vocabulary_bytes("word_bpe_49k.json"), 2)
    write_buckets(sequences, str(tmp_path / "buckets"))
    back = spark.read.parquet(str(tmp_path / "buckets"))
    assert back.filter("bucket != length").count() == 0 and back.count() == sequences.count()


def test_longest_sequence_must_be_a_power_of_two(docs):
    with pytest.raises(ValueError, match="power of two"):
        power_of_two_sequences(docs, b"", 2, longest=1000)


def test_byte_level_ids_equal_the_library_and_decode_to_the_text(docs):
    import tiktoken

    contents = vocabulary_bytes("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(contents), special_tokens={})
    rows = decode_ids(encode_texts(docs, contents), contents).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[3 if r.doc_id is None else r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text and r.n_tokens == len(r.ids) // 4


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**31], list(range(0, 90_000, 7))])
def test_levels_give_back_all_ids_and_any_single_one(ids):
    levels = encode_levels(np.array(ids, np.uint32))
    assert decode_levels(levels).tolist() == ids
    assert all(token_at(levels, i) == ids[i] for i in range(0, len(ids), 13))


def test_token_files_keep_the_order_of_documents(docs, words, spark, tmp_path):
    write_token_files(docs, vocabulary_bytes("word_bpe_49k.json"), 1, str(tmp_path / "tokens"))
    rows = read_token_files(spark, str(tmp_path / "tokens")).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 4, 5, 5, *range(6, len(TEXTS))]
    before = 0
    for r in rows:
        whole = np.array([*words(TEXTS[3 if r.doc_id is None else r.doc_id]), 1], "<u4")
        assert (r.start, r.n_tokens, r.crc) == (before, len(whole), zlib.crc32(whole.tobytes()))
        before += len(whole)


def test_single_tokens_are_read_from_files(docs, spark, tmp_path, monkeypatch):
    monkeypatch.setattr("matchday.llm.token_files.STRETCH", 700)
    path = str(tmp_path / "tokens")
    write_token_files(docs, vocabulary_bytes("word_bpe_49k.json"), 1, path)
    whole = np.concatenate([np.frombuffer(r.ids, "<u4") for r in read_token_files(spark, path).orderBy("start").collect()])
    wanted = [(None, 0), *((i, 0) for i in [-1, 0, 0, len(whole) - 1, len(whole), 10**12, *range(1, len(whole) - 1, 3)])]
    found = read_tokens_at(spark, path, spark.createDataFrame(wanted, "place long, token int"), "place").collect()
    assert {r.position: r.token for r in found} == {i: int(whole[i]) for i, _ in wanted if i is not None and 0 <= i < len(whole)}
    assert len(found) == len({r.position for r in found})


def test_empty_tables_stay_empty(docs, spark, tmp_path):
    none, vocabulary, ranks = docs.limit(0), vocabulary_bytes("word_bpe_49k.json"), vocabulary_bytes("byte_bpe_multi_50k.tiktoken")
    assert power_of_two_sequences(none, vocabulary, 2).count() == 0
    assert decode_ids(encode_texts(none, ranks), ranks).count() == 0
    write_token_files(none, vocabulary, 1, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert read_tokens_at(spark, str(tmp_path / "none"), spark.range(3), "id").count() == 0
