"""Token queries over a folder of tables: packing, byte-level ids and token files, as digests per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.byte_tokens import decode_ids, encode_texts
from matchday.llm.packing import power_of_two_sequences
from matchday.llm.token_alignment import weigh_links
from matchday.llm.token_files import read_token_files, write_token_files
from matchday.llm.vocabularies import vocabulary_bytes
from matchday.session import new_run_dir


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Power-of-two sequences of all documents, each closed by id 2, with a checksum of each piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = power_of_two_sequences(docs, vocabulary_bytes("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_level_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level ids of all documents and the text decoded from them, as hashes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ranks = vocabulary_bytes("byte_bpe_multi_50k.tiktoken")
    both = decode_ids(encode_texts(docs, ranks), ranks)
    hashes = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return both.select("doc_id", "n_tokens", *hashes)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, each closed by id 1, written and read back, with a checksum of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = new_run_dir(spark, "tokens")
    write_token_files(docs, vocabulary_bytes("word_bpe_49k.json"), 1, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Where byte-level and word-piece tokens of all documents end together, and how common their links are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return weigh_links(docs, vocabulary_bytes("byte_bpe_50k.tiktoken"), vocabulary_bytes("piece_bpe_32k.model"))
