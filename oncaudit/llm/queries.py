"""Jobs over the corpus tables: each applies one operator to a whole table.

Every function takes a session and the folder with the tables, and returns one
row per document (or page) with digests of what the operator made, so that two
runs or two systems can be compared without moving texts.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncaudit.llm import byte_pairs, main_text, quality, toxicity
from oncaudit.llm.centroids import cluster_vectors
from oncaudit.llm.collocations import collocations
from oncaudit.llm.exact_duplicates import exact_duplicates
from oncaudit.llm.language import fit as fit_languages
from oncaudit.llm.language import identify_language
from oncaudit.llm.minmax_duplicates import minmax_duplicates
from oncaudit.llm.near_duplicates import near_duplicates
from oncaudit.llm.sharding import ROW_BYTES, shard_by_bytes
from oncaudit.llm.token_files import read_token_files, write_token_files
from oncaudit.sources.workdir import work_dir

SHARDS = 40
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A quarter of the documents, by their id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose five-word shingles overlap by three quarters, as components."""
    return near_duplicates(table(spark, folder, "documents")).drop("node", "stays")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def equal_byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of equal size in bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).alias("_bytes"), F.crc32(text).alias("text_crc32"))
    placed = shard_by_bytes(rows, SHARDS, F.col("_bytes"), F.struct("text_crc32", "_bytes"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.filter(~held_out()))
    return identify_language(docs, model, ["doc_id", held_out().alias("held_out")])


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, written to wavelet-matrix files and read back from them."""
    path = f"{work_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file(WORD_TOKENIZER).decode(), WORD_END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again."""
    ranks = tokenizer_file(BYTE_RANKS)
    tokens = byte_pairs.encode(table(spark, folder, "documents"), ranks)
    return byte_pairs.decode(tokens, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three quarters of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(docs.filter(~held_out()), labels.filter(~held_out()))
    return toxicity.score_toxicity(docs, model, ["doc_id", held_out().alias("held_out")])


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from the labels of three quarters of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit(docs.filter(~held_out()), labels.filter(~held_out()))
    return quality.score_quality(docs, model, ["doc_id", held_out().alias("held_out")])


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language."""
    return collocations(table(spark, folder, "documents"))


def minmax_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose two-word shingles overlap by four fifths, as components."""
    return minmax_duplicates(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(table(spark, folder, "embeddings"))
