"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, collision_search, decontamination, embedding_dedup, language_id, quality, simhash_dedup, substring_dedup, token_files, toxicity, warc
from eventlens.llm.tables import read, stored
from eventlens.session import work_dir

TOKENIZER_FILE, END_OF_DOCUMENT = "byte_bpe_50k.json", 50256


def tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and the decoded text."""
    decoded = bpe.round_trip(read(spark, folder, "documents"), tokenizer_path())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has: word counts and a digest of the kept words."""
    cut = substring_dedup.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out for evaluation."""
    docs = read(spark, folder, "documents")
    model = toxicity.train(docs, read(spark, folder, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = read(spark, folder, "documents")
    model = language_id.train(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.confident")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return collision_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by a model that learns from heuristics, and whether to keep it."""
    docs = read(spark, folder, "documents")
    scored = docs.select("doc_id", quality.quality(F.col("text"), quality.train(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens from the files."""
    tokens = bpe.encode(read(spark, folder, "documents"), tokenizer_path(), added_tokens=False)
    written = stored(token_files.write_token_files(tokens, work_dir(spark, "tokens"), END_OF_DOCUMENT), "written")
    counted = token_files.count_tokens(written, END_OF_DOCUMENT)
    return written.hint("merge").join(counted, ["file", "number"]).select("doc_id", "n_tokens")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look each one up in the capture index and read its record back."""
    pages = read(spark, folder, "pages")
    captures = warc.write_archives(pages, work_dir(spark, "archives"))
    index = warc.write_index(captures, work_dir(spark, "archive_index"))
    keys = pages.select(warc.url_key(F.col("url"), F.col("page_id")).alias("url_key"))
    return warc.read_records(warc.find_captures(keys, index), with_payload=False).drop("url")
