"""Clean a corpus for training, stage by stage, and turn it into tokens.

Each stage gets what its predecessor kept, is written to the shared folder and
read back, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, decontamination, simhash_dedup, substring_dedup, toxicity
from eventlens.llm.queries import tokenizer_path
from eventlens.llm.tables import read, stored, with_row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id, or any if none has one."""
    keyed = with_row_key(docs)
    found = simhash_dedup.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of earlier documents; a document of which nothing is left goes."""
    cut = substring_dedup.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
        cut = cut.withColumn("n_chars", n_chars.cast("long"))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    keyed = with_row_key(docs)
    leaks = decontamination.find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), read(spark, sf_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.round_trip(docs, tokenizer_path()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the table documents in ``sf_dir``, using labels and benchmark there: (doc_id, token_ids, text, n_tokens) of what is left.

    No documents give no rows.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
