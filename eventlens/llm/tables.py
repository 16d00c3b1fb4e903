"""Reading the corpus tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then read the rows instead of computing them again, also after
    an executor is lost.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """(row_key, row): each row of ``docs`` as a struct, so that no column's name can clash, with a key that sorts like doc_id.

    The key differs for every row. It is the doc_id itself if every row has one
    of its own. Otherwise it is a struct of doc_id and a number: rows that share
    a doc_id follow each other in any order, and rows without one come last.
    """
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null").select(F.col("doc_id").alias("shared_id"))
    shared = stored(shared, "shared_ids")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    if shared.isEmpty():
        return rows.select(F.col("doc_id").alias("row_key"), "row")
    is_shared = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    key = lambda copy: F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), copy.cast("long").alias("copy")).alias("row_key")
    numbered = rows.join(shared, is_shared, "left_semi").select(key(F.monotonically_increasing_id() + 1), "row")
    single = rows.join(shared, is_shared, "left_anti").select(key(F.lit(0)), "row")
    return single.union(stored(numbered, "numbered_rows"))
