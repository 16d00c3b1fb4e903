"""Versioned model storage: write a new version, then repoint the current alias.

A model is written completely under ``<root>/v=<epoch ms>``; only then is the
alias file ``<root>/CURRENT`` replaced by an atomic rename, so readers always
see one complete version. A previous version is removed only when this process
wrote it itself; versions written by earlier runs are left to the storage's
own lifecycle rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_WRITTEN_HERE: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _replace(spark: SparkSession, src, dst) -> None:
    """Atomically rename ``src`` over ``dst`` (the alias file), replacing it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)


def current_version(spark: SparkSession, root: str) -> str | None:
    fs, p, jvm = _fs(spark, f"{root}/CURRENT")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return line.strip() if line else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published model under {root}")
    return spark.read.parquet(f"{root}/{version}")


def publish_model(model: DataFrame, root: str, max_writers: int | None = None) -> tuple[str, int, str | None]:
    """Write ``model`` as a new version and make it current; returns (version, rows, previous)."""
    spark = model.sparkSession
    version = f"v={int(time.time() * 1000)}"
    while f"{root}/{version}" in _WRITTEN_HERE:
        version = f"v={int(version[2:]) + 1}"
    out = model.coalesce(max_writers) if max_writers else model
    out.write.mode("errorifexists").parquet(f"{root}/{version}")
    _WRITTEN_HERE.add(f"{root}/{version}")
    rows = spark.read.parquet(f"{root}/{version}").count()
    previous = current_version(spark, root)
    fs, alias, jvm = _fs(spark, f"{root}/CURRENT")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/.CURRENT-{uuid.uuid4().hex}")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(version.encode("utf-8")))
    finally:
        stream.close()
    _replace(spark, tmp, alias)
    if previous and f"{root}/{previous}" in _WRITTEN_HERE:
        old_fs, old, _ = _fs(spark, f"{root}/{previous}")
        old_fs.delete(old, True)
        _WRITTEN_HERE.discard(f"{root}/{previous}")
    return version, rows, previous


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Make ``df`` the current version of the table under ``root`` and read it back."""
    publish_model(df, root)
    return read_current(df.sparkSession, root)
