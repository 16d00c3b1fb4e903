"""Token counts of documents in flat, unindexed token files.

A token file is nothing but token ids in two bytes each, with an end-of-document
id behind each document. Files are read in blocks of fixed size, side by side
and regardless of where documents begin. Each block finds its separators with
one vectorised comparison; a running maximum over the blocks of a file (prefix
scan) then tells each block where the document began that it starts within.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shared_files import new_file, open_input, open_output

BLOCK_TOKENS, TOKEN_BYTES = 1 << 21, 2


def write_token_files(tokens: DataFrame, folder: str, separator: int) -> DataFrame:
    """Write (doc_id, token_ids) as one file a task: (file, n_bytes, number, doc_id) says where each document went.

    Ids must be under 65536, and the separator must not occur in token_ids. No rows give no file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, size, ids = None, None, 0, []
        for batch in batches:
            if out is None and batch.num_rows:
                file = new_file(folder, ".tokens")
                out = open_output(file)
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lengths = pa.compute.fill_null(part.column(1).value_lengths(), 0).to_numpy()
                values = part.column(1).flatten().to_numpy()
                if len(values) and (values.max() >= 1 << 16 or (values == separator).any()):
                    raise ValueError("token ids must be under 65536 and differ from the separator")
                packed = np.insert(values.astype("<u2"), np.cumsum(lengths), separator)
                out.write(packed.tobytes())
                size += packed.nbytes
                ids.append(part.column(0))
        if out is not None:
            out.close()
            doc_id = pa.concat_arrays(ids)
            yield pa.record_batch([pa.array([file] * len(doc_id)), pa.array(np.full(len(doc_id), size)), pa.array(np.arange(len(doc_id))), doc_id], ["file", "n_bytes", "number", "doc_id"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "file string, n_bytes long, number long, doc_id long")


def count_tokens(files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, number, n_tokens) of each document of token files given as (file, n_bytes).

    Documents are numbered from 0 in each file. Separators aren't counted;
    neighbouring separators have an empty document between them. Tokens behind
    the last separator are a document too. Empty files have no documents.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["file"]) as source:
                    block = np.frombuffer(source.read_at(row["size"], row["start"]), "<u2")
                ends = np.flatnonzero(block == separator) + row["start"] // TOKEN_BYTES
                last = row["start"] + row["size"] == row["n_bytes"]
                size = row["n_bytes"] // TOKEN_BYTES
                closed = last and (not len(block) or block[-1] == separator)
                ends = ends if not last or closed else np.append(ends, size)
                yield pa.record_batch([pa.array([row["file"]]), pa.array([row["start"]]), pa.array([ends], pa.list_(pa.int64()))], ["file", "start", "ends"])

    width = block_tokens * TOKEN_BYTES
    blocks = files.select("file", "n_bytes").distinct().where("n_bytes > 0")
    blocks = blocks.select("file", "n_bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(width).cast("long"))).alias("start"))
    blocks = blocks.withColumn("size", F.least(F.lit(width), F.col("n_bytes") - F.col("start")))
    found = blocks.repartition("file", "start").mapInArrow(scan, "file string, start long, ends array<long>")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file",
        "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
    )
    begins = F.concat(F.array("last_end"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    pairs = F.when(F.size("ends") > 0, F.arrays_zip(F.col("ends").alias("end"), begins.alias("begin")))
    rows = stitched.select("file", "documents", F.posexplode(pairs).alias("place", "span"))
    return rows.select("file", (F.col("documents") + F.col("place")).alias("number"), (F.col("span.end") - F.col("span.begin") - 1).alias("n_tokens"))
