"""WARC archives with a two-level capture index.

Records are compressed one by one, so that each can be read by its byte range.
The index lists all captures by URL key, host parts reversed, so that a site's
pages lie together. It is cut into key ranges; each range is a file of
compressed blocks, followed by a sparse directory with the first key of every
block. A lookup finds the range among the few first keys of all files, the
block by binary search in that file's directory, and reads just this block and
then the record.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared_files import new_file, open_input, open_output
from eventlens.llm.tables import stored

MIN_REVISIT_BYTES, LINES_PER_BLOCK = 1000, 1000
GZIP = 31
RECORD_ID = "urn:page:"
CAPTURE = "url_key string, file string, offset long, length long"


def url_key(url: Column, page_id: Column) -> Column:
    """Reversed host, path and page id: ``com,example,www)/path 00000000000000000007``. A null URL counts as empty."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#:]*", 0))
    path = F.regexp_replace(F.regexp_replace(rest, r"^[^/?#]*", ""), r"\s", "%20")
    reversed_host = F.array_join(F.reverse(F.split(F.regexp_replace(host, r"\s", "%20"), r"\.")), ",")
    return F.concat(reversed_host, F.lit(")"), path, F.lit(" "), F.format_string("%020d", page_id))


def _record(kind: str, row: dict, payload: bytes, date: str) -> bytes:
    """One compressed record; a revisit has the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{RECORD_ID}{row['page_id']}>", f"WARC-Date: {date}", f"WARC-Target-URI: {quote(row['url'] or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{row['digest']}"]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{RECORD_ID}{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, GZIP)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, captured: datetime | None = None) -> DataFrame:
    """Write a record per page (page_id, url, html) and return the captures: url_key, file, offset, length.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    largest page_id is stored, the others refer to it. A null html is an empty
    payload. page_id must be unique. The records are dated ``captured``, or now.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", "html", url_key(F.col("url"), F.col("page_id")).alias("url_key"), F.sha1(payload).alias("digest"))
    large = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1(payload).alias("digest"))
    originals = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, offset = None, None, 0
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                if out is None:
                    file = new_file(folder, ".warc.gz")
                    out = open_output(file)
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                kind = "revisit" if row["refers_to"] not in (None, row["page_id"]) else "response"
                record = _record(kind, row, (row["html"] or "").encode(), date)
                out.write(record)
                found.append((row["url_key"], file, offset, len(record)))
                offset += len(record)
            columns = zip(*found) if found else ((), (), (), ())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["url_key", "file", "offset", "length"])
        if out is not None:
            out.close()

    return stored(hashed.join(originals, "digest", "left").mapInArrow(run, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Write the captures as sorted, compressed blocks with a directory each: (first_key, file, directory) per index file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, offset, directory, lines = None, None, 0, [], []

        def flush() -> None:
            nonlocal offset, lines
            block = zlib.compress("\n".join(lines).encode())
            out.write(block)
            directory.append((lines[0].split("\t")[0], offset, len(block)))
            offset, lines = offset + len(block), []

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    file = new_file(folder, ".index")
                    out = open_output(file)
                lines.append("\t".join(map(str, row.values())))
                if len(lines) == lines_per_block:
                    flush()
        if out is not None:
            if lines:
                flush()
            out.write(json.dumps(directory).encode())
            out.close()
            yield pa.record_batch([pa.array([directory[0][0]]), pa.array([file]), pa.array([offset])], ["first_key", "file", "directory"])

    by_key = captures.select("url_key", "file", "offset", "length").repartitionByRange("url_key").sortWithinPartitions("url_key")
    return stored(by_key.mapInArrow(run, "first_key string, file string, directory long"), "index")


def find_captures(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Captures of the given url_key values; unknown keys give no rows. The driver holds one row per index file."""
    ranges = sorted(tuple(r) for r in index.collect())
    first_keys = [r[0].encode() for r in ranges]

    @F.arrow_udf("int")
    def range_of(wanted: pa.Array) -> pa.Array:
        return pa.array([max(0, bisect.bisect_right(first_keys, k.encode()) - 1) for k in wanted.to_pylist()], pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, source, directory, firsts, captures = None, None, None, [], [], {}
        for batch in batches:
            found = []
            for key, wanted in zip(batch.column("url_key").to_pylist(), batch.column("range").to_pylist()):
                if wanted != number:
                    if source is not None:
                        source.close()
                    number, block, source = wanted, None, open_input(ranges[wanted][1])
                    directory = json.loads(source.read_at(source.size() - ranges[wanted][2], ranges[wanted][2]))
                    firsts = [d[0].encode() for d in directory]
                at = max(0, bisect.bisect_right(firsts, key.encode()) - 1)
                if at != block:
                    block = at
                    lines = zlib.decompress(source.read_at(directory[at][2], directory[at][1])).decode().split("\n")
                    captures = {line.split("\t")[0]: line.split("\t") for line in lines}
                if key in captures:
                    _, file, offset, length = captures[key]
                    found.append((key, file, int(offset), int(length)))
            columns = zip(*found) if found else ((), (), (), ())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["url_key", "file", "offset", "length"])
        if source is not None:
            source.close()

    if not ranges:
        return keys.sparkSession.createDataFrame([], CAPTURE)
    placed = keys.select("url_key").where("url_key is not null").withColumn("range", range_of("url_key"))
    return placed.repartitionByRange("range", "url_key").sortWithinPartitions("range", "url_key").mapInArrow(run, CAPTURE)


def parse_record(record: bytes) -> dict:
    """Fields of one compressed record; a stored payload is checked against its digest."""
    head, _, block = zlib.decompress(record, GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID)) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload.decode() if fields["WARC-Type"] == "response" else None,
    }


def read_records(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read captures by byte range: page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload (null for revisits)."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload]
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = []
                for row in batch.slice(at, 500).to_pylist():
                    if row["file"] != file:
                        if source is not None:
                            source.close()
                        file, source = row["file"], open_input(row["file"])
                    record = parse_record(source.read_at(row["length"], row["offset"]))
                    found.append([record[n] for n in names])
                yield pa.record_batch([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, zip(*found))], names)
        if source is not None:
            source.close()

    by_place = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return by_place.mapInArrow(run, ", ".join(f"{n} {'long' if n in types else 'string'}" for n in names))
