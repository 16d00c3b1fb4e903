import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import functions as F

from eventlens.llm import warc


def test_pages_come_back_by_key(spark, tmp_path):
    large = "é" * 600
    pages = [(1, "http://a.example.org/x y", large), (2, "https://A.example.org:80/x?q=1", large), (3, None, large + "!"), (4, "", None), (5, "no url\r\n", "short"), (6, "http://b.org", "short"), (70, "http://b.org", large)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    captures = warc.write_archives(df, str(tmp_path / "archives"))
    index = warc.write_index(captures, str(tmp_path / "index"), lines_per_block=2)
    keys = df.select(warc.url_key(F.col("url"), F.col("page_id")).alias("url_key"))
    unknown = spark.createDataFrame([("",), ("zz)/ 1",), (None,)], "url_key string")
    got = {r.page_id: r for r in warc.read_records(warc.find_captures(keys.union(unknown), index)).collect()}
    assert set(got) == {p[0] for p in pages}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = html == large and page_id != 70
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", 70, None) if revisit else ("response", None, html or ""))


def test_keys_reverse_the_host(spark):
    row = spark.createDataFrame([(7, "https://www.Example.com/a?b")], "page_id long, url string").select(warc.url_key(F.col("url"), F.col("page_id"))).head()
    assert row[0] == "com,example,www)/a?b 00000000000000000007"


def test_records_are_dated(spark, tmp_path):
    page = spark.createDataFrame([(1, "http://a.org", "x")], "page_id long, url string, html string")
    capture = warc.write_archives(page, str(tmp_path), captured=datetime(2026, 3, 1, 12, tzinfo=UTC)).head()
    assert b"\r\nWARC-Date: 2026-03-01T12:00:00Z\r\n" in gzip.decompress(Path(capture.file.removeprefix("file:")).read_bytes())


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc.write_index(warc.write_archives(none, str(tmp_path / "a")), str(tmp_path / "i"))
    assert warc.find_captures(spark.createDataFrame([("x",)], "url_key string"), index).collect() == []
