"""Archives read back against the pages that were written."""

from __future__ import annotations

import hashlib

from pricelens.llm import warc
from pricelens.llm.warc import read_archives, resolve_revisits, write_archives

LONG = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1000


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 2000)
    pages = [(1, "http://a/1", LONG), (5, "http://a/5 b\r\nX: y", LONG), (3, None, LONG), (4, "u", "short"),
             (6, "u", "short"), (7, "u", None), (8, "u", ""), (None, "u", LONG), (9, "u", LONG + "y"), (9, "u", LONG + "y"),
             (10, "u", "long page " * 70_000)]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages],
                               "page_id bigint, url string, html string, digest string, refers_to int").repartition(3)
    write_archives(df, str(tmp_path / "a"))
    records = read_archives(spark, str(tmp_path / "a"))
    assert records.filter("payload is null").count() == 3
    got = sorted(((r.page_id or 0, r.payload.decode(), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in resolve_revisits(records).collect()), key=str)
    assert got == sorted(((page or 0, html or "", len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest(),
                           *(("revisit", 5) if html == LONG and page != 5 else ("response", None)))
                          for page, _, html in pages), key=str)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
