"""Write pages as WARC archives in which a repeated payload is stored once.

Headers alone are shuffled by payload digest to choose one response for each
payload; the other records revisit it.  Spark's text writer writes the
archives: a WARC record ends with two line breaks, which is the row separator.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table
from pricelens.session import ensure_checkpoint_dir, new_run_dir

BREAK = "\r\n"
#: Records are handed on once they hold this many bytes.
BATCH_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_DDL = ("page_id bigint, url string, record_type string, refers_to bigint, "
              "payload binary, payload_bytes bigint, payload_digest string")


def revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, digest, refers_to) of the records that revisit another page's payload.

    Of equal payloads of ``least_bytes`` or more, the largest page_id is the response.
    """
    headers = (pages.select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"),
                            F.octet_length("html").alias("size"))
               .filter(F.col("size") >= least_bytes))
    responses = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    return (headers.join(responses, "digest")
            .filter(F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, per_file: int = 1000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped archives at ``path``.

    A null html is an empty payload and a null url leaves out its header.
    Rows that repeat the response's page_id are responses too; a row without
    an id can revisit a page but is never revisited.  An archive holds at most
    ``per_file`` records and must stay below 2 GB when compressed to be read
    again.  Further columns are ignored, and no rows make no records.
    """
    pages = (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")))
    known = revisits(pages, least_bytes)
    digest = F.sha1(F.encode("html", "UTF-8"))
    rows = pages.withColumn("digest", digest).alias("p").join(
        known.alias("r"), F.col("p.page_id").eqNullSafe(F.col("r.page_id"))
        & (F.col("p.digest") == F.col("r.digest")), "left")
    revisit = F.col("refers_to").isNotNull()

    def name(page):
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))

    def header(label, value):
        return F.concat(F.lit(label + ": "), value)

    http = F.concat(F.lit(BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                                      "Content-Length: "])),
                    F.octet_length("html").cast("string"), F.lit(BREAK * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    url = F.translate(F.regexp_replace("url", r"[\r\n]+", " "), " ", "+")
    head = F.concat_ws(
        BREAK, F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", name(F.col("p.page_id"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", url), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "p.digest")),
        F.when(revisit, header("WARC-Refers-To", name(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: " + PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")))
    (rows.select(F.concat(head, F.lit(BREAK * 2), block).alias("value"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive, in order, read one at a time."""
    while archive.readline():
        headers = {}
        while line := archive.readline().decode().removesuffix(BREAK):
            label, value = line.split(": ", 1)
            headers[label] = value
        yield headers, archive.read(int(headers["Content-Length"]))
        archive.read(len(BREAK) * 2)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives at ``path``; a revisit has a null payload and payload_bytes."""
    def page(name: str | None) -> int | None:
        number = name[len("<urn:page:"):-1] if name else "none"
        return None if number == "none" else int(number)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split(" ")[0] for part in RECORD_DDL.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for headers, block in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                    kind, payload, size = headers["WARC-Type"], None, None
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response":
                        payload = block[block.index(b"\r\n\r\n") + 4:]
                        size, digest = len(payload), sha1(payload).hexdigest()
                    rows.append((page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind,
                                 page(headers.get("WARC-Refers-To")), payload, size, digest))
                    held += len(block)
                    if held > BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
            .select("content").mapInArrow(parse, RECORD_DDL))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` in which every revisit has the payload and size of the response it refers to."""
    responses = (records.filter("record_type = 'response'").dropDuplicates(["page_id", "payload_digest"])
                 .select(F.col("page_id").alias("refers_to"), "payload_digest",
                         F.col("payload").alias("first_payload"), F.col("payload_bytes").alias("first_bytes")))
    return (records.join(responses, ["refers_to", "payload_digest"], "left")
            .select("page_id", "url", "record_type", "refers_to", "payload_digest",
                    F.coalesce("payload", "first_payload").alias("payload"),
                    F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes")))


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records read back."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    # Only sizes are resolved here, so payloads are dropped, and the archives are read once.
    ensure_checkpoint_dir(spark)
    records = read_archives(spark, path).withColumn("payload", F.lit(None).cast("binary")).checkpoint()
    return resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                            "refers_to")
