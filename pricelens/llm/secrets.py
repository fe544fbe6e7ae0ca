"""Find credentials in texts and tell live ones from widely copied examples.

Candidates are found by their form.  A hash of each value is then counted
over the whole corpus by distinct texts and distinct owners: a value that many
owners hold in texts of their own is an example from some manual, as is one in
very many texts of a single owner.  Any other looks live, also if copies of the
text that holds it have spread.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import text_blocks
from pricelens.llm.tables import read_table, with_further_columns
from pricelens.session import ensure_checkpoint_dir

ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
#: A long token with digits, capitals and small letters, outside the forms above.
BARE = re.compile(rb"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                  rb"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "bare")
SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("code", pa.string())])
FOUND_DDL = ("doc_id bigint, owner string, text_code bigint, "
             "spans array<struct<start:int,kind:int,end:int,code:string>>")


def secret_spans(text: bytes) -> list[tuple[int, int, int, bytes]]:
    """(start, kind, end, value) of each candidate in UTF-8 bytes, by start and kind."""
    found = []
    # Lower-casing A-Z keeps all positions and lets the keywords be matched as they stand.
    for match in ASSIGN.finditer(text.lower()):
        if match.end() - match.start(1) >= 8:
            found.append((match.start(), 0, match.end(), text[match.start(1):match.end()]))
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = list(found)
    for match in BARE.finditer(text):
        if all(match.end() <= start or match.start() >= end for start, _, end, _ in known):
            found.append((match.start(), 3, match.end(), match[0]))
    return sorted(found)


def find_candidates(docs: DataFrame, owner: str = "source") -> DataFrame:
    """doc_id, owner, a code of the text and candidate spans of every text; positions count code points."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for _, _, data, offsets in text_blocks(batch["text"]):
                whole = data.tobytes()
                for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                    text, at, points, row = whole[low:high], 0, 0, []
                    for start, kind, end, value in secret_spans(text):
                        points += len(text[at:start].decode())
                        at = start
                        row.append({"start": points, "kind": kind, "end": points + end - start,
                                    "code": blake2b(value, digest_size=16).hexdigest()})
                    spans.append(row)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["owner"], batch["text_code"], pa.array(spans, pa.list_(SPAN))],
                ["doc_id", "owner", "text_code", "spans"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col(owner).cast("string").alias("owner"),
                        F.xxhash64(F.col("text").cast("string")).alias("text_code"), F.col("text").cast("string"))
            .mapInArrow(scan, FOUND_DDL))


def scan_secrets(docs: DataFrame, common_owners: int = 3, common_texts: int = 100) -> DataFrame:
    """Credentials in each text, with how widely the corpus shares their values.

    A value is an example if ``common_owners`` sources or more hold it, in as
    many different texts, or if ``common_texts`` different texts hold it,
    whatever their source.  Any other value is live.  Exact copies are one
    text; near copies are different texts.  Bare tokens, which have no keyword
    or prefix to vouch for them, are reported only if live.  Null sources are
    one owner.

    Returns one row per row of ``docs``: doc_id and ``secrets``, an array of
    (start, kind, end, live) by start and kind, with positions in code points
    and ends exclusive.  It is empty for null and empty texts.  Rows that
    repeat an id each get their own result.  Further columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = (find_candidates(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    each = found.select("row", "owner", "text_code", F.inline("spans"))
    # Counts of distinct values are summed up within tasks, so a value found everywhere is no hot key.
    holders = each.groupBy("code").agg(F.count_distinct(F.xxhash64("owner")).alias("owners"),
                                       F.count_distinct("text_code").alias("texts"))
    example = (F.least("owners", "texts") >= common_owners) | (F.col("texts") >= common_texts)
    judged = (each.join(holders.select("code", (~example).alias("live")), "code").filter((F.col("kind") < 3) | F.col("live"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live")))
                                  .alias("secrets")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
    return (found.select("row", "doc_id").join(judged, "row", "left")
            .select("doc_id", F.coalesce("secrets", none).alias("secrets")))


def redact_live_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each live credential in ``text`` replaced by ``mark``.

    Rows without an id, or whose id stands twice, are redacted by the spans of
    their own text, since spans are looked up by id and text.  Further columns
    stay as they are, whatever their names.
    """
    return with_further_columns(docs, ("doc_id", "source", "text"), lambda rows: _redacted(rows, mark))


def _redacted(docs: DataFrame, mark: str) -> DataFrame:
    keyed = docs.withColumn("_text_key", F.xxhash64("doc_id", "text"))
    marked = keyed.select(F.col("_text_key").alias("doc_id"), "source", "text")
    live = (scan_secrets(marked).withColumn("_live", F.filter("secrets", lambda s: s["live"]))
            .filter(F.size("_live") > 0).select(F.col("doc_id").alias("_text_key"), "_live")
            .dropDuplicates(["_text_key"]))
    # Spans may overlap; the accumulator holds the text so far and how far it reaches.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    text = F.aggregate("_live", start, lambda state, span: F.struct(
        F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(
            state["done"], F.substr("text", state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
        .alias("done"), F.greatest(state["at"], span["end"]).alias("at")),
        lambda state: F.concat(state["done"], F.substr("text", state["at"] + 1)))
    return (keyed.join(live, "_text_key", "left")
            .withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(text))
            .select(*docs.columns))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, counted by kind and listed by position."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.col("secrets.kind")
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"))
