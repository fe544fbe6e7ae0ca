"""Drop long lines that many documents hold, except in the last of them.

The lines to drop are not joined to the documents.  Each is known by a digest
of 128 bits.  Half of it is numbered by a minimal perfect hash, which leads to
three plain arrays: the other half of the digest, the number of documents that
hold the line, and the last of these.  The digests are split into shards, each
with arrays of its own.  Documents probe the arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import minimal_hash
from pricelens.llm.tables import read_table
from pricelens.session import ensure_checkpoint_dir

SPACE = b" \t\n\v\f\r"
#: Stands for a null id, which is smaller than all others.
NO_ID = -2 ** 63
#: Lines per shard, and lines to look up per task where lookups are shuffled.
SHARD_LINES, TASK_LINES = 1 << 17, 1 << 20
#: Up to this many lines, about 25 MB, all shards are sent to every task.
HELD_LINES = 1 << 20

HELD_DDL = "code bigint, print bigint, docs bigint, last_id bigint"
SHARD_DDL = "shard int, words binary, sizes binary, prints binary, docs binary, last_ids binary"
ASKED_DDL = "code bigint, print bigint, id bigint"
DROPPED_DDL = "id bigint, line binary, docs bigint"
KEPT_DDL = ("doc_id bigint, n_lines bigint, n_dropped bigint, most_docs bigint, kept_text string, "
            "kept_sha256 string")

#: For each document of a batch, the digests of the lines that it loses and how many documents hold each.
Losses = list[dict[bytes, int]]


def line_digests(text: bytes, shortest: int) -> list[bytes | None]:
    """One digest per line of a text, None for lines below ``shortest`` code points."""
    found = []
    for line in text.split(b"\n"):
        key = line.strip(SPACE).lower()
        long = len(key) >= shortest and (key.isascii() or len(key.decode("utf-8", "replace")) >= shortest)
        found.append(hashlib.blake2b(key, digest_size=16).digest() if long else None)
    return found


def _texts(batch: pa.RecordBatch) -> tuple[list[int], pa.Array]:
    return batch["doc_id"].fill_null(NO_ID).to_pylist(), batch["text"].cast(pa.binary()).fill_null(b"")


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


def held_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Every distinct long line, with the number of documents that hold it and the last of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[bytes, tuple[int, int]] = {}
            for doc_id, text in zip(*_texts(batch), strict=True):
                for line in set(line_digests(text.as_py(), shortest)) - {None}:
                    n, last = held.get(line, (0, NO_ID))
                    held[line] = n + 1, max(last, doc_id)
            codes = _halves(list(held)).view(np.int64)
            counts = np.array(list(held.values()), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*map(pa.array, [*codes.T.copy(), *counts.T.copy()])],
                                             ["code", "print", "docs", "last_id"])

    return (docs.mapInArrow(count, HELD_DDL).groupBy("code", "print")
            .agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id")))


def line_shards(lines: DataFrame, shards: int) -> DataFrame:
    """The hash and arrays of each shard of ``lines``."""
    def pack(table: pa.Table) -> pa.Table:
        codes = table["code"].to_numpy().view(np.uint64)
        words, sizes = minimal_hash.build(codes)
        place = np.argsort(minimal_hash.numbers(codes, words, sizes))
        arrays = [words, sizes, *(table[c].to_numpy()[place] for c in ("print", "docs", "last_id"))]
        return pa.table([table["shard"][:1], *([a.tobytes()] for a in arrays)],
                        names=["shard", "words", "sizes", "prints", "docs", "last_ids"])

    return (lines.withColumn("shard", F.pmod("code", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(pack, SHARD_DDL))


def probe(shard: dict[str, bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents hold each line (0 if the shard does not know it), and the last of them."""
    arrays = {name: np.frombuffer(shard[name], dtype=np.int64) for name in ("prints", "docs", "last_ids", "sizes")}
    at = minimal_hash.numbers(codes[:, 0], np.frombuffer(shard["words"], dtype=np.uint64), arrays["sizes"])
    known = (at >= 0) & (arrays["prints"][at] == codes[:, 1].view(np.int64))
    return np.where(known, arrays["docs"][at], 0), arrays["last_ids"][at]


def _probing(shards: dict[int, dict[str, bytes]], count: int) -> Callable[..., Losses]:
    """Finds the lines to drop by probing shards held in memory."""
    def losses(batch: pa.RecordBatch, ids: list[int], digests: list[list[bytes | None]]) -> Losses:
        lines = list({line for row in digests for line in row} - {None})
        codes = _halves(lines)
        known = {}
        home = codes[:, 0].view(np.int64) % count
        for number in np.unique(home).tolist():
            at = np.flatnonzero(home == number)
            if number in shards:
                docs, last = probe(shards[number], codes[at])
                known |= {lines[i]: (n, k) for i, n, k in zip(at.tolist(), docs.tolist(), last.tolist()) if n}
        return [{line: known[line][0] for line in row if line in known and known[line][1] != doc_id}
                for doc_id, row in zip(ids, digests, strict=True)]

    return losses


def _listed(batch: pa.RecordBatch, ids: list[int], digests: list[list[bytes | None]]) -> Losses:
    """The lines to drop, where the documents already carry them."""
    return [{lost["line"]: lost["docs"] for lost in row or []} for row in batch["lost"].to_pylist()]


def _with_losses(docs: DataFrame, index: DataFrame, shards: int, shortest: int) -> DataFrame:
    """``docs`` with the lines that each loses, found by shuffling digests to their shards."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = _texts(batch)
            lines = [list(set(line_digests(text.as_py(), shortest)) - {None}) for text in texts]
            codes = _halves([line for row in lines for line in row]).view(np.int64)
            owners = np.repeat(np.array(ids, dtype=np.int64), [len(row) for row in lines])
            yield pa.RecordBatch.from_arrays([*map(pa.array, codes.T.copy()), pa.array(owners)],
                                             ["code", "print", "id"])

    asked = (docs.mapInArrow(ask, ASKED_DDL)
             .withColumn("shard", F.pmod("code", F.lit(shards)).cast("int")))
    # A line that very many documents hold makes its shard large, so its lookups are dealt to several tasks.
    parts = F.broadcast(asked.groupBy("shard").agg(F.ceil(F.count("*") / TASK_LINES).alias("parts")))
    dealt = asked.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    copies = index.join(parts, "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")

    def find(lines: pa.Table, shard: pa.Table) -> pa.Table:
        codes = np.stack([lines["code"].to_numpy(), lines["print"].to_numpy()], axis=1).view(np.uint64)
        ids = lines["id"].to_numpy()
        docs_, last = (probe(shard.to_pylist()[0], codes) if shard.num_rows and len(codes)
                       else (np.zeros(len(codes), dtype=np.int64), ids))
        lost = np.flatnonzero((docs_ > 0) & (last != ids))
        return pa.table({"id": ids[lost], "line": pa.array([codes[i].tobytes() for i in lost], pa.binary()),
                         "docs": docs_[lost]})

    lost = (dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
            .applyInArrow(find, DROPPED_DDL).groupBy("id").agg(F.collect_list(F.struct("line", "docs")).alias("lost")))
    return docs.join(lost, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("id"), "left").drop("id")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, shortest: int = 40,
                        held: int = HELD_LINES) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them hold.

    Lines end at a line feed.  They are compared without white space at both
    ends and with A-Z read as a-z.  Lines of fewer than ``shortest`` code
    points always stay, and so do all copies of a line in the document with
    the largest id that holds it.  Up to ``held`` lines to drop are sent to
    every task; beyond that, digests are shuffled to them.  The result is the
    same.

    Returns doc_id, n_lines, n_dropped, most_docs (how many documents hold the
    most widespread of the dropped lines, null if none), kept_text and
    kept_sha256.  A null or empty text is one empty line.  Rows that repeat an
    id count as documents each, and all keep the line if that id is the
    largest.  A null id is the smallest.  Further columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    lines = held_lines(docs, shortest).filter(F.col("docs") >= min_docs).checkpoint()
    total = lines.count()
    shards = max(1, -(-total // SHARD_LINES))
    index = line_shards(lines, shards)
    if total <= held:
        arrays = spark.sparkContext.broadcast({row["shard"]: row.asDict() for row in index.collect()})
        losses = None
    else:
        docs, arrays, losses = _with_losses(docs, index, shards, shortest), None, _listed

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lost_lines = losses or _probing(arrays.value, shards)
        for batch in batches:
            ids, texts = _texts(batch)
            texts = texts.to_pylist()
            digests = [line_digests(text, shortest) for text in texts]
            rows = []
            for text, lines_, lost in zip(texts, digests, lost_lines(batch, ids, digests), strict=True):
                gone = [line in lost for line in lines_]
                if any(gone):
                    text = b"\n".join(line for line, g in zip(text.split(b"\n"), gone, strict=True) if not g)
                rows.append((len(gone), sum(gone), max(lost.values(), default=None), text.decode("utf-8", "replace"),
                             hashlib.sha256(text).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)],
                                             ["doc_id", "n_lines", "n_dropped", "most_docs", "kept_text", "kept_sha256"])

    return docs.mapInArrow(keep, KEPT_DDL)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because at least five documents hold them."""
    return (drop_repeated_lines(read_table(spark, folder, "documents"))
            .select("doc_id", "n_lines", "n_dropped", "kept_sha256"))
