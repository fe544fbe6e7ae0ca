"""Audit how far the words of each source of a corpus differ from those of others.

A language's vocabulary is the terms that enough of its documents hold.  The
vocabularies of all languages become a minimal acyclic transducer, which gives
each term its place in sorted order.  Texts are then streamed through it, so
the second count moves small numbers instead of words.  Sources are compared
by the smoothed shares of all terms of their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm import transducer
from pricelens.llm.fingerprints import text_blocks, word_spans
from pricelens.llm.tables import read_table
from pricelens.operators.ordered import global_positions
from pricelens.session import ensure_checkpoint_dir

#: Texts are counted in blocks of about this many bytes.
BLOCK_BYTES = 1 << 22
#: Terms per transducer, and how many transducers a task holds at once (about 100 MB).
MACHINE_TERMS, HELD_MACHINES = 1 << 18, 8
#: Terms and sources that are compared in one task.
CHUNK_TERMS, CHUNK_SOURCES = 1024, 256

DOCS_DDL = "lang string, term string, docs bigint"
COUNTS_DDL = "lang string, source string, place bigint, n bigint"
MACHINE_DDL = "machine bigint, " + ", ".join(f"{name} binary" for name in transducer.FIELDS)
GAPS_DDL = "one bigint, other bigint, gap bigint"

#: Letters as they are, A-Z as a-z, and a space for every other byte.
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
for _first, _last, _shift in ((0x41, 0x5B, 0x20), (0x61, 0x7B, 0), (0x80, 0x100, 0)):
    _LETTERS[_first:_last] = np.arange(_first, _last) + _shift


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(letters, starts, stops, rows) of the terms in each block of texts of a batch."""
    for first, _, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
        letters = _LETTERS[data]
        starts, stops, firsts = word_spans(letters, offsets)
        yield letters, starts, stops, first + np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, counts = np.unique(keys, return_counts=True)
    return values, counts.astype(np.int64)


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, term and place (from 0, by language and term) of the terms in ``min_docs`` documents of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            lang_of = langs.indices.to_numpy().astype(np.int64)
            for letters, starts, stops, rows in _blocks(batch):
                ends = np.append(0, np.cumsum(stops - starts)).astype(np.int64)
                terms = pa.Array.from_buffers(pa.large_string(), len(starts), [
                    None, pa.py_buffer(ends), pa.py_buffer(letters[letters != 0x20])]).dictionary_encode()
                size = max(1, len(terms.dictionary))
                held, _ = _distinct(rows * size + terms.indices.to_numpy())
                found, n = _distinct(lang_of[held // size] * size + held % size)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(found // size)),
                     terms.dictionary.take(pa.array(found % size)).cast(pa.string()), pa.array(n)],
                    ["lang", "term", "docs"])

    kept = (docs.select("lang", "text").mapInArrow(count, DOCS_DDL).groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
            # No term holds the zero byte, so this sorts by language and then by term.
            .select("lang", "term", F.concat("lang", F.lit("\0"), "term").alias("key")))
    return global_positions(kept, ["key"]).select("lang", "term", "key", F.col("_gpos").alias("place"))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source of a language holds each of its kept terms: lang, source, place, n."""
    def pack(table: pa.Table) -> pa.Table:
        strings = sorted(key.encode() for key in table["key"].to_pylist())
        stored = transducer.pack(transducer.build(strings))
        return pa.table([table["machine"][:1], *([stored[name]] for name in transducer.FIELDS)],
                        names=["machine", *transducer.FIELDS])

    machines = (terms.select("key", F.floor(F.col("place") / MACHINE_TERMS).alias("machine"))
                .groupBy("machine").applyInArrow(pack, MACHINE_DDL).checkpoint())
    spark = docs.sparkSession
    found = spark.createDataFrame([], COUNTS_DDL)
    for first in range(0, machines.count(), HELD_MACHINES):
        held = machines.filter(F.col("machine").between(first, first + HELD_MACHINES - 1)).collect()
        shared = spark.sparkContext.broadcast([row.asDict() for row in held])
        found = found.unionByName(docs.mapInArrow(_recount(shared), COUNTS_DDL))
    return found.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def _recount(shared):
    """Counts the terms of texts by streaming them through the transducers in ``shared``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = [(row["machine"] * MACHINE_TERMS, transducer.unpack(row)) for row in shared.value]
        for batch in batches:
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            names = [f"{lang}\0".encode() for lang in langs.dictionary.to_pylist()]
            stops = np.cumsum([len(name) for name in names], dtype=np.int64)
            prefixes = (np.frombuffer(b"".join(names), dtype=np.uint8),
                        stops - [len(name) for name in names], stops)
            for letters, starts, ends, rows in _blocks(batch):
                for first, machine in machines:
                    # The languages are read once, and each word goes on from its own.
                    begun = transducer.follow(machine, *prefixes, *transducer.start(machine, len(names)))
                    lang = langs.indices.to_numpy()[rows]
                    states, places = transducer.follow(machine, letters, starts, ends, *(b[lang] for b in begun))
                    known = (states >= 0) & machine["final"][states]
                    keys, n = _distinct(group[rows[known]] * MACHINE_TERMS + places[known])
                    owner = keys // MACHINE_TERMS
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(pa.array(owner // len(sources.dictionary))),
                         sources.dictionary.take(pa.array(owner % len(sources.dictionary))),
                         pa.array(first + keys % MACHINE_TERMS), pa.array(n)], ["lang", "source", "place", "n"])

    return count


def share(count: Column, total: Column, terms: Column, extra: int, scale: int) -> Column:
    """1 + floor(scale * (count + extra) / (total + extra * terms)), without rounding on the way."""
    wide = [c.cast("decimal(19,0)") for c in (count + extra, F.greatest(total + extra * terms, F.lit(1)))]
    return F.lit(1) + F.call_function("div", F.lit(scale).cast("decimal(10,0)") * wide[0], wide[1])


def source_gaps(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Sum over a language's terms of the distance between the shares of two sources, for each two.

    ``sources`` has number, lang, rest (the share of a term that the source
    does not hold), first and terms (the places of its language).  ``shares``
    has number, place and share.  Each task compares some sources on some
    terms.  Returns both orders of each two: number, other and gap.
    """
    many = sources.groupBy("lang").agg(F.ceil(F.count("*") / CHUNK_SOURCES).alias("blocks"))
    placed = (sources.join(many, "lang").withColumn("block", F.pmod(F.xxhash64("number"), "blocks"))
              .select("number", "lang", "rest", "first", "terms", "blocks", "block"))
    last = F.greatest(F.col("first") + F.col("terms") - 1, "first")
    chunk = F.floor(F.col("place") / CHUNK_TERMS)
    bare = (placed.withColumn("chunk", F.explode(F.sequence(F.floor(F.col("first") / CHUNK_TERMS),
                                                            F.floor(last / CHUNK_TERMS))))
            .withColumn("terms", F.least(F.col("first") + F.col("terms"), (F.col("chunk") + 1) * CHUNK_TERMS)
                        - F.greatest("first", F.col("chunk") * CHUNK_TERMS))
            .select("number", "lang", "blocks", "block", "chunk", "terms", F.lit(None).cast("bigint").alias("place"),
                    F.col("rest").alias("share")))
    held = shares.join(placed.drop("terms"), "number").select(
        "number", "lang", "blocks", "block", chunk.alias("chunk"), F.lit(0).cast("bigint").alias("terms"),
        "place", "share")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    dealt = (bare.unionByName(held).select("*", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("blocks", "other"))

    def compare(table: pa.Table) -> pa.Table:
        number, place, value = (table[c].to_numpy() for c in ("number", "place", "share"))
        alone = table["place"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
        order = np.argsort(number[alone])
        names, rest = number[alone][order], value[alone][order]
        lows = table["block"].to_numpy()[alone][order] == table["low"][0].as_py()
        columns, column = np.unique(place[~alone], return_inverse=True)
        matrix = np.repeat(rest[:, None], len(columns), axis=1)
        matrix[np.searchsorted(names, number[~alone]), column] = value[~alone]
        absent = table["terms"].to_numpy()[alone].max(initial=0) - len(columns)
        both = table["low"][0].as_py() == table["high"][0].as_py()
        found = []
        for row in np.flatnonzero(lows):
            others = np.flatnonzero(np.arange(len(names)) != row if both else ~lows)
            gap = np.abs(matrix[others] - matrix[row]).sum(axis=1) + absent * np.abs(rest[others] - rest[row])
            found.append((np.full(len(others), names[row]), names[others], gap))
        one, two, gap = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, dtype=np.int64),) * 3
        if not both:
            one, two, gap = np.append(one, two), np.append(two, one), np.append(gap, gap)
        return pa.table({"one": one, "other": two, "gap": gap.astype(np.int64)})

    return (dealt.groupBy("lang", "chunk", "low", "high").applyInArrow(compare, GAPS_DDL)
            .groupBy(F.col("one").alias("number"), "other").agg(F.sum("gap").alias("gap")))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, extra: int = 5,
                      scale: int = 1_000_000_000) -> DataFrame:
    """How far each source differs from the others of its language, and by which terms.

    Terms are runs of a-z, A-Z (read as a-z) and characters from U+0080.  A
    language keeps those that ``min_docs`` of its documents hold; no other
    term counts.  A term's share in a source is a whole number of ``scale``
    parts, smoothed by ``extra`` further occurrences of every term.

    Returns lang, source, part, item, value and rank.  Part 'pair' has the
    other sources of the language by falling sum of the distances between
    shares; part 'term' has the ``top`` terms whose share exceeds that in the
    whole language by most.  Ties go by the item's UTF-8 bytes.  Null text,
    lang and source read as empty, and repeated rows count as documents each.
    Further columns are ignored.  A vocabulary of more than two million terms
    takes one pass over the texts for each two million.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = kept_terms(docs, min_docs).checkpoint()
    counts = term_counts(docs, terms).checkpoint()
    sizes = terms.groupBy("lang").agg(F.min("place").alias("first"), F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("bigint")
    sources = (docs.select("lang", "source").distinct().join(sizes, "lang", "left")
               .join(totals, ["lang", "source"], "left").na.fill(0, ["first", "terms", "total"])
               .select(F.monotonically_increasing_id().alias("number"), "*",
                       share(zero, F.col("total"), F.col("terms"), extra, scale).alias("rest")).checkpoint())
    shares = counts.join(sources, ["lang", "source"]).select(
        "number", "lang", "source", "place", share(F.col("n"), F.col("total"), F.col("terms"), extra, scale).alias("share"))

    names = sources.select(F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = (source_gaps(shares.select("number", "place", "share"), sources).join(names, "other")
             .join(sources.select("number", "lang", "source"), "number")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.col("gap").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    whole = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = (counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(whole, "lang")
             .select("place", share(F.col("n"), F.col("total"), F.col("terms"), extra, scale).alias("usual")))
    by_place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    marked = (shares.join(usual, "place").filter(F.col("share") > F.col("usual"))
              .select("lang", "source", "place", (F.col("share") - F.col("usual")).alias("value"))
              .withColumn("rank", F.row_number().over(by_place)).filter(F.col("rank") <= top)
              .join(terms.select("place", F.col("term").alias("item")), "place")
              .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
    return pairs.unionByName(marked)


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence(read_table(spark, folder, "documents"))
