"""Mix the sources of a corpus to target weights, in an evenly spread order.

Golden-ratio points fall through the cumulative shares of the sources, which
gives every stretch of the schedule nearly the same mix.  The n-th slot of a
source takes the n-th block of its shuffled words.  All blocks hold the same
number of words, so documents may be split between neighbouring blocks.  The
mix itself is a table of such pieces with their texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from pricelens.llm.fingerprints import text_blocks, word_spans
from pricelens.llm.tables import read_table, with_further_columns
from pricelens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Parts into which running totals and the unit interval are split, so that no source is one task.
PARTS = 4096
#: Two codes that tell which text a row holds; together they have 96 bits.
CODES = ("_code", "_check")


def _running(df: DataFrame, value: str, order: Sequence[str]) -> DataFrame:
    """Column ``until``: total of ``value`` per source up to each row, by (part, *order)."""
    parts = (df.groupBy("place", "part").agg(F.sum(value).alias("whole"))
             .withColumn("ahead", F.sum("whole").over(Window.partitionBy("place").orderBy("part"))
                         - F.col("whole")).drop("whole"))
    within = Window.partitionBy("place", "part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("inside", F.sum(value).over(within)).join(parts, ["place", "part"])
            .withColumn("until", F.col("ahead") + F.col("inside")).drop("ahead", "inside"))


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, most: float) -> DataFrame:
    """Words to take from each source: source, place (its rank), source_size and target.

    Sources are ranked by code point, null last, and take ``weights`` in turn.
    Targets share ``volume`` times all words by weight.  None exceeds ``most``
    times its source; the excess goes to the others by weight.  There is one
    row per source, so the table is ranked in one task.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.col("place"), F.lit(len(weights))).cast("int") + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(
                   Window.orderBy(F.col("source").asc_nulls_last())).cast("bigint") - 1)
               .withColumn("weight", weight).withColumn("cap", most * F.col("source_size")))
    # Sources reach their cap in the order of cap to weight; the highest level among the rows is
    # that of the sources below their cap.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    level = ((volume * F.sum("source_size").over(everything) - F.sum("cap").over(filled) + F.col("cap"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight")))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "place", "source_size", "target"))


def slot_schedule(sources: DataFrame, block: int) -> DataFrame:
    """Slots of the mix: position, place, and which block of which pass the slot takes.

    ``words`` is how far into its pass the source is used.  A slot that the
    points do not reach comes after all others.
    """
    spark = sources.sparkSession
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")), F.lit(1)) - 1)
    wanted = (sources.filter("source_size > 0 and round(target) > 0")
              .withColumn("pass", F.explode(passes))
              .withColumn("words", F.least("source_size", F.round("target").cast("bigint")
                                           - F.col("pass") * F.col("source_size")))
              .filter("words > 0").withColumn("blocks", F.ceil(F.col("words") / block)))
    shares = (wanted.groupBy("place").agg(F.sum("blocks").alias("slots"))
              .withColumn("high", F.sum("slots").over(Window.orderBy("place")))
              .withColumn("all", F.sum("slots").over(Window.partitionBy()))
              .select("place", ((F.col("high") - F.col("slots")) / F.col("all")).alias("low"),
                      (F.col("high") / F.col("all")).alias("high"), "all")).checkpoint()
    total = shares.agg(F.max("all")).first()[0] or 0
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * PARTS), F.least(F.floor(F.col("high") * PARTS), F.lit(PARTS - 1)))))
    # The product is taken in two parts, to keep its fraction exact for long schedules.
    step = 1 << 20
    far = (F.floor(F.col("position") / step) * (GOLDEN * step % 1)) % 1
    points = (spark.range(total).withColumnRenamed("id", "position")
              .withColumn("point", (far + (F.col("position") % step) * GOLDEN) % 1)
              .withColumn("cell", F.floor(F.col("point") * PARTS)))
    drawn = (points.join(cells, "cell").filter("point >= low and point < high")
             .select("place", "position", F.floor(F.col("position") / PARTS).alias("part"),
                     F.lit(1).alias("one")))
    ranked = _running(drawn, "one", ["position"]).select("place", "position",
                                                         (F.col("until") - 1).alias("nth"))
    before = F.coalesce(F.sum("blocks").over(Window.partitionBy("place").orderBy("pass").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    return (wanted.withColumn("before", before)
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("nth", F.col("before") + F.col("block")).join(ranked, ["place", "nth"], "left")
            .select(F.coalesce("position", F.lit(total) * (F.col("place") + 1) + F.col("nth")).alias("position"),
                    "place", "pass", "block", "words"))


def text_codes() -> list[Column]:
    """The columns ``CODES`` of a row, from its id, source and text."""
    own = ("doc_id", "source", "text")
    return [F.xxhash64(*own).alias(CODES[0]), F.hash(*own).alias(CODES[1])]


def sized_documents(docs: DataFrame) -> DataFrame:
    """Source, word count and codes of each row, under a row number of its own."""
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
                        .alias("size"), *text_codes()).checkpoint())


def mixed_pieces(sizes: DataFrame, sources: DataFrame, block: int = 1024, seed: int = 0) -> DataFrame:
    """The mix in order: position, row, pass, first_word and n_words of each piece of a document."""
    order = F.xxhash64("doc_id", F.lit(seed))
    places = sources.select(F.col("source").alias("owner"), "place")
    tape = _running(sizes.filter("size > 0").join(places, F.col("source").eqNullSafe(F.col("owner")))
                    .select("row", "place", "size", order.alias("order"),
                            F.pmod(order, F.lit(PARTS)).alias("part")), "size", ["order", "row"])
    start = F.col("until") - F.col("size")
    pieces = (tape.withColumn("start", start)
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block),
                                                        F.floor((F.col("until") - 1) / block)))))
    first = F.greatest(F.col("start"), F.col("block") * block)
    last = F.least("until", (F.col("block") + 1) * block, "words")
    return (pieces.join(slot_schedule(sources, block), ["place", "block"])
            .select("position", "row", "pass", (first - F.col("start")).alias("first_word"),
                    (last - first).alias("n_words")).filter("n_words > 0"))


def cut_texts(docs: DataFrame) -> DataFrame:
    """One row per entry of ``_pieces``, with the words of that piece as ``text``.

    A piece reaches up to the next word, and the outer ones to the ends of the
    text, so the pieces of a whole document join to its text.
    """
    kept = [f for f in docs.schema if f.name not in ("_pieces", *CODES)]
    schema = StructType(list(kept))
    for name in ("position", "pass", "taken", "_row"):
        schema = schema.add(name, LongType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch["_pieces"].value_parent_indices().to_numpy()
            pieces = batch["_pieces"].flatten()
            position, turn, row, first_word, n_words = (c.to_numpy() for c in pieces.flatten())
            for first, end, data, offsets in text_blocks(batch["text"]):
                low, high = np.searchsorted(owners, [first, end])
                own, skip, size = owners[low:high] - first, first_word[low:high], n_words[low:high]
                starts, _, firsts = word_spans(data, offsets)
                starts, last = np.append(starts, len(data)), firsts[own] + skip + size
                begins = np.where(skip == 0, offsets[own], starts[firsts[own] + skip])
                ends = np.where(last == firsts[own + 1], offsets[own + 1], starts[last])
                whole, rows = data.tobytes(), batch.take(pa.array(owners[low:high]))
                texts = pa.array([whole[a:b] for a, b in zip(begins, ends, strict=True)], pa.binary())
                columns = [texts.cast(pa.string()) if f.name == "text" else rows[f.name] for f in kept]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(c[low:high]) for c in (position, turn, n_words, row)], schema.names)

    return docs.mapInArrow(cut, schema)


def mixed_texts(docs: DataFrame, sizes: DataFrame, sources: DataFrame, block: int = 1024,
                seed: int = 0) -> DataFrame:
    """The pieces of the mix with their words: ``docs`` with position, pass, taken and _row.

    Texts are found by their codes, so they are neither stored nor numbered a
    second time.  Of rows with the same id, source and text, one stands for all.
    """
    fields = [F.col(c).cast("bigint") for c in ("position", "pass", "row", "first_word", "n_words")]
    pieces = (mixed_pieces(sizes, sources, block, seed).join(sizes.select("row", *CODES), "row")
              .groupBy(*CODES).agg(F.collect_list(F.struct(*fields)).alias("_pieces")))
    plain = docs.drop("position", "pass", "taken").withColumn("text", F.col("text").cast("string"))
    same = Window.partitionBy(*CODES).orderBy(*CODES)
    once = (plain.select("*", *text_codes()).withColumn("_copy", F.row_number().over(same))
            .filter("_copy = 1").drop("_copy"))
    return cut_texts(once.join(pieces, [*CODES]))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5,
                most: float = 2.0, block: int = 1024, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns doc_id, size, source_size, target (both of its source) and taken,
    one row per row of ``docs``.  Every source yields its target, rounded to
    words.  Null and blank texts have size 0 and give nothing; a null source
    is a source.  Repeated rows each count.  Ties in the shuffled order fall
    between rows of one id and source only.  Further columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "source", "text")
    sizes = sized_documents(docs)
    sources = source_targets(sizes, weights, volume, most).checkpoint()
    taken = (mixed_texts(docs, sizes, sources, block, seed).groupBy(F.col("_row").alias("row"))
             .agg(F.sum("taken").alias("taken")))
    return (sizes.join(taken, "row", "left").alias("d")
            .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5,
                    most: float = 2.0, block: int = 1024, seed: int = 0) -> DataFrame:
    """The mix itself, in order: one row per piece of a document, with its words as ``text``.

    Adds ``position`` in the mix, ``pass`` (0 when the source is first used, 1
    when its words repeat) and ``taken``, the number of words; columns of those
    names are replaced.  Words that the mix does not take are left out.  Pieces
    of one block share a position.  Further columns are those of the document,
    whatever their names.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def mix(rows: DataFrame) -> DataFrame:
        sizes = sized_documents(rows)
        sources = source_targets(sizes, weights, volume, most).checkpoint()
        return mixed_texts(rows, sizes, sources, block, seed).drop("_row").orderBy("position")

    return with_further_columns(docs.drop("position", "pass", "taken"), ("doc_id", "source", "text"), mix)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes from each document."""
    return mix_sources(read_table(spark, folder, "documents"))
