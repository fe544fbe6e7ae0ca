"""Groups of near-duplicate documents by word shingles.

SuperMinHash signatures are cut into bands; documents that share a band are
candidates, and every link is confirmed on the full shingle sets.  Documents
with equal sets are one candidate, so exact copies cost nothing further.

Candidates are never expanded into all pairs.  All members of a band are first
compared with its most central one, which shares the most bands with others.
That joins nearly all that belongs together.  Members that are still apart
from it are then compared with the rest in blocks of bounded size, and only
the links found leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import mix, prefix_sums, span_codes, text_blocks
from pricelens.llm.superminhash import shingle_sets, signatures
from pricelens.llm.tables import read_table
from pricelens.operators.components import component_roots
from pricelens.operators.skew import frequent_keys, join_spread
from pricelens.session import ensure_checkpoint_dir

#: Shingles in a block of documents that are compared with another block.
BLOCK_SHINGLES = 1 << 20
SIGNED_DDL = "doc_id bigint, n_shingles bigint, set_code bigint, bands array<bigint>"


def signed_documents(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Set size, a code of the whole set and one code per band for each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                codes, firsts = shingle_sets(data, offsets, shingle)
                table = signatures(codes, firsts, bands * rows)
                steps = np.arange(0, table.size + 1, rows)
                banded = span_codes(prefix_sums(mix(table.ravel())), steps[:-1], steps[1:])
                banded = mix(banded.reshape(-1, bands) + np.arange(bands, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(np.diff(firsts)),
                     pa.array(span_codes(prefix_sums(codes), firsts[:-1], firsts[1:]).view(np.int64)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(0, banded.size + 1, bands, dtype=np.int32)),
                         pa.array(banded.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "set_code", "bands"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(sign, SIGNED_DDL))


def shingled_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """The full shingle set of each document, as an array of codes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                codes, firsts = shingle_sets(data, offsets, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first),
                     pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)),
                                              pa.array(codes.view(np.int64)))], ["id", "codes"])

    return docs.select("doc_id", "text").mapInArrow(cut, "id bigint, codes array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose sets share at least ``percent`` of their union.

    ``hubs`` holds the frequent values of ``dst``.
    """
    shared = F.size(F.array_intersect("a", "b"))
    return (join_spread(pairs.join(sets.select(F.col("id").alias("src"), F.col("codes").alias("a")), "src"),
                        sets.select(F.col("id").alias("dst"), F.col("codes").alias("b")), hubs, "dst", "src")
            .withColumn("shared", shared)
            .filter(100 * F.col("shared") >= percent * (F.size("a") + F.size("b") - F.col("shared")))
            .select("src", "dst"))


def central_pairs(banded: DataFrame) -> DataFrame:
    """Pairs (src, dst) of each member of a shared band and the band's most central member."""
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    frequent = frequent_keys(shared, "band")
    members = join_spread(banded, shared, frequent, "band", "id").checkpoint()
    ties = members.groupBy("id").agg(F.sum("n").alias("ties"))
    centres = (members.join(ties, "id").groupBy("band")
               .agg((-F.max(F.struct("ties", -F.col("id")))["col2"]).alias("dst")))
    return (join_spread(members, centres, frequent, "band", "id").select(F.col("id").alias("src"), "dst")
            .filter("src != dst").distinct())


def links_apart(pairs: DataFrame, roots: DataFrame, sets: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Links between members of one centre that the centre itself does not join.

    Documents apart from their centre meet all members of that centre, block by
    block.  One link is returned for each such document and group it reaches.
    """
    groups = pairs.select("dst", F.col("src").alias("id")).unionByName(
        pairs.select("dst", F.col("dst").alias("id")).distinct())
    placed = (groups.join(roots, "id", "left")
              .select("dst", "id", F.coalesce("component", "id").alias("root")))
    # Only documents apart from their centre are compared with all others, so a large
    # group is copied once per block of these and not once per block of its own.
    by_root = (placed.join(sets.select("id", F.size("codes").alias("n")), "id").groupBy("dst", "root")
               .agg(F.sum("n").alias("n"), F.count("*").alias("members"),
                    F.max(F.when(F.col("id") == F.col("dst"), F.col("root"))).alias("middle")))
    split = (by_root.groupBy("dst")
             .agg(F.max("middle").alias("middle"), F.sum("members").alias("members"),
                  F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"),
                  F.ceil(F.sum(F.when(F.col("middle").isNull(), F.col("n"))) / BLOCK_SHINGLES).alias("apart_parts"))
             .filter("members > 2 and apart_parts > 0").drop("members"))
    members = join_spread(placed, split, hubs, "dst", "id")

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), parts)

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1))

    theirs = members.select("dst", "id", "root", F.lit(False).alias("apart"), own("parts").alias("theirs"),
                            every("apart_parts").alias("mine"))
    mine = members.filter("root != middle").select(
        "dst", "id", "root", F.lit(True).alias("apart"), every("parts").alias("theirs"),
        own("apart_parts").alias("mine"))

    def compare(table: pa.Table) -> pa.Table:
        apart = table["apart"].to_numpy()
        ids, roots_, codes = table["id"].to_numpy(), table["root"].to_numpy(), table["codes"].combine_chunks()
        sizes = np.diff(np.asarray(codes.offsets))
        ends = np.cumsum(sizes)
        flat = codes.flatten().to_numpy()
        rest = np.repeat(~apart, sizes)
        owners = np.repeat(np.arange(len(ids)), sizes)[rest]
        order = np.argsort(flat[rest], kind="stable")
        known, owners = flat[rest][order], owners[order]
        found = []
        for row in np.flatnonzero(apart):
            own = flat[ends[row] - sizes[row]:ends[row]]
            low, high = np.searchsorted(known, own, "left"), np.searchsorted(known, own, "right")
            counts = high - low
            at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[at], minlength=len(ids))
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[row] - shared)) & ~apart
                                  & (roots_ != roots_[row]))
            _, once = np.unique(roots_[near], return_index=True)
            found += [(ids[row], ids[other]) for other in near[once]]
        src, dst = zip(*found, strict=True) if found else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return (theirs.unionByName(mine).join(sets, "id").groupBy("dst", "mine", "theirs")
            .applyInArrow(compare, "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, percent: int = 75, shingle: int = 5, bands: int = 32,
                    rows: int = 4) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union, transitively.

    Words are runs of characters other than space and U+0009 to U+000D,
    lower-cased from A to Z.  A text of fewer than ``shingle`` words is one
    shingle; one without words, or null, has none and is linked with nothing.

    Returns doc_id, n_shingles, component_id (the least id of the group) and
    kept (true for that document).  Rows that share an id are one document of
    the groups.  A row without an id is linked with nothing and kept, with a
    null component_id.  Further columns of ``docs`` are ignored.  At the
    default bands, five pairs in a million at exactly 75 percent share no band.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signed_documents(docs, shingle, bands, rows).checkpoint()
    sets_of = ["set_code", "n_shingles"]
    heads = (signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*sets_of)
             .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("id"))
             .select("id", "bands").checkpoint())
    pairs = central_pairs(heads.select(F.explode("bands").alias("band"), "id")).checkpoint()
    hubs = frequent_keys(pairs.groupBy("dst").agg(F.count("*").alias("n")), "dst")
    likely = pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst")).distinct()
    sets = shingled_documents(docs.join(likely, "doc_id", "left_semi"), shingle).checkpoint()
    links = confirmed(pairs, sets, hubs, percent).checkpoint()
    further = links_apart(pairs, component_roots(links), sets, hubs, percent)
    roots = component_roots(links.unionByName(further))

    heads = (signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*sets_of)
             .agg(F.min("doc_id").alias("id")).join(roots, "id", "left")
             .select(*sets_of, F.coalesce("component", "id").alias("root")))
    return (signed.drop("bands").join(heads, sets_of, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate group.

    Of rows that share an id, one stays.  Rows without an id all stay.
    """
    kept = near_duplicates(docs).filter("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter(F.col("doc_id").isNull()))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))
