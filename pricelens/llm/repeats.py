"""Find windows that occur more than once in a corpus, in stages that narrow the search.

A window is a run of ``size`` values (words or bytes) within one document.
Shuffling every window of a corpus would move many times its size, so windows
travel in units:

1. ``elect``: neighbouring windows that elect the same shorter run inside them
   form a unit, named by that run.  Equal windows elect equal runs, so a unit
   whose run occurs once holds no repeated window and is dropped.
2. ``cut``: the windows left are cut into short stretches at places chosen by
   content, named by the whole text they cover.  Equal stretches are settled
   at once; one copy of each goes on.
3. ``single``: what is left is compared window by window, after a further
   election has dropped all that no other stretch can share.

A passage may stand in a third of all documents.  So before any shuffle, the
places of one Arrow batch that share a name are split: the first one is compared
with those of other batches, and the others, which are known to be repeated and
not to come first, are dealt out apart.  The task of a name gets one short row
per batch, however many places share the name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import (BYTE_CODES, elected, mix, prefix_sums, span_codes, text_blocks,
                                        window_codes, within_rows, word_codes)

PLACE = [pa.field("doc_id", pa.int64()), pa.field("doc_key", pa.int64()), pa.field("start", pa.int32()),
         pa.field("size", pa.int32())]
NAMES = [field.name for field in PLACE]
OTHERS = "array<struct<doc_id:bigint,doc_key:bigint,start:int,size:int>>"
UNITS_DDL = f"code bigint, doc_id bigint, doc_key bigint, start int, size int, others {OTHERS}"
#: One stretch in this many windows, on average, ends at a given window.
CUT_EVERY = np.uint64(32)

Values = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block of texts as one value per word."""
    return word_codes(data, offsets)


def byte_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block of texts as one value per byte."""
    return BYTE_CODES[data], offsets


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Texts dealt out by a number of their own, so that null and repeated ids are told apart."""
    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                        F.monotonically_increasing_id().alias("doc_key")).repartition("doc_key"))


def covered(ranges: pa.Array, firsts: np.ndarray, total: int, reach: int = 0) -> np.ndarray:
    """Mask over ``total`` values: is it in one of its row's (start, size + reach) ranges?"""
    offsets = np.asarray(ranges.offsets)
    flat = ranges.values
    rows = np.repeat(np.arange(len(ranges)), np.diff(offsets))
    low, high = offsets[0], offsets[-1]
    start = firsts[rows] + flat.field("start").to_numpy(zero_copy_only=False)[low:high]
    size = flat.field("size").to_numpy(zero_copy_only=False)[low:high]
    steps = np.bincount(start, minlength=total + 1)[:total + 1].astype(np.int32)
    steps -= np.bincount(start + size + reach, minlength=total + 1)[:total + 1].astype(np.int32)
    return np.cumsum(steps[:total]) > 0


def _elect(sums, alive, size, length):
    runs = window_codes(sums, length)
    chosen = elected(runs, size - length + 1)[alive]
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(alive, prepend=-2) != 1))
    return first, runs[chosen[first]]


def _cut(sums, alive, size):
    marks = window_codes(sums, size)[alive] % CUT_EVERY == 0
    first = np.flatnonzero(marks | (np.diff(alive, prepend=-2) != 1))
    last = np.append(first[1:], len(alive)) - 1
    return first, span_codes(sums, alive[first], alive[last] + size)


def _single(sums, alive, size):
    return np.arange(len(alive)), window_codes(sums, size)[alive]


def _grouped(codes: np.ndarray, places: pa.StructArray) -> Iterator[pa.RecordBatch]:
    """A row with the first place of each code, and one with its other places where there are any.

    ``others`` is null in the first kind of row, or empty if there are others.
    The second kind needs no comparison, so its code only spreads the rows.
    """
    ids = places.field("doc_id")
    order = np.lexsort((places.field("start").to_numpy(), ids.fill_null(0).to_numpy(),
                        ids.is_valid().to_numpy(zero_copy_only=False), codes))
    codes = codes[order]
    new = np.diff(codes, prepend=~codes[:1]) != 0
    heads = np.flatnonzero(new)
    extra = np.diff(np.append(heads, len(codes))) - 1
    again = extra > 0
    names = ["code", *NAMES, "others"]
    others = places.take(pa.array(order[~new]))
    empty = pa.array(np.zeros(len(heads) + 1, np.int32), mask=np.append(~again, False))
    yield pa.RecordBatch.from_arrays(
        [pa.array(codes[heads].view(np.int64)), *places.take(pa.array(order[heads])).flatten(),
         pa.ListArray.from_arrays(empty, others.slice(0, 0))], names)
    if again.any():
        offsets = np.append(0, np.cumsum(extra[again])).astype(np.int32)
        keys = others.field("doc_key").to_numpy()[offsets[:-1]].astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(mix(codes[heads[again]] ^ mix(keys)).view(np.int64)),
             *(pa.nulls(len(keys), field.type) for field in PLACE), pa.ListArray.from_arrays(pa.array(offsets), others)],
            names)


def units(texts: DataFrame, values: Values, size: int, form: str, length: int = 0) -> DataFrame:
    """Units of the windows in ``texts``, or in its column ``ranges`` where it has one.

    ``form`` is elect (by runs of ``length``), cut or single, as the module says.
    Elected units are only counted, so they leave out the document's id.
    """
    ranged = "ranges" in texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, places = [], []
            keys = batch["doc_key"].to_numpy()
            for first, end, data, offsets in text_blocks(batch["text"]):
                block, firsts = values(data, offsets)
                fits = within_rows(firsts, size)
                if ranged and len(fits):
                    fits &= covered(batch["ranges"].slice(first, end - first), firsts, len(fits))
                alive = np.flatnonzero(fits)
                if not len(alive):
                    continue
                sums = prefix_sums(block)
                if form == "elect":
                    heads, names = _elect(sums, alive, size, length)
                else:
                    heads, names = (_cut if form == "cut" else _single)(sums, alive, size)
                rows = np.searchsorted(firsts, alive[heads], side="right") - 1
                codes.append(names)
                ids = (pa.nulls(len(rows), pa.int64()) if form == "elect"
                       else batch["doc_id"].take(pa.array(rows + first)))
                places.append(pa.StructArray.from_arrays(
                    [ids, pa.array(keys[rows + first]), pa.array((alive[heads] - firsts[rows]).astype(np.int32)),
                     pa.array(np.diff(np.append(heads, len(alive))).astype(np.int32))], fields=PLACE))
            if codes:
                yield from _grouped(np.concatenate(codes), pa.concat_arrays(places))

    columns = ["doc_id", "doc_key", "text"] + ["ranges"] * ranged
    # Dealt out by name here, so that all that is asked of the units shares one shuffle.
    return texts.select(*columns).mapInArrow(run, UNITS_DDL).repartition("code")


def _apart() -> Column:
    """Does a row hold the other places of a name, and not a first one?"""
    return F.coalesce(F.size("others") > 0, F.lit(False))


def _places(found: DataFrame) -> DataFrame:
    return found.select(F.inline(F.when(_apart(), F.col("others")).otherwise(F.array(F.struct(*NAMES)))))


def repeated(found: DataFrame) -> DataFrame:
    """Places of all units whose name occurs more than once."""
    counted = found.withColumn("n", F.count("*").over(Window.partitionBy("code")))
    return _places(counted.filter("n > 1 or others is not null"))


def first_places(found: DataFrame) -> DataFrame:
    """The first place of each name, by document id and start."""
    return _ranked(found).filter((F.col("nth") == 1) & ~_apart()).select(*NAMES)


def later_places(found: DataFrame) -> DataFrame:
    """All places of each name but the first."""
    return _places(_ranked(found).filter((F.col("nth") > 1) | _apart()))


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("code").orderBy("doc_id", "start", "doc_key")
    return found.withColumn("nth", F.row_number().over(order))


def shared_windows(texts: DataFrame, stretches: DataFrame, values: Values, size: int) -> DataFrame:
    """Single windows of one copy of each stretch, where another stretch may hold them too.

    With one copy of each stretch left, the inside of a repeated passage stands
    alone, so electing runs again, now of three quarters of a window, leaves
    little but its edges.
    """
    copies = with_ranges(texts, first_places(stretches))
    edges = repeated(units(copies, values, size, "elect", -(-3 * size // 4)))
    return units(with_ranges(texts, edges), values, size, "single")


def with_ranges(texts: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with the places found in each as column ``ranges``."""
    ranges = places.groupBy("doc_key").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    return texts.join(ranges, "doc_key", how)
