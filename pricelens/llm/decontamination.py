"""Find benchmark items in documents, allowing for some edits.

By the q-gram lemma, a text that matches an item of m characters with at most
e edits shares at least m + 1 - q - q * e runs of q characters with it, all on
neighbouring diagonals.  Shared runs are counted in overlapping bands of
diagonals; only regions that reach the bound are aligned.

Shorter items are searched by shorter runs, so that the bound stays above one.
Items of a few characters leave no room for edits.  They are found where they
stand word for word, between word borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import LOWER_CODES, prefix_sums, span_codes, text_blocks, window_codes
from pricelens.llm.tables import read_table

LEAKS_DDL = "doc_id bigint, item_id bigint, edits int, start int, end int"
#: Items below this many bytes may be phrases of the language.
SHORT_BYTES = 32
#: A-Z read as a-z and all white space as a blank, as bytes and as codes.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[0x41:0x5B] += 0x20
PLAIN[0x09:0x0E] = 0x20
CODES = LOWER_CODES[PLAIN]
#: Bytes of letters and digits; all beyond ASCII count as such.
WORDLY = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])


def least_edits(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Least edits that turn ``item`` into some stretch of ``text``, and where that stretch ends.

    Alignments stay on the diagonals ``low`` to ``high`` (text position minus item position).
    """
    width, far = high - low + 1, len(item) + len(text)
    slant = np.arange(width)
    places = low + slant
    costs = np.where((places >= 0) & (places <= len(text)), 0, far)
    padded = np.concatenate([np.zeros(max(0, -low), np.int16), text.astype(np.int16) + 1,
                             np.zeros(len(item) + width, np.int16)])
    shift = max(0, -low)
    for i, char in enumerate(item.astype(np.int16) + 1):
        across = costs + (padded[low + i + shift:low + i + shift + width] != char)
        down = np.append(costs[1:], far) + 1
        best = np.minimum(across, down)
        best[(places + i + 1 < 0) | (places + i + 1 > len(text))] = far
        costs = np.minimum.accumulate(best - slant) + slant
    end = int(costs.argmin())
    return int(costs[end]), low + end + len(item)


@dataclass
class ItemIndex:
    """Runs of ``q`` characters of the items, with the bounds that the lemma gives."""

    ids: np.ndarray
    texts: list[np.ndarray]
    budgets: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    q: int

    @classmethod
    def build(cls, items: list[tuple[int, str]], q: int, budget: float) -> ItemIndex:
        """Index (id, text) pairs; ``budget`` is the share of an item's characters that may be edited."""
        texts = [PLAIN[np.frombuffer(text.encode(), dtype=np.uint8)] for _, text in items]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        budgets = np.minimum((sizes * budget).astype(np.int64), (sizes - q) // q)
        codes = [window_codes(prefix_sums(CODES[t]), q) for t in texts]
        flat = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        grams, firsts = np.unique(flat[order], return_index=True)
        return cls(np.array([i for i, _ in items], dtype=np.int64), texts, budgets,
                   sizes + 1 - q - q * budgets, grams, np.append(firsts, len(flat)),
                   np.repeat(np.arange(len(items)), [len(c) for c in codes])[order],
                   np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, int)])[order], q)

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, edits, start, end) of the best match of each item found in each text."""
        if not len(self.grams):
            return
        marks = np.zeros(1 << 20, dtype=bool)
        marks[self.grams >> np.uint64(44)] = True
        reach = max(1, int(self.budgets.max()))
        for first, _, data, offsets in text_blocks(column):
            codes = window_codes(prefix_sums(CODES[data]), self.q)
            at = np.flatnonzero(marks[codes >> np.uint64(44)])
            gram = np.minimum(np.searchsorted(self.grams, codes[at]), len(self.grams) - 1)
            same = self.grams[gram] == codes[at]
            at, gram = at[same], gram[same]
            counts = self.firsts[gram + 1] - self.firsts[gram]
            hit = np.repeat(self.firsts[gram] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at, item = np.repeat(at, counts), self.owners[hit]
            row = np.searchsorted(offsets, at, side="right") - 1
            # Diagonals are counted from each text's start; bands of twice the reach overlap by half.
            band = (at - offsets[row] - self.places[hit] + (1 << 40)) // reach
            key = (row * len(self.ids) + item).astype(np.int64)
            order = np.lexsort((self.places[hit], band, key))
            key, band, place = key[order], band[order], self.places[hit][order]
            # The lemma counts each run of the item once, however often the text repeats it.
            once = ((np.diff(key, prepend=-1) != 0) | (np.diff(band, prepend=-1) != 0)
                    | (np.diff(place, prepend=-1) != 0))
            key, band = key[once], band[once]
            new = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(band, prepend=-1) != 0))
            count = np.diff(np.append(new, len(key)))
            key, band = key[new], band[new]
            # A band and its upper neighbour, then a band whose lower neighbour holds no run.
            both = count.copy()
            near = np.flatnonzero((np.diff(key) == 0) & (np.diff(band) == 1))
            both[near] += count[near + 1]
            found: dict[int, tuple[int, int]] = {}
            plain = PLAIN[data]
            for i in np.flatnonzero(both >= self.bounds[key % len(self.ids)]):
                name = int(key[i])
                line, which = divmod(name, len(self.ids))
                if found.get(name, (1, 0))[0] == 0:
                    continue
                text, want = plain[offsets[line]:offsets[line + 1]], self.texts[which]
                budget = int(self.budgets[which])
                low = int(band[i] * reach - (1 << 40)) - budget
                high = low + 2 * reach + 2 * budget
                from_, to = max(0, low), min(len(text), high + len(want))
                exact = text[from_:to].tobytes().find(want.tobytes())
                if exact >= 0:
                    found[name] = (0, from_ + exact + len(want))
                    continue
                edits, end = least_edits(want, text[from_:to], low - from_, high - from_)
                if edits <= budget and edits < found.get(name, (budget + 1, 0))[0]:
                    found[name] = (edits, from_ + end)
            for name, (edits, end) in found.items():
                line, which = divmod(name, len(self.ids))
                yield first + line, which, edits, max(0, end - len(self.texts[which])), end


@dataclass
class PhraseIndex:
    """Short items by length, each with the sorted codes of its texts and their places in ``ids``."""

    ids: np.ndarray
    sizes: np.ndarray
    lengths: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> PhraseIndex:
        """Index (id, text) pairs; white space around a text does not count."""
        texts = [PLAIN[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes().strip(b" ") for _, text in items]
        sizes, lengths = np.array([len(t) for t in texts], dtype=np.int64), {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            codes = np.array([window_codes(prefix_sums(CODES[np.frombuffer(texts[i], np.uint8)]), size)[0]
                              for i in own], dtype=np.uint64)
            order = np.argsort(codes, kind="stable")
            lengths[size] = codes[order], own[order]
        return cls(np.array([i for i, _ in items], dtype=np.int64), sizes, lengths)

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, 0, start, end) of the first place of each item in each text."""
        for first, _, data, offsets in text_blocks(column):
            sums, wordly = prefix_sums(CODES[data]), WORDLY[data]
            border = np.ones(len(data) + 1, dtype=bool)
            border[1:-1] = ~(wordly[1:] & wordly[:-1])
            border[offsets] = True
            for size, (codes, owners) in self.lengths.items():
                at = np.flatnonzero(border[:-size] & border[size:])
                found = span_codes(sums, at, at + size)
                low, high = np.searchsorted(codes, found, "left"), np.searchsorted(codes, found, "right")
                hit = np.flatnonzero(high > low)
                row = np.searchsorted(offsets, at[hit], side="right") - 1
                hit, row = (x[at[hit] + size <= offsets[row + 1]] for x in (hit, row))
                _, once = np.unique(np.stack([row, low[hit]]), axis=1, return_index=True)
                for i, line in zip(hit[once], row[once], strict=True):
                    start = int(at[i] - offsets[line])
                    for owner in owners[low[i]:high[i]]:
                        yield first + int(line), int(owner), 0, start, start + size


def texts_with_items(docs: DataFrame, index: ItemIndex | PhraseIndex) -> tuple[np.ndarray, int]:
    """How many texts hold each item of ``index``, and how many texts there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(index.ids) + 1, dtype=np.int64)
        for batch in batches:
            held[-1] += batch.num_rows
            np.add.at(held, [leak[1] for leak in index.leaks(batch["text"])], 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["item", "n"])

    totals = (docs.select(F.col("text").cast("string")).mapInArrow(count, "item bigint, n bigint")
              .groupBy("item").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(index.ids) + 1, dtype=np.int64)
    counts[totals["item"].to_numpy()] = totals["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def item_indexes(items: DataFrame, q: int = 8, budget: float = 0.1, most_bytes: int = 8 << 20
                 ) -> Iterator[tuple[bool, ItemIndex | PhraseIndex]]:
    """(short, index) for all items, each over at most about ``most_bytes`` of text.

    An index is sent to every task, so a larger set of items is searched in
    several passes over the documents.  Items below ``SHORT_BYTES`` have
    indexes of their own, by the length of the runs that suits them; white
    space around them does not count.  Null and blank texts are left out.
    """
    items = (items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
             .filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // most_bytes)
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow().to_pylist()
        groups: dict[tuple[bool, int], list[tuple[int, str]]] = {}
        for row in sorted(chosen, key=lambda r: r["text"]):
            text, run = row["text"], q
            short = len(text.encode()) < SHORT_BYTES
            if short:
                text = text.strip(" \t\n\v\f\r")
                size = len(text.encode())
                edits = int(size * budget)
                run = min(q, size // (edits + 1) - 1) if edits else 0
            groups.setdefault((short, run), []).append((-1 if row["item_id"] is None else row["item_id"], text))
        for (short, run), pairs in sorted(groups.items(), reverse=True):
            yield short, ItemIndex.build(pairs, run, budget) if run else PhraseIndex.build(pairs)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that stand in documents with at most a tenth of their characters edited.

    Letter case from A to Z and the kind of white space are ignored.  Returns
    doc_id, item_id, edits and the place (start and end, in bytes) of the best
    match, one row per document and item.  Null and empty texts hold nothing,
    and an item without an id is named -1.  Repeated rows each get their rows.
    Items under 10 bytes must match without edits, between word borders.
    Short items are listed wherever they stand, however common they are.
    Texts are searched whole, whatever their length, and further columns of
    both tables are ignored.  An empty table on either side gives no rows.
    """
    found = docs.sparkSession.createDataFrame([], LEAKS_DDL)
    for _, index in item_indexes(items):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex | PhraseIndex = index
                   ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(index.leaks(batch["text"]))
                if rows:
                    row, item, edits, start, end = map(np.array, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(row)), pa.array(index.ids[item]),
                         *(pa.array(c.astype(np.int32)) for c in (edits, start, end))],
                        ["doc_id", "item_id", "edits", "start", "end"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                                  .mapInArrow(search, LEAKS_DDL))
    return found


def common_items(docs: DataFrame, items: DataFrame, most_share: float = 0.001, least: int = 10) -> DataFrame:
    """Short items in more than ``least`` texts and ``most_share`` of all: item_id and n_texts.

    They are phrases of the language and no evidence of a leak.
    """
    common = []
    for short, index in item_indexes(items):
        if short:
            held, total = texts_with_items(docs, index)
            common += [(int(index.ids[i]), int(held[i])) for i in np.flatnonzero(held > max(least, most_share * total))]
    return docs.sparkSession.createDataFrame(common, "item_id bigint, n_texts bigint")


def without_leaks(docs: DataFrame, items: DataFrame, most_share: float = 0.001, least: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item.

    The items that ``common_items`` returns at the same limits remove nothing.
    Rows stay as they are, with all their columns.
    """
    whole = docs
    for short, index in item_indexes(items):
        common = np.zeros(len(index.ids), dtype=bool)
        if short:
            held, total = texts_with_items(whole, index)
            common = held > max(least, most_share * total)

        def keep(batches: Iterator[pa.RecordBatch], index: ItemIndex | PhraseIndex = index,
                 common: np.ndarray = common) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                found = index.leaks(batch["text"].cast(pa.string()))
                clean[[leak[0] for leak in found if not common[leak[1]]]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
