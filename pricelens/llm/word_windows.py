"""Remove word passages that already stand earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import text_blocks, within_rows, word_spans
from pricelens.llm.repeats import (covered, keyed_texts, later_places, repeated, shared_windows, units,
                                   with_ranges, word_values)
from pricelens.llm.tables import read_table

KEPT_DDL = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string"


def drop_repeated_windows(docs: DataFrame, window: int = 20, shortest: int = 5) -> DataFrame:
    """Documents without the words covered by a ``window`` of words that starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one.  Windows repeated at one length alone are extended to twice that
    length, from ``shortest`` until ``window`` is reached.

    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one
    space) and kept_sha256.  Null and blank texts have no words.  A null id
    sorts first.  Rows that repeat an id and text keep the same words, since
    neither is earlier.  Further columns of ``docs`` are ignored.
    """
    texts = keyed_texts(docs)
    left, length = texts, shortest
    while length < window:
        left = with_ranges(texts, repeated(units(left, word_values, window, "elect", length)))
        length *= 2
    stretches = units(left, word_values, window, "cut")
    windows = shared_windows(texts, stretches, word_values, window)
    removed = later_places(stretches).unionByName(later_places(windows))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, end, data, offsets in text_blocks(batch["text"]):
                starts, stops, firsts = word_spans(data, offsets)
                ranges = batch["ranges"].slice(first, end - first)
                gone = covered(ranges, firsts, len(starts), window - 1)
                words = data.tobytes()
                for row in range(end - first):
                    low, high = firsts[row], firsts[row + 1]
                    text = words[offsets[row]:offsets[row + 1]].split()
                    lost = int(np.count_nonzero(gone[low:high]))
                    if lost:
                        text = [text[i] for i in np.flatnonzero(~gone[low:high])]
                    kept = b" ".join(text)
                    rows.append((int(high - low), lost, kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, zip(*rows, strict=True))],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return (with_ranges(texts, removed, "left").select("doc_id", "text", "ranges")
            .mapInArrow(keep, KEPT_DDL))


def repeated_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because their passage stands earlier."""
    return (drop_repeated_windows(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))
