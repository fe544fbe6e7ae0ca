"""Remove byte strings that stand in more than one place of the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelens.llm.fingerprints import text_blocks
from pricelens.llm.repeats import (byte_values, covered, keyed_texts, repeated, shared_windows, units,
                                   with_ranges)
from pricelens.llm.tables import read_table

KEPT_DDL = ("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, "
            "kept_sha256 string")


def drop_repeated_bytes(docs: DataFrame, window: int = 400, probe: int = 100) -> DataFrame:
    """Documents without the bytes covered by a ``window`` of bytes that also starts elsewhere.

    Elsewhere is any other start, in the same document too; every copy goes.
    Texts are UTF-8, and a cut may fall inside a character, so ``kept`` is
    binary.  ``probe`` is the length of the runs that narrow the search; it
    changes the cost and not the result.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept
    and kept_sha256.  Null reads as empty.  A repeated row is a further
    document, so both lose what they share.  Further columns are ignored.
    """
    texts = keyed_texts(docs)
    likely = with_ranges(texts, repeated(units(texts, byte_values, window, "elect", probe)))
    stretches = units(likely, byte_values, window, "cut")
    windows = shared_windows(texts, stretches, byte_values, window)
    removed = repeated(stretches).unionByName(repeated(windows))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, end, data, offsets in text_blocks(batch["text"]):
                gone = covered(batch["ranges"].slice(first, end - first), offsets, len(data), window - 1)
                for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                    lost = gone[low:high]
                    kept = data[low:high][~lost].tobytes()
                    spans = np.count_nonzero(lost[1:] & ~lost[:-1]) + int(lost[:1].sum())
                    rows.append((int(high - low), int(high - low) - len(kept), int(spans), kept,
                                 hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, zip(*rows, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (with_ranges(texts, removed, "left").select("doc_id", "text", "ranges")
            .mapInArrow(keep, KEPT_DDL))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because their string stands elsewhere too."""
    return (drop_repeated_bytes(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))
