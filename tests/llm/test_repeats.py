"""Repeated words and bytes against a plain search over all windows."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from pricelens.llm.byte_windows import drop_repeated_bytes
from pricelens.llm.repeats import keyed_texts, units, word_values
from pricelens.llm.word_windows import drop_repeated_windows


def plain_words(rows, size):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        result[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return result


def plain_bytes(rows, size):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    result = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result[doc_id] = (len(text), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]),
                          hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("size", [20, 7])
def test_words(documents, corpus, size):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in drop_repeated_windows(documents, size).collect()}
    assert got == plain_words([r[:2] for r in corpus], size)


@pytest.mark.parametrize("size,probe", [(400, 100), (60, 11)])
def test_bytes(documents, corpus, size, probe):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in drop_repeated_bytes(documents, size, probe).collect()}
    assert got == plain_bytes([r[:2] for r in corpus], size)


def test_passage_of_many_documents_costs_its_task_one_row_per_batch(spark, documents):
    """Every document holds one passage; the batches are those of the session."""
    passage = " ".join(f"p{i}" for i in range(30))
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat('d', id, ' {passage} e', id) AS text")
    found = units(keyed_texts(docs), word_values, 20, "single")
    hot = found.groupBy("code").count().agg({"count": "max"}).first()[0]
    assert hot <= 2 * found.sparkSession.sparkContext.defaultParallelism
    got = drop_repeated_windows(docs).groupBy("n_words", "n_removed").count().collect()
    assert sorted(tuple(r) for r in got) == [(32, 0, 1), (32, 30, 2999)]
    lost = drop_repeated_bytes(docs, 60, 20).agg({"n_removed": "min"}).first()[0]
    assert lost >= len(passage)


def test_null_ids_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id bigint, text string")
    words = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_windows(docs).collect())
    assert words == [(0, 0), (1, 200), (1, 200), (2, 0)]
    lost = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_bytes(docs).collect())
    assert lost == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]


def test_no_rows(no_documents):
    assert drop_repeated_windows(no_documents).count() == 0
    assert drop_repeated_bytes(no_documents).count() == 0
