"""Near-duplicate groups against all pairs of shingle sets."""

from __future__ import annotations

import re

import numpy as np

from pricelens.llm.near_duplicates import first_of_each_group, near_duplicates
from pricelens.llm.superminhash import signatures

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_groups(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4
                        else {tuple(words)} if words else set())
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def result(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}


def test_groups(documents, corpus):
    assert result(documents) == plain_groups([r[:2] for r in corpus])


def test_a_large_group_of_edited_copies(spark):
    # Each copy changes a few words of its own, so many pairs are just below the bound.
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for doc_id in range(250):
        words = list(base)
        for place in rng.integers(0, 150, rng.integers(0, 5)):
            words[place] = f"x{doc_id}"
        rows.append((doc_id, " ".join(words)))
    assert result(spark.createDataFrame(rows, "doc_id bigint, text string")) == plain_groups(rows)


def test_odd_rows_keep_one_document_of_each_group(spark, no_documents):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text), (3, text), (2, text + " more"), (None, text), (None, None), (7, None)],
                                 "doc_id bigint, text string")
    kept = sorted((r.doc_id or 0) for r in first_of_each_group(docs).collect())
    assert kept == [0, 0, 2, 7]
    assert near_duplicates(no_documents).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 1500).astype(np.uint64)
    table = signatures(np.concatenate([codes[:1000], codes[250:1250], codes[:3]]), np.array([0, 1000, 2000, 2003]), 512)
    assert abs((table[0] == table[1]).mean() - 0.6) < 0.08
    assert (np.sort(table[2] >> np.uint64(32)) <= 511).all()
