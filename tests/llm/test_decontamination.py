"""Benchmark matches: alignment against the full table of edits, and planted items."""

from __future__ import annotations

import random

import numpy as np

from pricelens.llm.decontamination import common_items, find_leaks, least_edits, without_leaks


def full_table(item, text):
    last = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        row = [i + 1]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
        last = row
    return min(last)


def test_alignment():
    rng = np.random.default_rng(3)
    for _ in range(100):
        item = rng.integers(97, 100, rng.integers(1, 12)).astype(np.uint8)
        text = rng.integers(97, 100, rng.integers(0, 20)).astype(np.uint8)
        assert least_edits(item, text, -len(item), len(text))[0] == full_table(item, text)


def test_planted_items(spark, documents, corpus, no_documents):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("klmnop", k=rng.randint(2, 8))) for _ in range(n))

    items = [(i, prose(30)) for i in range(20)] + [(50, "short"), (51, None), (None, prose(30))]
    edited = items[3][1][:40] + "zz" + items[3][1][45:100] + items[3][1][104:]
    leaks = [(900, "x " + items[0][1] + " y"), (901, items[1][1].upper().replace(" ", "\n")), (902, edited),
             (903, items[4][1][:60]), (904, items[22][1]), (905, items[5][1] + " " + items[6][1]), (906, None)]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(leaks, "doc_id bigint, text string"))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_leaks(docs, table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(900, 0), (901, 1), (902, 3), (904, -1), (905, 5), (905, 6)]
    assert {r.doc_id: r.edits for r in found}[902] > 0
    kept = {r.doc_id for r in without_leaks(docs, table).collect()}
    assert kept == {r[0] for r in corpus} | {903, 906}
    assert find_leaks(no_documents, table).count() == 0 and find_leaks(docs, table.limit(0)).count() == 0


def test_short_items(spark):
    question = "What is the capital of France?"
    texts = ["Q: what is the\ncapital of France? A: Paris", question, "What is the capital of Francefoo?", "xyes", "Yes."]
    texts += [f"yes, number {i}" for i in range(20)] + ["", None, "What is the capital", " of France?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, question), (2, " yes "), (3, " "), (4, question)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.start, r.end) for r in find_leaks(docs, items).collect()}
    assert {r for r in found if r[0] != 2} == {(d, i, 0, s, s + 30) for d, s in ((0, 3), (1, 0)) for i in (1, 4)} | {
        (d, 2, 0, 0, 3) for d in range(4, 25)}
    assert {r[:3] for r in found if r[0] == 2} == {(2, 1, 1), (2, 4, 1)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == set(range(3, len(texts)))
    assert [tuple(r) for r in common_items(docs, items).collect()] == [(2, 21)]
    assert {r.doc_id for r in without_leaks(docs, items, least=30).collect()} == {3, *range(25, len(texts))}


def test_edited_short_items_against_all_alignments(spark):
    """Every item of 10 to 40 letters, against every text."""
    rng = random.Random(4)

    def edited(text, times):
        for _ in range(times):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", "yz"]) + text[at + 1:]
        return text

    items = [(size, "".join(rng.choices("abcde fgh", k=size - 2)) + "kk") for size in range(10, 41)]
    texts = ["".join(rng.choices("abcde fgh", k=rng.randint(0, 60))) + edited(rng.choice(items)[1], rng.randint(0, 4)) + "abc"
             for _ in range(150)]
    texts.append("x" * 300_000 + items[21][1][:9] + "?" + items[21][1][10:])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.edits for r in find_leaks(docs, table).collect()}
    want = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            edits = full_table(item.strip().encode(), text[-150:].encode())
            if edits <= int(len(item.strip() if item_id < 32 else item) * 0.1):
                want[doc_id, item_id] = edits
    assert got == want and got[150, 31] == 1
