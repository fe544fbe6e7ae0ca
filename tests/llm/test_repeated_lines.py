"""Repeated lines against a plain count over all lines, and the hash that numbers them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pricelens.llm import minimal_hash, repeated_lines
from pricelens.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lost string, id int, code double"


def plain(rows, min_docs, shortest):
    """(id, lines, dropped lines, digest) per document."""
    holders = defaultdict(list)
    for doc_id, text in rows:
        for key in {line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")}:
            holders[key].append(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [line for line, key in zip(lines, keys)
                if len(key) < shortest or len(holders[key]) < min_docs or max(holders[key]) == doc_id]
        result.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Documents that share lines in several spellings, with lines around the shortest length."""
    rng = random.Random(8)
    common = ["".join(rng.choices("abc é", k=rng.choice([8, 9, 10, 11, 60]))) + "x" for _ in range(40)]
    rows = []
    for i in range(300):
        lines = [rng.choice([str.upper, str.title, str])(rng.choice(common)) if rng.random() < 0.6
                 else f"only here {i} {rng.random()}" for _ in range(rng.randint(0, 9))]
        rows.append((i * 7 - 50, "\n".join(rng.choice(["", " ", "\t\r"]) + line for line in lines)))
    rows += [(5000 + i, "a line that stands in every one of these documents\r\n" * 3) for i in range(200)]
    return [*rows, (9000, None), (9001, ""), (9002, "\n\n"), (9003, ("long text " * 9 + "\n") * 4000),
            (9004, "x" * 300_000), (9005, "É" * 10), (9006, "é" * 9)]


@pytest.mark.parametrize("held", [1 << 20, 0])
def test_lines(spark, rows, held, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 7)
    monkeypatch.setattr(repeated_lines, "TASK_LINES", 50)
    docs = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], SCHEMA).repartition(6)
    got = drop_repeated_lines(docs, min_docs=5, shortest=10, held=held).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in got) == plain(rows, 5, 10)
    assert {r.most_docs for r in got if r.doc_id == 5000} == {200}


@pytest.mark.parametrize("held", [1 << 20, 0])
def test_repeated_and_null_ids(spark, held):
    line = "a line of more than forty characters, which all of these hold"
    docs = spark.createDataFrame([(i, line) for i in (None, None, 1, 2, 2)], "doc_id bigint, text string")
    got = drop_repeated_lines(docs, held=held).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in got) == [(0, 1), (0, 1), (1, 1), (2, 0), (2, 0)]
    assert drop_repeated_lines(docs.limit(0), held=held).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 64, 5000])
def test_numbers_have_no_gaps(size):
    codes = np.random.default_rng(size).choice(2 ** 62, size, replace=False).astype(np.uint64)
    assert sorted(minimal_hash.numbers(codes, *minimal_hash.build(codes))) == list(range(size))
