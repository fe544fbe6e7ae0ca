"""Source divergence against a plain version, and the transducer against a sorted list."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelens.llm import source_divergence as divergence
from pricelens.llm import transducer

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, lang string, source string, text string, place int, number string"


def plain(rows, min_docs, top):
    """All rows of the audit, by direct comparison of all terms."""
    words = [(lang or "", source or "", [w.translate(LOWER) for w in TERM.findall(text or "")])
             for _, lang, source, text in rows]
    held, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in words:
        held[lang].update(set(terms))
        groups[lang, source].update(terms)
    result = []
    for lang in {lang for lang, _, _ in words}:
        kept = sorted((t for t, n in held[lang].items() if n >= min_docs), key=str.encode)
        counts = {source: [c[t] for t in kept] for (name, source), c in groups.items() if name == lang}
        whole = [sum(c) for c in zip(*counts.values())]

        def shares(numbers):
            return [1 + 10 ** 9 * (n + 5) // (sum(numbers) + 5 * len(kept)) for n in numbers]

        for source, numbers in counts.items():
            mine, usual = shares(numbers), shares(whole)
            pairs = [(-sum(abs(p - q) for p, q in zip(mine, shares(o))), name.encode(), name)
                     for name, o in counts.items() if name != source]
            marks = [(q - p, t.encode(), t) for t, n, p, q in zip(kept, numbers, mine, usual) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                result += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Texts in a few languages whose sources favour different words; some have none."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeñß中", k=rng.randint(1, 5))) for _ in range(150)]
    rows = []
    for i in range(500):
        source = rng.choice(["s1", "s2", "ü", None, "z" * 30, "\U0001F600"])
        usual = words[len(source or "") * 3:][:60]
        text = "".join(rng.choice([str.upper, str])(rng.choice(usual)) + rng.choice(" -9\n@[`{\x7f")
                       for _ in range(rng.randint(0, 60)))
        rows.append((i, rng.choice(["en", "en", "e", "en\0", None]), source, text))
    return [*rows, (600, "no terms", "a", "1 2 3"), (601, "no terms", "b", None), (602, "no terms", "c", ""),
            (603, "one", "only", "word"), (604, "en", "s1", "long text " * 40_000), (605, "en", "s1", "q" * 300_000)]


def test_audit(spark, rows, monkeypatch):
    for name, value in {"MACHINE_TERMS": 70, "HELD_MACHINES": 2, "CHUNK_TERMS": 32, "CHUNK_SOURCES": 2}.items():
        monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    got = divergence.source_divergence(docs, min_docs=12, top=9)
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, 9)


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "en", s, "Word word other", 1, "x") for s in "aab"], SCHEMA)
    assert sorted(map(tuple, divergence.source_divergence(docs, min_docs=3).collect())) == \
        plain([(1, "en", s, "Word word other") for s in "aab"], 3, 50)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_places_are_those_of_the_sorted_list(size):
    rng = random.Random(size)
    strings = sorted({bytes(rng.choices(b"ab\0\xff", k=rng.randint(0, 8))) for _ in range(size)})
    machine = transducer.unpack(transducer.pack(transducer.build(strings)))
    asked = strings + [b"abc", b"\xff" * 9, b"c"]
    stops = np.cumsum([len(s) for s in asked])
    states, places = transducer.follow(machine, np.frombuffer(b"".join(asked), dtype=np.uint8),
                                       stops - [len(s) for s in asked], stops, *transducer.start(machine, len(asked)))
    known = (states >= 0) & machine["final"][states]
    assert known.tolist() == [True] * len(strings) + [False] * 3
    assert places[known].tolist() == list(range(len(strings)))
