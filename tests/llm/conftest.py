"""Small corpora for the text operators, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, bands string, ranges int"


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text, source) rows: fresh prose, exact and near copies, shared passages, odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage, texts = prose(60), []
    for i in range(60):
        texts.append(prose(rng.choice([3, 30, 80, 200])))
        if i % 3 == 0:
            edited = texts[-1].split(" ")
            edited[len(edited) // 2] = "edited"
            texts += [" ".join(edited), texts[-1].upper() if i % 2 else texts[-1]]
        if i % 4 == 0:
            texts.append(prose(20) + "\n" + passage + "\t" + prose(i))
    texts += [None, "", " \t\n", "one", "one", "a " * 900, "b" * 1500, "  x y", passage + " " + passage]
    return [(i, text, [None, "src1", "src2", "ß"][i % 4]) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus as a table with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, "x", 1) for i, t, s in corpus], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    """An empty table of documents."""
    return spark.createDataFrame([], SCHEMA)
