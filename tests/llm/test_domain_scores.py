"""Cross-entropy differences tell wanted texts from others."""

from __future__ import annotations

import math
import random
from collections import Counter

from pricelens.llm.domain_scores import cross_entropy_difference


def test_wanted_texts_score_lower(spark, documents, no_documents):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abcdefgh" if i % 2 else "fghijklm", k=60)), True) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, True), (901, " ", True), (None, "a b", True)],
                                 "doc_id bigint, text string, wanted boolean")
    wanted = docs.filter("doc_id % 2 = 1 and doc_id < 100").unionByName(docs.filter("doc_id = 1 or doc_id is null"))
    got = {r.doc_id: r for r in cross_entropy_difference(docs, wanted).collect()}
    assert max(got[i].score for i in range(1, 200, 2)) < min(got[i].score for i in range(0, 200, 2))
    assert abs(got[5].target_loss - got[5].background_loss - got[5].score) < 1e-9 and got[5].n_tokens == 60
    assert got[900].score is None and got[901].n_tokens == 0 and got[None].n_tokens == 2
    assert cross_entropy_difference(no_documents, wanted).count() == 0
    assert cross_entropy_difference(documents, wanted.limit(0)).count() == documents.count()


def plain_scores(rows, wanted, half_of):
    """(target loss, background loss) per document, by plain counting over the other half."""
    def grams(text):
        words = text.lower().split()
        return words, list(zip(["", *words], words, strict=False))

    corpus = sum(len(grams(text)[0]) for _, text in rows)
    counts = {(half, model): Counter() for half in (0, 1) for model in ("target", "all")}
    for i, text in rows:
        words, pairs = grams(text)
        for model in ("target", "all") if i in wanted else ("all",):
            counts[half_of[i], model].update([*words, *pairs, ""])
            counts[half_of[i], model][None] += len(words)
    result = {}
    for i, text in rows:
        target, everything = counts[1 - half_of[i], "target"], counts[1 - half_of[i], "all"]
        weight, losses = max(target[None], 1) / max(everything[None], 1), []
        for model, scale in ((target, 1), (everything, weight)):
            loss = 0
            for before, word in grams(text)[1]:
                shared = (everything[word] + 1) / (everything[None] + corpus)
                alone = (model[word] * scale + 4 * shared) / (model[None] * scale + 4)
                loss -= math.log((model[before, word] * scale + 4 * alone) / (model[before] * scale + 4))
            losses.append(loss / len(grams(text)[0]))
        result[i] = losses
    return result


def test_losses_equal_plain_counting_over_many_blocks(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["a", "B", "c", "dd", "é", "ff"], k=rng.randint(1, 40)))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    wanted = docs.filter("doc_id % 3 = 0")
    half_of = {r.doc_id: r.half for r in docs.selectExpr("doc_id", "pmod(xxhash64(doc_id), 2) as half").collect()}
    want = plain_scores(rows, set(range(0, 80, 3)), half_of)
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in
           cross_entropy_difference(docs, wanted, block_bytes=200).collect()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) < 1e-9 for i in want for a, b in zip(got[i], want[i], strict=True))
