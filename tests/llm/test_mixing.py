"""The source mix: targets, even spread and limits."""

from __future__ import annotations

from collections import Counter, defaultdict

from pricelens.llm.mixing import (mix_sources, mixed_documents, mixed_pieces, sized_documents, slot_schedule,
                                  source_targets)


def plain_targets(sizes):
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, open_, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        share = {s: total * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: 2 * sizes[s] for s in full}
        total -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return targets


def test_targets_and_limits(documents, corpus):
    rows = mix_sources(documents, block=16).collect()
    sources, sizes, taken = {i: s for i, _, s in corpus}, Counter(), defaultdict(int)
    for doc_id, text, source in corpus:
        sizes[source] += len((text or "").encode().split())
    targets = plain_targets(sizes)
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size and row.source_size == sizes[sources[row.doc_id]]
        assert abs(row.target - targets[sources[row.doc_id]]) < 1e-6
        taken[sources[row.doc_id]] += row.taken
    assert len(rows) == len(corpus) and all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(rows) == sorted(mix_sources(documents, block=16).collect())


def test_every_stretch_has_the_same_mix(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "abc"[i % 3]) for i in range(300)],
                                 "doc_id bigint, text string, source string")
    sources = source_targets(sized_documents(docs), (3, 1, 2), 0.5, 2.0)
    slots = sorted((r.position, r.place) for r in slot_schedule(sources, 10).collect())
    assert len({p for p, _ in slots}) == len(slots) == 750
    for start in range(0, 700, 60):
        share = Counter(place for _, place in slots[start:start + 60])
        assert abs(share[0] - 30) <= 3 and abs(share[1] - 10) <= 3 and abs(share[2] - 20) <= 3


def test_odd_rows(spark, documents, no_documents):
    assert mix_sources(no_documents).count() == 0
    blank = spark.createDataFrame([(1, None, None), (1, " ", "a")], "doc_id bigint, text string, source string")
    assert [(r.size, r.taken) for r in mix_sources(blank).collect()] == [(0, 0), (0, 0)]
    assert mixed_documents(documents).columns == [*documents.columns, "position", "pass", "taken"]
    assert mixed_documents(no_documents).count() == 0
    sizes = sized_documents(documents)
    pieces = mixed_pieces(sizes, source_targets(sizes, (1,), 1.0, 1.0), 16)
    assert pieces.groupBy().sum("n_words").first()[0] == sizes.groupBy().sum("size").first()[0]


def test_the_mix_holds_the_taken_words_in_order(documents, corpus):
    rows = mixed_documents(documents, block=16).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    texts, taken, passes = {i: t for i, t, _ in corpus}, Counter(), defaultdict(list)
    for row in rows:
        assert row.text in texts[row.doc_id] and len(row.text.encode().split()) == row.taken > 0
        taken[row.doc_id] += row.taken
        passes[row.doc_id, row["pass"]].append(row.text)
    assert taken == {r.doc_id: r.taken for r in mix_sources(documents, block=16).collect() if r.taken}
    assert 0 < len(taken) < sum(bool((t or "").split()) for t in texts.values())
    assert any(turn == 1 for _, turn in passes)
    for (doc_id, _), parts in passes.items():
        if sum(len(p.encode().split()) for p in parts) == len(texts[doc_id].encode().split()):
            assert sum(map(len, parts)) == len(texts[doc_id])


def test_repeated_rows_each_give_their_words(spark):
    docs = spark.createDataFrame([(1, "a b c", "s")] * 3 + [(None, "d e", "s")] * 2,
                                 "doc_id bigint, text string, source string")
    got = mixed_documents(docs, (1,), 1.0, 1.0).collect()
    assert sorted(r.text for r in got) == ["a b c"] * 3 + ["d e"] * 2
