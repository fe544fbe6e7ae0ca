"""The corpus pipeline: each stage's decisions take effect and columns stay."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    def prose(seed, n):
        return " ".join(f"{'the le'.split()[seed % 2]} w{chr(97 + (seed * 7 + i * i) % 26)}{chr(97 + i % 17)}" for i in range(n))

    rows = [(i, prose(i, 40 + i), ["en", "fr"][i % 2], f"s{i % 3}", 1) for i in range(12)]
    # The password is made up for the test.
    rows += [(50, rows[0][1] + " end", "en", "s1", 1), (51, "123 456", "en", "s1", 1), (52, None, None, None, None),
             (53, prose(13, 90) + " password=abcd1234 x", "fr", "s1", 1)]
    item = "entirely different words that only the benchmark has in this order"
    rows += [(54, prose(15, 30) + " " + item, "fr", "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    # Columns that go by names which the stages use themselves.
    docs = docs.select("*", *[F.col("doc_id").alias(c) for c in ("_live", "_text_key", "_pieces", "_code", "_copy", "_row")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
    got = {r.doc_id: r for r in kept.collect()}
    assert set(got) == {*range(12), 53}
    assert "[secret]" in got[53].text and got[3].text == rows[3][1]
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*docs.columns, "position", "pass", "taken"]
    assert mix.filter("_live = doc_id and _copy = doc_id and _row = doc_id and _code = doc_id").count() == mix.count()
    words = {s: sum(len(r.text.split()) for r in got.values() if r.source == s) for s in ("s0", "s1", "s2")}
    mixed = {s: sum(len(r.text.split()) for r in mix.collect() if r.source == s) for s in words}
    # At weights 3, 1, 2 two sources are used twice, as often as allowed; the other fills up the volume.
    assert (mixed["s0"], mixed["s2"]) == (2 * words["s0"], 2 * words["s2"]) and 0 < mixed["s1"] < 2 * words["s1"]
    assert abs(sum(mixed.values()) - 1.5 * sum(words.values())) <= 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
