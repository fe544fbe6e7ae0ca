"""Joins with frequent keys against plain joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.operators.skew import frequent_keys, join_spread


def test_join_with_frequent_keys_equals_a_plain_join(spark):
    rows = (spark.range(500).select("id", F.when(F.col("id") < 300, 7).otherwise(F.col("id") % 40).alias("k"))
            .unionByName(spark.createDataFrame([(1000, None), (1001, 99)], "id bigint, k bigint")))
    lookup = spark.createDataFrame([(k, f"name{k}") for k in [*range(35), 7]], "k bigint, name string")
    frequent = frequent_keys(rows.groupBy("k").agg(F.count("*").alias("n")), "k", least=20)
    assert [tuple(r) for r in frequent.collect()] == [(7, 16)]

    joined = join_spread(rows, lookup, frequent, "k", "id")
    assert joined.columns == ["k", "id", "name"]
    assert sorted(joined.collect()) == sorted(rows.join(lookup, "k").collect())
    dealt = joined.filter("k = 7").groupBy(F.pmod(F.xxhash64("id"), F.lit(16))).count()
    assert dealt.count() == 16


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id bigint, k bigint")
    frequent = frequent_keys(rows.groupBy("k").agg(F.count("*").alias("n")), "k")
    assert join_spread(rows, rows.select("k"), frequent, "k", "id").count() == 0
