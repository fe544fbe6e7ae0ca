"""Range-split order operators and connected components against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from pricelens.operators.components import connected_components, star_edges
from pricelens.operators.ordered import global_positions
from pricelens.operators.relational import assign_ids, top_per_key
from pricelens.plans.history import price_changes


def _skewed(n: int = 3000, seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; amounts repeat.
        g = 1 if rng.random() < 0.35 else rng.randint(2, 60)
        rows.append((i, g, rng.randint(1, 2), rng.randint(0, 50), float(rng.choice([0, 1, 2, 2, 3]))))
    return rows


def test_price_changes_match_pandas(spark):
    start = dt.datetime(2026, 1, 20)
    rows = [(i, g, c, start + dt.timedelta(days=t), v) for i, g, c, t, v in _skewed()]
    df = spark.createDataFrame(rows, "id long, product_id long, currency_id long, observed_at timestamp_ntz, amount double")
    got = {r.id: r.previous_amount for r in price_changes(df).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "c", "t", "v"]).sort_values(["g", "c", "t", "id"])
    pdf["before"] = pdf.groupby(["g", "c"])["v"].shift(1)
    changed = pdf[pdf["before"].notna() & (pdf["before"] != pdf["v"])]
    assert got == dict(zip(changed["id"], changed["before"], strict=True))


def test_global_positions_and_ids(spark):
    rows = _skewed(1000)
    df = spark.createDataFrame(rows, "id long, g long, c long, t long, v double")
    pos = global_positions(df, ["g", "id"]).select("id", "_gpos").toPandas()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert dict(zip(pos["id"], pos["_gpos"])) == {r[0]: i for i, r in enumerate(order)}
    ids = assign_ids(df.drop("id").withColumn("k", df["t"] * 10000 + df["g"] * 10 + df["c"])
                     .dropDuplicates(["k"]), ["k"], 100).select("id").toPandas()["id"]
    assert sorted(ids) == list(range(101, 101 + len(ids)))


def test_top_per_key_ties(spark):
    df = spark.createDataFrame([(1, 5, 10, "a"), (1, 5, 11, "b"), (1, 4, 12, "c"), (2, None, 1, "d")],
                               "k long, t long, id long, v string")
    got = {r["k"]: r["v"] for r in top_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    n = 400
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(250)]
    chain = [(i, i + 1) for i in range(300, 340)]  # a long path
    edges = pairs + chain
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in range(n):
        members.setdefault(find(v), []).append(v)
    want = {v: min(members[find(v)]) for v in range(n)}
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(vertices, e).collect()}
    assert got == want


def test_star_edges_link_whole_group(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (4, None), (5, "y")], "id long, g string")
    got = sorted((r["src"], r["dst"]) for r in star_edges(df, "g").collect())
    assert got == [(2, 1), (3, 1)]
