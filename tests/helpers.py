"""Shared test helpers: DuckDB views over a table folder and frame comparison."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["seed_lines", "fetched_pages", "image_responses", "staged_products",
               "staged_links", "staged_prices", "products", "product_urls", "currencies",
               "fx_rates", "prices", "load_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    # Floats sort by a rounded value, so sums in another order still line up.
    return tuple((x is None, str(type(x)),
                  float(f"{x:.6g}") if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None,
                     ordered: bool = False) -> None:
    """Spark rows equal expected rows (as multisets unless ``ordered``), floats to 10 digits."""
    columns = columns or list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _same(g, w), f"row {i}: {g} != {w}"


def shuffled(df, metric: str = "shuffleRecordsWritten") -> int:
    """Run ``df`` and add up a metric of its shuffles, each of them once."""
    df.collect()
    found, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.nodeName()
        if kind == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStage"):
            nodes.append(node.plan())
        elif kind == "Exchange":
            found += node.metrics().apply(metric).value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found
