"""Versions of a table: batches, merged parts, ids and compaction."""

from __future__ import annotations

import pytest

from pricelens.sources import warehouse as module
from pricelens.sources.warehouse import Warehouse

LINKS = "id bigint, isbn string, url string, batch_id bigint"


@pytest.fixture
def warehouse(spark, tmp_path):
    """Links of batches 1 and 2 and of no batch, as inputs."""
    rows = [(1, "a", "u", 1), (2, "b", "u", 2), (9, "c", "u", None)]
    spark.createDataFrame(rows, LINKS).write.parquet(str(tmp_path / "in" / "staged_links.parquet"))
    return Warehouse(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def ids(df):
    return sorted(row.id for row in df.collect())


def scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation")


def test_many_loads_keep_the_plan_small(spark, warehouse, monkeypatch):
    monkeypatch.setattr(module, "MAX_PARTS", 4)
    for batch in range(2, 14):
        rows = [(warehouse.top_id("staged_links") + 1, "x", "u", batch)]
        warehouse.write_batches("staged_links", spark.createDataFrame(rows, LINKS))
    links = warehouse.read("staged_links")
    assert ids(links) == [1, *range(9, 22)]
    assert scans(links) <= 4 and len(warehouse._parts("staged_links")) <= 4
    assert ids(warehouse.read_batches("staged_links", [2, 13])) == [10, 21]


def test_numbers_come_from_the_manifest(spark, warehouse):
    assert warehouse.top_id("staged_links") == 9 and warehouse.last_batch("staged_links") == 2
    warehouse.write_batches("staged_links", spark.createDataFrame([(10, "d", "u", 3)], LINKS))
    jobs = spark.sparkContext.statusTracker()
    before = len(jobs.getJobIdsForGroup(None))
    assert warehouse.top_id("staged_links") == 10 and warehouse.last_batch("staged_links") == 3
    assert len(jobs.getJobIdsForGroup(None)) == before


def test_compacted_tables_keep_their_rows_and_batches(spark, warehouse):
    warehouse.write_batches("staged_links", spark.createDataFrame([(10, "d", "u", 3), (10, "d", "u", 3)], LINKS))
    old = warehouse.read("staged_links")
    assert ids(warehouse.compact("staged_links")) == [1, 2, 9, 10, 10]
    warehouse.write_batches("staged_links", spark.createDataFrame([], LINKS), [3])
    assert ids(warehouse.read("staged_links")) == [1, 2, 9]
    assert ids(old) == [1, 2, 9, 10, 10]
