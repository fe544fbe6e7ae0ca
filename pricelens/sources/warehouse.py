"""Versioned warehouse tables on plain Parquet.

Parquet has no UPDATE or DELETE, so a job that changes a table writes new
files next to the old ones.  Each version is a small JSON manifest listing the
parts (folders of files) that make it up; creating the manifest is the commit,
so a reader that resolved version ``k`` keeps reading it while version ``k+1``
is written, and sees ``k+1`` only once it is complete.

Every part is listed with its number of rows, its greatest id and its range of
batch ids.  So a load numbers new rows without reading the table, and a batch
written again hides its earlier rows only in the parts that can hold them.
When small loads have left many parts, the smaller half of them becomes one.
"""

from __future__ import annotations

import functools
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.sources import schemas
from pricelens.sources.tables import Tables

_MANIFESTS = "_manifests"


class FileStore:
    """Small-file helpers over the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def list_names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def create_text(self, path: str, text: str) -> bool:
        """Create a file that must not exist yet; False if it already does."""
        fs, p = self._path(path)
        if fs.exists(p):
            return False
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


#: More parts than this, and the smaller half of them is merged.
MAX_PARTS = 16
#: Tables replaced by key, and the number of their buckets.
KEYED, BUCKETS = {"product_urls": "product_id"}, 256


class Warehouse:
    """Input tables overlaid by the versions this warehouse has written.

    ``inputs`` is a read-only folder of ``<name>.parquet`` datasets; ``root`` is
    where new versions, batches and quarantined rows go.  A table with no
    version of its own reads straight from the inputs.
    """

    def __init__(self, spark: SparkSession, inputs: str, root: str):
        self.spark = spark
        self.inputs = Tables(spark, inputs)
        self.root = root.rstrip("/")
        self.files = FileStore(spark)

    # -- manifests --------------------------------------------------------
    def _manifest_dir(self, name: str) -> str:
        return f"{self.root}/{name}/{_MANIFESTS}"

    def version(self, name: str) -> int:
        numbers = [int(n.split(".")[0]) for n in self.files.list_names(self._manifest_dir(name))
                   if n.endswith(".json")]
        return max(numbers) if numbers else 0

    def _parts(self, name: str, version: int | None = None) -> list[dict]:
        """The parts of a version: path, and once measured rows, top_id, first_batch and last_batch.

        ``hidden`` lists the batches whose rows in a part have been replaced.
        """
        version = self.version(name) if version is None else version
        if version:
            return json.loads(self.files.read_text(f"{self._manifest_dir(name)}/{version:08d}.json"))["parts"]
        path = self.inputs.path(name)
        return [{"path": path, "hidden": []}] if self.files.exists(path) else []

    def _measured(self, name: str, part: dict) -> dict:
        """``part`` with its figures, read from the id columns alone where they are not known yet."""
        if "rows" in part:
            return part
        top = F.max("id") if "id" in self.schema(name).names else F.lit(None)
        batch = self.batch(name)
        rows, top, first, last = self._rows(name, [part]).agg(F.count("*"), top, F.min(batch), F.max(batch)).first()
        return part | {"rows": rows, "top_id": top, "first_batch": first, "last_batch": last}

    def _commit(self, name: str, parts: list[dict]) -> int:
        """Make ``parts`` the next version, merging small ones where there are many."""
        version = self.version(name) + 1
        parts = [self._measured(name, part) for part in parts]
        if len(parts) > MAX_PARTS:
            parts.sort(key=lambda part: part["rows"])
            small = parts[:len(parts) // 2]
            parts = [self._measured(name, self._write(name, self._rows(name, small))), *parts[len(small):]]
        path = f"{self._manifest_dir(name)}/{version:08d}.json"
        if not self.files.create_text(path, json.dumps({"parts": parts})):
            raise RuntimeError(f"concurrent writer committed {name} version {version} first")
        return version

    # -- reading ----------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        return schemas.TABLES[name]

    def batch(self, name: str) -> Column:
        """The number by which rows of a table are replaced: their batch, or the bucket of their key."""
        if name in KEYED:
            return F.pmod(F.xxhash64(KEYED[name]), F.lit(BUCKETS))
        return F.col("batch_id") if "batch_id" in self.schema(name).names else F.lit(None).cast("long")

    def _rows(self, name: str, parts: list[dict]) -> DataFrame:
        """The rows of ``parts``: one scan for all parts without hidden batches, and one for each other."""
        schema = self.schema(name)
        whole = [part["path"] for part in parts if not part["hidden"]]
        frames = [self.spark.read.schema(schema).parquet(*whole)] if whole else []
        for part in parts:
            if part["hidden"]:
                rows = self.spark.read.schema(schema).parquet(part["path"])
                gone = F.coalesce(self.batch(name).isin(*part["hidden"]), F.lit(False))
                frames.append(rows.filter(~gone))
        if not frames:
            return self.spark.createDataFrame([], schema)
        return functools.reduce(DataFrame.unionByName, frames).select(*schema.names)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The rows of a table at a version (default: the newest committed)."""
        return self._rows(name, self._parts(name, version))

    def read_batches(self, name: str, batch_ids: list[int]) -> DataFrame:
        """The rows of some batches, read only from the parts that can hold them."""
        parts = [part for part in self._parts(name) if any(_may_hold(part, b) for b in batch_ids)]
        return self._rows(name, parts).filter(self.batch(name).isin(*batch_ids))

    def top_id(self, name: str) -> int:
        """An id that no row of a table has exceeded so far, 0 for an empty table."""
        return max((self._measured(name, part)["top_id"] or 0 for part in self._parts(name)), default=0)

    def last_batch(self, name: str) -> int:
        """The greatest batch id of a table, 0 where there is none."""
        return max((self._measured(name, part)["last_batch"] or 0 for part in self._parts(name)), default=0)

    def part_sizes(self, name: str) -> list[int]:
        """The number of rows that each part of a table was written with."""
        return [self._measured(name, part)["rows"] for part in self._parts(name)]

    # -- writing ----------------------------------------------------------
    def _write(self, name: str, df: DataFrame) -> dict:
        """Store ``df`` as a part that no version lists yet."""
        data = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.select(*self.schema(name).names).write.mode("errorifexists").parquet(data)
        return {"path": data, "hidden": []}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of a table and return it read back."""
        return self.read(name, self._commit(name, [self._write(name, df)]))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table as a new version; return the added rows read back."""
        part = self._write(name, df)
        self._commit(name, [*self._parts(name), part])
        return self._rows(name, [part])

    def write_batches(self, name: str, df: DataFrame, batch_ids: list[int] | None = None) -> None:
        """Add or replace whole batches (by ``batch_id``) of a table as a new version.

        Earlier rows of these batches are hidden, in the inputs too.  Name
        ``batch_ids`` where a batch may come out empty; by default the batches
        with rows are replaced.
        """
        part = self._write(name, df)
        if batch_ids is None:
            batches = self._rows(name, [part]).select(self.batch(name).alias("batch")).dropna().distinct()
            batch_ids = [row["batch"] for row in batches.collect()]
        earlier = [self._measured(name, old) for old in self._parts(name)]
        self._commit(name, [*(old | {"hidden": sorted({*old["hidden"], *(b for b in batch_ids if _may_hold(old, b))})}
                              for old in earlier), part])

    def adopt(self, name: str, path: str) -> None:
        """Make an existing folder of Parquet files the new version of a table, without copying it."""
        self._commit(name, [{"path": path, "hidden": []}])

    def compact(self, name: str) -> DataFrame:
        """Write all rows of a table anew, in as many files as their volume needs; return them read back."""
        return self.replace(name, self.read(name))

    def table_path(self, name: str) -> str:
        """Folder of a table that this warehouse alone owns (archives, images)."""
        return f"{self.root}/{name}"


def _may_hold(part: dict, batch_id: int) -> bool:
    """Can a part hold rows of a batch, by what is known of it?"""
    if "rows" not in part:
        return True
    return part["first_batch"] is not None and part["first_batch"] <= batch_id <= part["last_batch"]


def open_warehouse(spark: SparkSession, inputs: str, root: str | None = None) -> Warehouse:
    """A warehouse over ``inputs``; writes go to ``root`` or a fresh run folder."""
    from pricelens.session import new_run_dir

    return Warehouse(spark, inputs, root or new_run_dir(spark, "warehouse"))
