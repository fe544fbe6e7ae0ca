"""Structured Streaming jobs: incremental batch loads and upserted "newest" tables.

Loads read staging as a file stream and use ``foreachBatch``: every staged
batch id seen in a micro-batch is loaded whole from the files that hold it,
with the batch-keyed writes and the completion log of ``plans.loads``, so a
micro-batch replayed after a stop rewrites the same rows and a batch never
counts twice.  The stream checkpoint records which files were consumed.

Upserting jobs hold no state between micro-batches.  Each one is reduced to
its newest row per key and appended to a ``NewestTable``, which settles keys
when it is read; so late rows never win, and a replayed micro-batch changes
nothing.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import extract
from pricelens.operators.relational import top_per_key
from pricelens.plans.batches import PRICE_LOADERS, log_batches
from pricelens.plans.catalog import CATALOG_LOADER, load_catalog_batches
from pricelens.plans.loads import load_price_batches
from pricelens.sources import schemas
from pricelens.sources.warehouse import FileStore, Warehouse, open_warehouse


#: Files that one micro-batch takes at most.
MAX_FILES = 1000


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over a single file given by path."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if FileStore(spark).is_dir(path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    # A one-character class turns the file name into a glob the source can list.
    return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# -- incremental loads ------------------------------------------------------

#: batch_id and as_of of each stream's first attempts.
PRICE_ATTEMPTS, CATALOG_ATTEMPTS = "stream_price_attempts", "stream_catalog_attempts"


def claim_batches(w: Warehouse, attempts: str, loaders: tuple[str, ...],
                  arrived: DataFrame) -> dict[int, _dt.datetime]:
    """Batches of ``arrived`` that no other load has completed, with their load times.

    A batch keeps the time of this stream's first attempt, also when it is
    loaded again because more of its rows have arrived.  Every attempt is
    recorded in the load log before anything is written.
    """
    tried = w.read(attempts)
    others = (w.read("load_log").filter(F.col("complete") & F.col("loader").isin(*loaders))
              .join(tried, ["batch_id", "as_of"], "left_anti"))
    first = tried.groupBy("batch_id").agg(F.min("as_of").alias("as_of"))
    rows = (arrived.select("batch_id").dropna().distinct().join(others, "batch_id", "left_anti")
            .join(first, "batch_id", "left").collect())
    now = _dt.datetime.now()
    fresh = [(r["batch_id"], now) for r in rows if r["as_of"] is None]
    if fresh:
        w.append(attempts, w.spark.createDataFrame(fresh, schemas.TABLES[attempts]))
    as_of = {r["batch_id"]: r["as_of"] or now for r in rows}
    log_batches(w, loaders[0], as_of, complete=False)
    return as_of


def staged_stream(w: Warehouse, source: str, path: str, max_files: int | None) -> DataFrame:
    """Batch ids of a staging table arriving as files, with the file (``path``) of each row."""
    return (file_stream(w.spark, path, w.schema(source), max_files)
            .select("batch_id", F.col("_metadata.file_path").alias("path")))


def note_files(w: Warehouse, source: str, arrived: DataFrame) -> None:
    """Record which files hold rows of which batches; noting a file twice does no harm."""
    w.append(f"{source}_files", arrived.select("batch_id", "path").distinct())


def arrived_rows(w: Warehouse, source: str, batch_ids: list[int]) -> DataFrame:
    """Staged rows of some batches, read from no other files than those noted for them."""
    files = w.read_batches(f"{source}_files", batch_ids).select("path").distinct().collect()
    if not files:
        return w.spark.createDataFrame([], w.schema(source))
    # Spark names files as URLs, but reads them by their plain paths.
    rows = w.spark.read.schema(w.schema(source)).parquet(*sorted(unquote(file["path"]) for file in files))
    return rows.filter(F.col("batch_id").isin(*batch_ids))


def incremental_price_load(warehouse: Warehouse, staging_path: str, checkpoint: str,
                           max_files: int | None = MAX_FILES) -> DataFrame:
    """Load staged price batches arriving as files, each exactly once across restarts.

    A micro-batch names the batches to load; their rows are read from all files
    that have brought some so far.  If more files of a batch arrive later, the
    batch is loaded again with its first load time and replaces its rows.  Batches that
    another load has completed are skipped.  Returns every row this job has
    loaded.
    """
    w = warehouse

    def handle(batch: DataFrame, epoch: int) -> None:
        note_files(w, "staged_prices", batch)
        as_of = claim_batches(w, PRICE_ATTEMPTS, PRICE_LOADERS, batch)
        if as_of:
            load_price_batches(w, sorted(as_of), as_of, "load_prices",
                               staging=arrived_rows(w, "staged_prices", sorted(as_of)))

    _run_available(staged_stream(w, "staged_prices", staging_path, max_files), handle, checkpoint)
    loaded = [row["batch_id"] for row in w.read(PRICE_ATTEMPTS).select("batch_id").distinct().collect()]
    return w.read_batches("prices", loaded)


def streaming_catalog_load(warehouse: Warehouse, products_path: str, links_path: str, checkpoint: str,
                           max_files: int | None = MAX_FILES) -> DataFrame:
    """Load staged products and links arriving as files into the catalogue, batch by batch.

    Links wait for the products of their batch.  When more products or links
    of a loaded batch arrive, it is loaded again, together with the later
    batches of this stream, so that the newest URLs win.  Batches that another
    load has completed are skipped.  Returns the products added by this run.
    """
    w = warehouse
    before = w.version("products")

    def load(arrived: DataFrame) -> None:
        first = arrived.agg(F.min("batch_id")).first()[0]
        if first is None:
            return
        later = w.read(CATALOG_ATTEMPTS).filter(F.col("batch_id") > first)
        as_of = claim_batches(w, CATALOG_ATTEMPTS, (CATALOG_LOADER,),
                              arrived.select("batch_id").unionByName(later.select("batch_id")))
        if as_of:
            load_catalog_batches(w, as_of, arrived_rows(w, "staged_products", sorted(as_of)),
                                 arrived_rows(w, "staged_links", sorted(as_of)))

    def handle_links(batch: DataFrame, epoch: int) -> None:
        note_files(w, "staged_links", batch)
        load(batch.join(w.read(CATALOG_ATTEMPTS), "batch_id", "left_semi"))

    def handle_products(batch: DataFrame, epoch: int) -> None:
        note_files(w, "staged_products", batch)
        load(batch)

    _run_available(staged_stream(w, "staged_links", links_path, max_files), handle_links, f"{checkpoint}/links")
    _run_available(staged_stream(w, "staged_products", products_path, max_files), handle_products,
                   f"{checkpoint}/products")
    return (w.read("products").join(w.read("products", before).select("id"), "id", "left_anti")
            .select("id", "title", "isbn", "authors"))


# -- newest rows per key ----------------------------------------------------

class NewestTable:
    """The newest row per key of all rows added so far.

    ``order`` says which row is newest, nulls lowest.  Adding rows costs what
    these rows cost, whatever the table holds, and adding them again changes
    nothing.  Once the rows added since outnumber the settled ones, the table
    is written anew with one row per key.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: list[str], order: list[str]):
        self.w, self.name, self.keys, self.order = warehouse, name, keys, order

    def _newest(self, rows: DataFrame) -> DataFrame:
        given = set(rows.columns) - set(self.keys)
        payload = [name for name in self.w.schema(self.name).names if name in given]
        return top_per_key(rows, self.keys, self.order, payload)

    def add(self, rows: DataFrame, complete: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Add the newest of ``rows``; ``complete`` derives the table's other columns from these."""
        newest = self._newest(rows)
        self.w.append(self.name, complete(newest) if complete else newest)
        sizes = self.w.part_sizes(self.name)
        if sum(sizes) > 2 * max(sizes):
            self.w.replace(self.name, self.read())

    def read(self) -> DataFrame:
        rows = self.w.read(self.name)
        # Every part is written with one row per key, so a single one is settled.
        settled = self.w.version(self.name) > 0 and len(self.w.part_sizes(self.name)) == 1
        return (rows if settled else self._newest(rows)).select(*self.w.schema(self.name).names)


def _follow(stream: DataFrame, table: NewestTable, checkpoint: str) -> DataFrame:
    """Add all that has arrived to ``table``; return its rows."""
    _run_available(stream, lambda rows, epoch: table.add(rows), checkpoint)
    return table.read()


def streaming_newest_pages(warehouse: Warehouse, pages_path: str, checkpoint: str,
                           max_files: int | None = MAX_FILES) -> DataFrame:
    """Keep the newest stored page per URL while pages arrive; return the table."""
    stream = file_stream(warehouse.spark, pages_path, schemas.FETCHED_PAGES, max_files)
    return _follow(stream, NewestTable(warehouse, "newest_pages", ["url"], ["fetched_at", "html"]), checkpoint)


def streaming_offer_extraction(warehouse: Warehouse, pages_path: str, checkpoint: str,
                               max_files: int | None = MAX_FILES) -> DataFrame:
    """Keep the offer of each URL's newest page up to date as pages arrive.

    Of each micro-batch only the newest page per URL is parsed.  A URL whose
    newest page has no html loses its offer.  Pages are stored beside their
    offers, since of two fetched at the same time the greater html counts.
    """
    stream = file_stream(warehouse.spark, pages_path, schemas.FETCHED_PAGES, max_files)
    table = NewestTable(warehouse, "stream_offers", ["url"], ["fetched_at", "html"])

    def handle(batch: DataFrame, epoch: int) -> None:
        table.add(batch, lambda pages: extract.extract_offers(pages, keep_pages=True))

    _run_available(stream, handle, checkpoint)
    return (table.read().filter(F.length("html") > 0)
            .select("url", "price_text", "sales_rank", "error", "fetched_at"))


def streaming_latest_prices(warehouse: Warehouse, prices_path: str, checkpoint: str,
                            max_files: int | None = MAX_FILES) -> DataFrame:
    """Keep the latest observation per product and currency while prices arrive."""
    stream = file_stream(warehouse.spark, prices_path, schemas.PRICES, max_files)
    return _follow(stream, NewestTable(warehouse, "stream_latest_prices", ["product_id", "currency_id"],
                                       ["observed_at", "id"]), checkpoint)


# -- jobs over a folder of tables ---------------------------------------------

def _setup(spark: SparkSession, tables_dir: str, label: str):
    w = open_warehouse(spark, tables_dir)
    return w, f"{w.root}/_streams/{label}"


def incremental_price_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, ck = _setup(spark, tables_dir, "incremental_price_load")
    return incremental_price_load(w, w.inputs.path("staged_prices"), ck)


def streaming_catalog_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, ck = _setup(spark, tables_dir, "streaming_catalog_load")
    return streaming_catalog_load(w, w.inputs.path("staged_products"), w.inputs.path("staged_links"), ck)


def streaming_newest_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, ck = _setup(spark, tables_dir, "streaming_newest_pages")
    return streaming_newest_pages(w, w.inputs.path("fetched_pages"), ck)


def streaming_offer_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, ck = _setup(spark, tables_dir, "streaming_offer_extraction")
    return streaming_offer_extraction(w, w.inputs.path("fetched_pages"), ck)


def streaming_latest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w, ck = _setup(spark, tables_dir, "streaming_latest_prices")
    return streaming_latest_prices(w, w.inputs.path("prices"), ck)
