"""Jobs that put the stored history and catalogue right: repeats, wrong loads and duplicate books.

Each writes new versions of the tables that it changes.  Rows taken out of the
price history are still in its earlier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.relational import broadcast_if_small, top_per_key
from pricelens.plans.batches import PRICE_LOADERS
from pricelens.sources.warehouse import Warehouse, open_warehouse

OFFER = ["product_id", "currency_id", "amount", "sales_rank"]
#: A repeated stretch may go on this far beyond its last offer that stands once in its load.
EDGE = 100


def repeated_runs(prices: DataFrame, least: int = 5) -> DataFrame:
    """Stretches of a load that an earlier load holds too, offer by offer in the same order.

    Rows are numbered in the order in which they were staged, so in a repeated
    stretch all ids are ahead of those of the first load by the same number.
    Offers that stand once in their load are compared with the load in which
    they stood last.  A stretch counts when such offers make up half of it and
    at least ``least`` of them have a sales rank: prices often stay the same,
    but the ranks of many books in a row do not.

    Returns observed_at, first_at (the earlier load), ahead, and the ids from
    and to.
    """
    once = (prices.groupBy("observed_at", *OFFER).agg(F.count("*").alias("n"), F.min("id").alias("id"))
            .filter("n = 1"))
    before = Window.partitionBy(*OFFER).orderBy("observed_at")
    ahead = F.col("id") - F.lag("id").over(before)
    return (once.withColumn("first_at", F.lag("observed_at").over(before)).withColumn("ahead", ahead)
            .filter(F.col("first_at").isNotNull()).groupBy("observed_at", "first_at", "ahead")
            .agg(F.count("*").alias("n"), F.count("sales_rank").alias("ranked"), F.min("id").alias("from"),
                 F.max("id").alias("to"))
            .filter((F.col("ranked") >= least) & (2 * F.col("n") > F.col("to") - F.col("from")))
            .select("observed_at", "first_at", "ahead", "from", "to"))


def repeated_offers(prices: DataFrame) -> DataFrame:
    """Observations that repeat one of an earlier load, because staging had not been cleared."""
    runs = broadcast_if_small(repeated_runs(prices).checkpoint())
    again = (prices.join(runs, "observed_at").filter(F.col("id").between(F.col("from") - EDGE, F.col("to") + EDGE))
             .withColumn("first_id", F.col("id") - F.col("ahead")))
    first = prices.select(F.col("id").alias("first_id"), F.col("observed_at").alias("first_at"),
                          *[F.col(c).alias(f"first_{c}") for c in OFFER])
    same = F.lit(True)
    for c in OFFER:
        same &= F.col(c).eqNullSafe(F.col(f"first_{c}"))
    return again.join(first, ["first_id", "first_at"]).filter(same).select(*prices.columns).dropDuplicates(["id"])


def remove_repeated_loads(warehouse: Warehouse) -> DataFrame:
    """Take offers out of the price history that a later load appended again; return the history.

    The first load keeps them.  What was taken out is stored as ``repeated_prices``.
    """
    w = warehouse
    prices = w.read("prices")
    removed = w.replace("repeated_prices", repeated_offers(prices))
    if removed.isEmpty():
        return prices
    return w.replace("prices", prices.join(broadcast_if_small(removed.select("id")), "id", "left_anti"))


def undo_price_load(warehouse: Warehouse, batch_id: int | None = None) -> DataFrame:
    """Take back one loaded price batch, by default the greatest, so that it can be loaded again.

    Its staged rows return to staging, from the archive where they had been
    cleared, and the load log no longer counts it as loaded.  Returns how the
    latest price of each product and currency in the batch changes.
    """
    w = warehouse
    prices = w.read("prices")
    if batch_id is None:
        batch_id = prices.agg(F.max("batch_id")).first()[0]
    mine = F.coalesce(F.col("batch_id") == F.lit(batch_id), F.lit(False))
    keys = ["product_id", "currency_id"]
    removed = prices.filter(mine).groupBy(*keys).agg(F.count("*").alias("removed_rows"))
    observation = F.struct("observed_at", "id", "amount")
    latest = prices.groupBy(*keys).agg(F.max(observation).alias("before"), F.max(F.when(~mine, observation)).alias("after"))
    changes = removed.join(latest, keys).select(
        *keys, "removed_rows", F.col("before.amount").alias("amount_before"), F.col("after.amount").alias("amount_after"),
        F.col("after.observed_at").alias("observed_at_after")).checkpoint()
    if batch_id is None:
        return changes
    kept = w.read_batches("staged_prices", [batch_id]).unionByName(w.read_batches("staged_prices_archive", [batch_id]))
    w.write_batches("staged_prices", kept.dropDuplicates(["id"]), [batch_id])
    w.write_batches("prices", prices.limit(0), [batch_id])
    undone = F.col("loader").isin(*PRICE_LOADERS) & (F.col("batch_id") == F.lit(batch_id))
    w.replace("load_log", w.read("load_log").withColumn("complete", F.when(undone, F.lit(False)).otherwise(F.col("complete"))))
    return changes


def merge_duplicate_products(warehouse: Warehouse) -> DataFrame:
    """Merge catalogue products with the same ISBN into the one with the lowest id.

    Their URLs and price history move to it; URLs that then agree are kept
    once.  Returns the remaining products with the ids merged into each and
    the numbers of their URLs and observations.
    """
    w = warehouse
    products, urls, prices = w.read("products"), w.read("product_urls"), w.read("prices")
    first = products.filter(F.col("isbn").isNotNull()).groupBy("isbn").agg(F.min("id").alias("kept_id"))
    merged = (products.select("id", "isbn").join(first, "isbn").filter(F.col("id") != F.col("kept_id"))
              .select(F.col("id").alias("product_id"), "kept_id").checkpoint())
    if not merged.isEmpty():
        moves = broadcast_if_small(merged)

        def moved(rows: DataFrame) -> DataFrame:
            return rows.join(moves, "product_id", "left").withColumn("product_id", F.coalesce("kept_id", "product_id"))

        several = broadcast_if_small(merged.select(F.col("kept_id").alias("product_id")).distinct())
        links = moved(urls).select(*urls.columns)
        once = top_per_key(links.join(several, "product_id", "left_semi"), ["product_id", "currency_id", "url"],
                           ["id"], ["id"], lowest=True)
        urls = w.replace("product_urls", links.join(several, "product_id", "left_anti").unionByName(once))
        prices = w.replace("prices", moved(prices))
        products = w.replace("products", products.join(moves, F.col("id") == F.col("product_id"), "left_anti"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("product_id").agg(F.count("*").alias(name))

    gone = merged.groupBy(F.col("kept_id").alias("product_id")).agg(
        F.array_sort(F.collect_list("product_id")).alias("merged_ids"))
    return (products.select(F.col("id").alias("product_id"), "isbn").join(gone, "product_id", "left")
            .join(counted(urls, "urls"), "product_id", "left").join(counted(prices, "observations"), "product_id", "left")
            .select("product_id", "isbn", F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("urls", "observations")]))


# -- jobs over a folder of tables -----------------------------------------

def remove_repeated_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_repeated_loads(open_warehouse(spark, tables_dir))


def undo_price_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undo_price_load(open_warehouse(spark, tables_dir))


def merge_duplicate_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_duplicate_products(open_warehouse(spark, tables_dir))
