"""Analytics over the price history: summaries, changes, movers and outliers.

Every aggregation here is keyed by product and currency and runs with
partial (map-side) aggregation; order-dependent steps use the range-split
operators of ``operators.ordered`` so that one very busy product does not
end up whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.lookups import currency_by_code, currency_pair, latest_rate
from pricelens.operators.relational import top_per_key
from pricelens.plans.compare import latest_pairs
from pricelens.sources.tables import Tables

GROUP = ["product_id", "currency_id"]


def price_history_stats(prices: DataFrame) -> DataFrame:
    """Counts, range, mean and first/last observation time per product and currency."""
    return prices.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("observed_date").alias("days"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"))


def price_changes(prices: DataFrame) -> DataFrame:
    """Observations whose amount differs from the previous one of the same group.

    Rows are compared within a product's month.  The first row of a month is
    compared with the last one of the group's month before, from a table with
    one row per group and month, so a busy product is spread over its months.
    """
    month = F.trunc(F.to_date("observed_at"), "month").alias("month")
    obs = prices.select("id", *GROUP, "observed_at", "amount", month)
    keys = [*GROUP, "month"]
    within = Window.partitionBy(*keys).orderBy("observed_at", "id")
    ends = top_per_key(obs, keys, ["observed_at", "id"], ["amount"])
    carried = ends.select(*keys, F.lag("amount").over(Window.partitionBy(*GROUP).orderBy("month")).alias("carried"))
    before = F.when(F.col("nth") == 1, F.col("carried")).otherwise(F.col("before"))
    lagged = (obs.withColumn("before", F.lag("amount").over(within)).withColumn("nth", F.row_number().over(within))
              .join(carried, keys, "left").withColumn("previous_amount", before))
    return (lagged.filter(F.col("amount") != F.col("previous_amount"))
            .select("id", *GROUP, "observed_at", "previous_amount", "amount",
                    (F.lit(100.0) * (F.try_divide(F.col("amount"), F.col("previous_amount")) - F.lit(1.0)))
                    .alias("change_pct")))


def book_price_index(prices: DataFrame) -> DataFrame:
    """How prices move from month to month in each currency, every book compared with itself.

    A product's price in a month is its last positive one.  The index starts
    at 100 and grows by the geometric mean of the price ratios of all products
    priced in a month and in the currency's month before.
    """
    amount = F.col("amount")
    usable = prices.filter((amount > 0) & ~F.isnan(amount) & (amount < float("inf")))
    monthly = top_per_key(usable.withColumn("month", F.trunc(F.to_date("observed_at"), "month")),
                          [*GROUP, "month"], ["observed_at", "id"], ["amount"]).checkpoint()
    # The calendar bounds every window here: months of a currency, or of a product in it.
    by_month = Window.partitionBy("currency_id").orderBy("month")
    months = (monthly.select("currency_id", "month").distinct()
              .withColumn("month_before", F.lag("month").over(by_month)))
    own = Window.partitionBy(*GROUP).orderBy("month")
    change = F.log("amount") - F.log(F.lag("amount").over(own))
    changes = (monthly.withColumn("change", change).withColumn("month_before", F.lag("month").over(own))
               .join(F.broadcast(months), ["currency_id", "month", "month_before"])
               .groupBy("currency_id", "month").agg(F.count("*").alias("matched"), F.avg("change").alias("change")))
    growth = F.sum(F.coalesce("change", F.lit(0.0))).over(by_month)
    return (months.join(changes, ["currency_id", "month"], "left")
            .select("currency_id", "month", F.coalesce("matched", F.lit(0)).cast("long").alias("matched_products"),
                    (F.lit(100.0) * F.exp(growth)).alias("price_index")))


def rank_movers(prices: DataFrame, currencies: DataFrame, home: str = "BRL",
                days: int = 7) -> DataFrame:
    """How far each product's home sales rank moved over its last ``days`` days.

    ``now`` is the latest ranked home observation of a product; ``before`` the
    latest one at least ``days`` days older.  All observations of one load
    share its time, so history is first reduced to one row per product and
    load; a very busy product is left with as many rows as any other.
    """
    home_id = currency_by_code(currencies, home)
    spark = prices.sparkSession
    if home_id is None:
        return spark.createDataFrame(
            [], "product_id bigint, rank_now int, rank_before int, rank_change bigint")
    ranked = prices.filter((F.col("currency_id") == home_id) & F.col("sales_rank").isNotNull()
                           & F.col("product_id").isNotNull())
    loads = (ranked.groupBy("product_id", "observed_at")
             .agg(F.max(F.struct("id", "sales_rank")).alias("last"))
             .select("product_id", F.struct("observed_at", "last.id", "last.sales_rank").alias("seen")))
    both = (loads.withColumn("now", F.max("seen").over(Window.partitionBy("product_id")))
            .filter(F.col("seen.observed_at") <= F.col("now.observed_at") - F.expr(f"INTERVAL {int(days)} DAYS"))
            .groupBy("product_id").agg(F.max("now").alias("now"), F.max("seen").alias("before")))
    return both.select(
        "product_id", F.col("now.sales_rank").alias("rank_now"),
        F.col("before.sales_rank").alias("rank_before"),
        (F.col("before.sales_rank").cast("long") - F.col("now.sales_rank").cast("long"))
        .alias("rank_change"))


def group_medians(prices: DataFrame, min_rows: int = 1) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest amount) per product and currency.

    The aggregate keeps a count per distinct amount and merges these after the
    shuffle, so a group with very many observations is reduced on the map side.
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY amount)")
    return (prices.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), median.alias("median_amount"))
            .filter(F.col("n") >= min_rows))


def price_anomalies(prices: DataFrame, min_rows: int = 5, factor: float = 5.0) -> DataFrame:
    """Observations far from their group's median: zero, or off by more than ``factor``."""
    medians = group_medians(prices, min_rows)
    amt, med = F.col("amount"), F.col("median_amount")
    flagged = (prices.select("id", "product_id", "currency_id", "amount")
               .join(medians, GROUP)
               .filter((amt == 0) | (amt > F.lit(factor) * med) | (amt < med / F.lit(factor))))
    return flagged.select("id", "product_id", "currency_id", "amount", "median_amount")


def stale_watchlist(product_urls: DataFrame, prices: DataFrame,
                    as_of: _dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Tracked URLs whose product has no price in the URL's currency in the last ``days``."""
    if as_of is None:
        as_of = prices.agg(F.max("observed_at").alias("m")).collect()[0]["m"]
    urls = product_urls.select(F.col("id").alias("url_id"), "product_id", "currency_id", "url")
    if as_of is None:
        return urls.withColumn("last_observed_at", F.lit(None).cast("timestamp_ntz"))
    # A text literal keeps the wall-clock time whatever the session time zone.
    at = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    since = at - F.expr(f"INTERVAL {int(days)} DAYS")
    seen = prices.groupBy(*GROUP).agg(
        F.max(F.when(F.col("observed_at") <= at, F.col("observed_at"))).alias("last_observed_at"),
        F.max((F.col("observed_at") > since).cast("int")).alias("recent"))
    out = (urls.join(seen, GROUP, "left")
           .filter(F.coalesce(F.col("recent"), F.lit(0)) == 0)
           .select("url_id", "product_id", "currency_id", "url", "last_observed_at"))
    return out


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily median and 90th percentile per currency, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges them
    after the shuffle, so the cost per group does not grow with its size.
    """
    return prices.groupBy("currency_id", "observed_date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("amount", 0.9, accuracy).alias("p90"))


def _training_rows(prices: DataFrame, products: DataFrame, home_id: int,
                   foreign_id: int) -> DataFrame:
    known = products.select(F.col("id").alias("product_id"))
    pairs = latest_pairs(prices, home_id, foreign_id).join(known, "product_id", "left_semi")
    return (pairs.filter((F.col("home_price") > 0) & (F.col("foreign_price") > 0))
            .select("product_id", F.ln("home_price").alias("x"), F.ln("foreign_price").alias("y")))


def _fit(rows: DataFrame) -> DataFrame:
    """Least-squares line y = intercept + slope * x, as one row, or none if x does not vary."""
    return (rows.agg(F.regr_intercept("y", "x").alias("intercept"), F.regr_slope("y", "x").alias("slope"),
                     F.regr_count("y", "x").alias("rows_used"),
                     F.when(F.min("y") < F.max("y"), F.regr_r2("y", "x")).alias("r2"))
            .filter(F.col("slope").isNotNull()))


def foreign_price_model(prices: DataFrame, products: DataFrame, currencies: DataFrame,
                        home: str = "BRL", foreign: str = "USD") -> DataFrame:
    """Log-log least-squares fit of a book's latest foreign price on its home price."""
    home_id, foreign_id = currency_pair(currencies, home, foreign)
    spark = prices.sparkSession
    if home_id is None or foreign_id is None:
        return spark.createDataFrame([], "intercept double, slope double, rows_used bigint, "
                                         "r2 double")
    return _fit(_training_rows(prices, products, home_id, foreign_id))


def predicted_foreign_prices(prices: DataFrame, products: DataFrame, currencies: DataFrame,
                             fx_rates: DataFrame, home: str = "BRL",
                             foreign: str = "USD") -> DataFrame:
    """Predicted foreign price of books priced at home but never abroad."""
    schema = ("product_id bigint, home_price double, predicted_foreign_price double, "
              "predicted_converted double")
    spark = prices.sparkSession
    home_id, foreign_id = currency_pair(currencies, home, foreign)
    if home_id is None or foreign_id is None:
        return spark.createDataFrame([], schema)
    model = foreign_price_model(prices, products, currencies, home, foreign).collect()
    if not model:
        return spark.createDataFrame([], schema)
    intercept, slope = model[0]["intercept"], model[0]["slope"]
    rate = latest_rate(fx_rates, foreign_id, home_id)
    cur = F.col("currency_id")
    per_product = (prices.filter(cur.isin(home_id, foreign_id))
                   .groupBy("product_id")
                   .agg(F.max(F.when(cur == home_id, F.struct("observed_at", "id", "amount")))
                        .alias("h"),
                        F.max((cur == foreign_id).cast("int")).alias("has_foreign"))
                   .filter((F.col("has_foreign") == 0) & (F.col("h.amount") > 0)))
    known = products.select(F.col("id").alias("product_id"))
    predicted = F.exp(F.lit(intercept) + F.lit(slope) * F.ln(F.col("h.amount")))
    rate_col = F.lit(rate).cast("double") if rate is not None else F.lit(None).cast("double")
    return (per_product.join(known, "product_id", "left_semi")
            .select("product_id", F.col("h.amount").alias("home_price"),
                    predicted.alias("predicted_foreign_price"))
            .withColumn("predicted_converted", F.col("predicted_foreign_price") * rate_col))


# -- jobs over a folder of tables -----------------------------------------

def price_history_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_history_stats(Tables(spark, tables_dir).prices)


def price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(Tables(spark, tables_dir).prices)


def rank_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rank_movers(t.prices, t.currencies)


def price_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_anomalies(Tables(spark, tables_dir).prices)


def stale_watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stale_watchlist(t.product_urls, t.prices)


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_price_quantiles(Tables(spark, tables_dir).prices)


def foreign_price_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return foreign_price_model(t.prices, t.products, t.currencies)


def predicted_foreign_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return predicted_foreign_prices(t.prices, t.products, t.currencies, t.fx_rates)


def book_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_price_index(Tables(spark, tables_dir).prices)
