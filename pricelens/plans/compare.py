"""Cross-market price comparison: the flagship ranking and its building blocks.

A book's latest price in a currency is its observation with the greatest
``observed_at``, ties broken by the greater id.  Latest prices are computed
before any join, so the work is linear in the price history (pairing every
home observation with every foreign one first would be quadratic per book).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.lookups import currency_by_code, currency_pair, latest_rate
from pricelens.operators.relational import top_per_key
from pricelens.sources.tables import Tables
from pricelens.sources.warehouse import Warehouse, open_warehouse

COMPARISON_COLUMNS = ["title", "isbn", "authors", "sales_rank", "home_price", "foreign_price",
                      "converted_price", "home_url", "foreign_url", "gap_pct"]


def _obs(*fields: str) -> Column:
    """Observation packed in "latest" order: observed_at, then id."""
    return F.struct(F.col("observed_at"), F.col("id"), *[F.col(f) for f in fields])


def latest_prices(prices: DataFrame) -> DataFrame:
    """Newest observation of every (product_id, currency_id) present in prices."""
    return top_per_key(prices, ["product_id", "currency_id"],
                       ["observed_at", "id"], ["id", "amount", "observed_at", "sales_rank"])


def price_gap(home: Column, converted: Column) -> Column:
    """``100 * (home / converted - 1)``; NULL where the converted price is 0."""
    return F.lit(100.0) * (F.try_divide(home, converted) - F.lit(1.0))


def latest_pairs(prices: DataFrame, home_id: int, foreign_id: int) -> DataFrame:
    """Latest home and foreign observation per product id that has both.

    One aggregation keyed by product computes both latest observations, with
    partial aggregation before the shuffle.
    """
    cur = F.col("currency_id")
    return (prices.filter(cur.isin(home_id, foreign_id))
            .groupBy("product_id")
            .agg(F.max(F.when(cur == home_id, _obs("amount", "sales_rank"))).alias("h"),
                 F.max(F.when(cur == foreign_id, _obs("amount"))).alias("f"))
            .filter(F.col("h").isNotNull() & F.col("f").isNotNull())
            .select("product_id", F.col("h.amount").alias("home_price"),
                    F.col("f.amount").alias("foreign_price"),
                    F.col("h.sales_rank").alias("home_rank")))


def pair_prices(prices: DataFrame, products: DataFrame, home_id: int | None,
                foreign_id: int | None) -> DataFrame:
    """Latest home and foreign price side by side, per catalogue product."""
    if home_id is None or foreign_id is None:
        return prices.sparkSession.createDataFrame(
            [], "product_id bigint, home_price double, foreign_price double, home_rank int")
    known = products.select(F.col("id").alias("product_id"))
    return latest_pairs(prices, home_id, foreign_id).join(known, "product_id", "left_semi")


def store_links(product_urls: DataFrame, home_id: int, foreign_id: int) -> DataFrame:
    """Highest-id home and foreign URL per product (NULL where absent)."""
    cur = F.col("currency_id")
    link = F.struct(F.col("id"), F.col("url"))
    return (product_urls.filter(cur.isin(home_id, foreign_id))
            .groupBy("product_id")
            .agg(F.max(F.when(cur == home_id, link)).alias("h"),
                 F.max(F.when(cur == foreign_id, link)).alias("f"))
            .select("product_id", F.col("h.url").alias("home_url"),
                    F.col("f.url").alias("foreign_url")))


def price_comparison(products: DataFrame, prices: DataFrame, product_urls: DataFrame,
                     currencies: DataFrame, fx_rates: DataFrame, home: str = "BRL",
                     foreign: str = "USD", max_ratio: float = 2.0) -> DataFrame:
    """Books ranked by how much dearer they are at home than imported.

    One row per ISBN whose lowest-id product has both latest prices and whose
    home price is below ``max_ratio`` times the converted foreign price.
    Ordered by ``gap_pct`` descending, then ISBN.
    """
    spark = prices.sparkSession
    home_id, foreign_id = currency_pair(currencies, home, foreign)
    rate = latest_rate(fx_rates, foreign_id, home_id)
    if rate is None:
        return spark.createDataFrame([], comparison_schema())
    pairs = latest_pairs(prices, home_id, foreign_id)
    per_product = pairs.join(products.select(F.col("id").alias("product_id"), "isbn",
                                             "title", "authors"), "product_id")
    per_isbn = top_per_key(per_product, ["isbn"], ["product_id"],
                           ["product_id", "title", "authors", "home_price", "foreign_price",
                            "home_rank"], lowest=True)
    kept = plausible_gaps(convert_currency(per_isbn, rate), max_ratio)
    out = (attach_links(kept, product_urls, home_id, foreign_id)
           .select("title", "isbn", "authors", F.col("home_rank").alias("sales_rank"),
                   "home_price", "foreign_price", "converted_price", "home_url",
                   "foreign_url",
                   price_gap(F.col("home_price"), F.col("converted_price")).alias("gap_pct")))
    return rank_by_gap(out)


def convert_currency(pairs: DataFrame, rate: float) -> DataFrame:
    """Add ``converted_price``: the foreign price times the foreign-to-home rate."""
    return pairs.withColumn("converted_price", F.col("foreign_price") * F.lit(float(rate)))


def plausible_gaps(pairs: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Keep pairs whose home price is strictly below ``max_ratio`` times the converted one.

    A zero converted price never passes; there is no lower bound.
    """
    return pairs.filter(F.col("home_price") < F.lit(float(max_ratio)) * F.col("converted_price"))


def attach_links(pairs: DataFrame, product_urls: DataFrame, home_id: int,
                 foreign_id: int) -> DataFrame:
    """Add each product's highest-id home and foreign URL, NULL where absent."""
    return pairs.join(store_links(product_urls, home_id, foreign_id), "product_id", "left")


def rank_by_gap(rows: DataFrame) -> DataFrame:
    """Largest gap first; ties by ISBN."""
    return rows.orderBy(F.col("gap_pct").desc_nulls_last(), F.col("isbn").asc())


def comparison_schema() -> str:
    return ("title string, isbn string, authors string, sales_rank int, home_price double, "
            "foreign_price double, converted_price double, home_url string, "
            "foreign_url string, gap_pct double")


def converted_latest_prices(prices: DataFrame, currencies: DataFrame, fx_rates: DataFrame,
                            home: str = "BRL") -> DataFrame:
    """Every product's latest price per currency, also expressed in the home currency.

    The rate of a currency is 1 for home, else its greatest-id rate into home;
    currencies without such a rate give no rows.  The rate table is a few
    rows per currency pair, so it is reduced to one row per currency and
    broadcast.
    """
    home_id = currency_by_code(currencies, home)
    spark = prices.sparkSession
    if home_id is None:
        return spark.createDataFrame(
            [], "product_id bigint, currency_id bigint, amount double, rate double, "
                "amount_home double")
    into_home = top_per_key(
        fx_rates.filter((F.col("to_currency_id") == home_id)
                        & (F.col("from_currency_id") != home_id))
        .withColumnRenamed("from_currency_id", "currency_id"),
        ["currency_id"], ["id"], ["rate"])
    rates = into_home.unionByName(spark.createDataFrame([(home_id, 1.0)],
                                                        "currency_id bigint, rate double"))
    latest = latest_prices(prices)
    return (latest.join(F.broadcast(rates), "currency_id")
            .select("product_id", "currency_id", "amount", "rate",
                    (F.col("amount") * F.col("rate")).alias("amount_home")))


def daily_gap_history(prices: DataFrame, currencies: DataFrame, fx_rates: DataFrame,
                      home: str = "BRL", foreign: str = "USD") -> DataFrame:
    """Per product and calendar day, the home-versus-converted-foreign gap known at day end.

    Observations are first reduced to each product, currency and day's last
    one (partial aggregation, so a hot product costs no more than any other).
    The latest one so far then carries its price forward, and each day with an
    observation is repeated until the next one.  Each window partition holds
    one product's days, a bound set by the calendar.  Where every observation
    has a price and the date of its own time, the last price by day is the
    latest, so prices are shuffled to these windows without times and ids.
    """
    spark = prices.sparkSession
    home_id, foreign_id = currency_pair(currencies, home, foreign)
    rate = latest_rate(fx_rates, foreign_id, home_id)
    schema = ("product_id bigint, day date, home_price double, foreign_price double, "
              "converted_price double, gap_pct double")
    if rate is None:
        return spark.createDataFrame([], schema)
    dated = F.coalesce(F.to_date("observed_at") == F.col("observed_date"), F.lit(False))
    last_day, in_order = prices.agg(F.max("observed_date"), F.bool_and(dated & F.col("amount").isNotNull())).first()
    if last_day is None:
        return spark.createDataFrame([], schema)
    cur = F.col("currency_id")
    daily = (prices.filter(cur.isin(home_id, foreign_id) & F.col("product_id").isNotNull()
                           & F.col("observed_date").isNotNull())
             .groupBy("product_id", F.col("observed_date").alias("day"))
             .agg(F.max(F.when(cur == home_id, _obs("amount"))).alias("h"),
                  F.max(F.when(cur == foreign_id, _obs("amount"))).alias("f")))
    home_price, foreign_price = F.col("h.amount"), F.col("f.amount")
    if in_order:
        daily = daily.select("product_id", "day", home_price.alias("h"), foreign_price.alias("f"))
        home_price, foreign_price = F.col("h"), F.col("f")
    days = Window.partitionBy("product_id").orderBy("day")
    upto = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last_day))
    latest = [(F.last(side, ignorenulls=True) if in_order else F.max(side)).over(upto).alias(side)
              for side in ("h", "f")]
    known = (daily.select("product_id", "day", until.alias("until"), *latest)
             .filter(F.col("h").isNotNull() & F.col("f").isNotNull())
             .select("product_id", F.explode(F.sequence("day", "until")).alias("day"), "h", "f"))
    converted = foreign_price * F.lit(rate)
    return known.select("product_id", "day", home_price.alias("home_price"), foreign_price.alias("foreign_price"),
                        converted.alias("converted_price"), price_gap(home_price, converted).alias("gap_pct"))


def daily_gap_summary(prices: DataFrame, currencies: DataFrame, fx_rates: DataFrame,
                      home: str = "BRL", foreign: str = "USD",
                      max_ratio: float = 2.0) -> DataFrame:
    """Market-wide view of the home premium per day.

    Over the per-product daily gaps (prices known at day end), per day: how
    many books have both prices, how many pass the plausibility bound
    ``home < max_ratio * converted``, and among those the mean gap, its
    approximate median and the share of books dearer at home.  Each day is
    one group of a partial aggregate with mergeable sketches.
    """
    gaps = daily_gap_history(prices, currencies, fx_rates, home, foreign)
    plausible = F.col("home_price") < F.lit(float(max_ratio)) * F.col("converted_price")
    kept_gap = F.when(plausible, F.col("gap_pct"))
    return gaps.groupBy("day").agg(
        F.count(F.lit(1)).alias("books"),
        F.count(kept_gap).alias("plausible_books"),
        F.avg(kept_gap).alias("mean_gap_pct"),
        F.percentile_approx(kept_gap, 0.5, 10000).alias("median_gap_pct"),
        F.try_divide(F.count(F.when(plausible & (F.col("gap_pct") > 0), True)),
                     F.count(kept_gap)).alias("dearer_at_home_share"))


def materialize_comparison(warehouse: Warehouse, **params) -> DataFrame:
    """Store the comparison as a new table version and return the stored rows.

    The result is written once and read back from Parquet, so later reads of
    that version never recompute the joins; a newer run commits a newer
    version without touching this one.
    """
    t = warehouse
    result = price_comparison(t.read("products"), t.read("prices"), t.read("product_urls"),
                              t.read("currencies"), t.read("fx_rates"), **params)
    return t.replace("price_comparison", result)


# -- jobs over a folder of tables -----------------------------------------

def price_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return price_comparison(t.products, t.prices, t.product_urls, t.currencies, t.fx_rates)


def latest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_prices(Tables(spark, tables_dir).prices)


def pair_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pair_prices(t.prices, t.products, *currency_pair(t.currencies, "BRL", "USD"))


def converted_latest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return converted_latest_prices(t.prices, t.currencies, t.fx_rates)


def daily_gap_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_gap_history(t.prices, t.currencies, t.fx_rates)


def daily_gap_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_gap_summary(t.prices, t.currencies, t.fx_rates)


def materialize_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize_comparison(open_warehouse(spark, tables_dir))
