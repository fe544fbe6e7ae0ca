"""Streaming jobs equal their batch counterparts and survive a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir, shuffled
from pricelens.operators import extract
from pricelens.plans import compare, loads
from pricelens.sources.warehouse import Warehouse
from pricelens.streaming import jobs


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_incremental_load_matches_batch_load_and_restarts(spark, tmp_path):
    folder = data_dir("sf0.01")
    batch = Warehouse(spark, folder, str(tmp_path / "batch"))
    expected = loads.load_prices(batch)
    stream = Warehouse(spark, folder, str(tmp_path / "stream"))
    ck = str(tmp_path / "ck")
    got = jobs.incremental_price_load(stream, stream.inputs.path("staged_prices"), ck)
    cols = ["product_id", "currency_id", "amount", "sales_rank", "batch_id"]
    assert _rows(got, cols) == _rows(expected, cols)
    assert got.select("id").distinct().count() == got.count()
    # Restart on the same checkpoint: nothing new arrives, nothing is added.
    again = jobs.incremental_price_load(stream, stream.inputs.path("staged_prices"), ck)
    assert again.count() == got.count()
    # A fresh checkpoint replays every file; completed batches are skipped.
    replay = jobs.incremental_price_load(stream, stream.inputs.path("staged_prices"),
                                         str(tmp_path / "ck2"))
    assert replay.count() == got.count()
    per_batch = got.groupBy("batch_id").agg(F.countDistinct("observed_at").alias("n"))
    assert per_batch.filter(F.col("n") != 1).count() == 0
    stamps = {r["batch_id"]: r["observed_at"] for r in
              got.select("batch_id", "observed_at").distinct().collect()}
    log = stream.read("load_log").filter(F.col("batch_id").isin(*stamps)).collect()
    for batch, stamp in stamps.items():
        rows = [(r["complete"], r["as_of"]) for r in log if r["batch_id"] == batch
                and r["loader"] == "load_prices" and r["as_of"] == stamp]
        assert (False, stamp) in rows and (True, stamp) in rows


def test_streaming_latest_prices_match_batch(spark, tmp_path):
    folder = data_dir("sf0.01")
    w = Warehouse(spark, folder, str(tmp_path / "wh"))
    got = jobs.streaming_latest_prices(w, w.inputs.path("prices"), str(tmp_path / "ck"))
    want = compare.latest_prices(w.read("prices"))
    cols = ["product_id", "currency_id", "id", "amount", "observed_at", "sales_rank"]
    assert _rows(got, cols) == _rows(want, cols)


def test_streaming_newest_pages_and_offers_match_batch(spark, tmp_path):
    folder = data_dir("odd")
    w = Warehouse(spark, folder, str(tmp_path / "wh"))
    pages = w.read("fetched_pages")
    got = jobs.streaming_newest_pages(w, w.inputs.path("fetched_pages"), str(tmp_path / "ck"))
    want = extract.newest_pages(pages)
    assert _rows(got, ["url", "html", "fetched_at"]) == _rows(want, ["url", "html", "fetched_at"])
    offers = jobs.streaming_offer_extraction(w, w.inputs.path("fetched_pages"), str(tmp_path / "ck2"))
    batch = extract.extract_offers(pages)
    cols = ["url", "price_text", "sales_rank", "error"]
    assert _rows(offers, cols) == _rows(batch, cols)


def test_upserts_survive_restart_and_late_rows(spark, tmp_path):
    """Pages arrive in several files, out of order and across a restart (made-up pages)."""
    import datetime as dt

    from pricelens.sources import schemas

    t = dt.datetime(2026, 3, 1)
    offer = '<span class="offer-price">{}</span><li id="SalesRank">#{} in Books</li>'
    files = [
        [("https://h.example/a", offer.format("$1.00", 10), t),
         ("https://h.example/b", offer.format("$2.00", 20), t)],
        [("https://h.example/a", offer.format("$3.00", 30), t + dt.timedelta(days=2)),
         ("https://h.example/c", "<p>no offer</p>", t)],
        # Late rows: an older page for a, and a newer empty page for b.
        [("https://h.example/a", offer.format("$9.00", 90), t - dt.timedelta(days=5)),
         ("https://h.example/b", "", t + dt.timedelta(days=1)),
         ("https://h.example/c", "<p>no offer</p>", t)],
    ]
    folder = tmp_path / "pages"
    folder.mkdir()
    w = Warehouse(spark, data_dir("sf0.001"), str(tmp_path / "wh"))
    ck_pages, ck_offers = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    for rows in files:
        (spark.createDataFrame(rows, schemas.FETCHED_PAGES).coalesce(1)
         .write.mode("append").parquet(str(folder)))
        # Each run is a restart on the same checkpoints that sees one more file.
        pages = jobs.streaming_newest_pages(w, str(folder), ck_pages)
        offers = jobs.streaming_offer_extraction(w, str(folder), ck_offers)
    everything = spark.read.schema(schemas.FETCHED_PAGES).parquet(str(folder))
    assert everything.count() == sum(len(rows) for rows in files)
    assert _rows(pages, ["url", "html", "fetched_at"]) == _rows(
        extract.newest_pages(everything), ["url", "html", "fetched_at"])
    got = {r["url"]: (r["price_text"], r["sales_rank"]) for r in offers.collect()}
    assert got == {"https://h.example/a": ("$3.00", 30), "https://h.example/c": ("0", None)}


def test_offers_of_odd_pages(spark, tmp_path):
    """Made-up pages without url, html or time, and two fetched at the same time, in one or two micro-batches."""
    import datetime as dt

    from pricelens.sources import schemas

    t = dt.datetime(2026, 3, 1)
    offer = '<span class="offer-price">{}</span><li id="SalesRank">#1,234 in Books</li>'
    files = [[(None, offer.format("$1.00"), t), ("tie", offer.format("$2.00"), t), ("gone", offer.format("$3.00"), t),
              ("blank", offer.format("$4.00"), t), ("kept", offer.format("$5.00"), t), ("old", "<p></p>", None)],
             [("tie", offer.format("$2.50"), t), ("gone", None, t + dt.timedelta(days=1)), ("two", offer.format("a<b></b>"), t),
              ("blank", "", t + dt.timedelta(days=1)), ("kept", None, t), ("kept", "", None), ("two", "", None)]]
    folder = tmp_path / "pages"
    for rows in files:
        spark.createDataFrame(rows, schemas.FETCHED_PAGES).coalesce(1).write.mode("append").parquet(str(folder))
    for max_files in (1, 2):
        w = Warehouse(spark, data_dir("sf0.001"), str(tmp_path / f"wh{max_files}"))
        offers = jobs.streaming_offer_extraction(w, str(folder), str(tmp_path / f"ck{max_files}"), max_files)
        assert {tuple(r) for r in offers.collect()} == {
            (None, "$1.00", 1234, None, t), ("tie", "$2.50", 1234, None, t), ("kept", "$5.00", 1234, None, t),
            ("old", "0", None, None, None), ("two", None, 1234, "no_price_text", t)}


def test_pages_are_shuffled_once_for_their_offers(spark, tmp_path):
    """Finding the newest page moves the html; neither its offer nor reading the table does so again."""
    w = Warehouse(spark, data_dir("sf0.001"), str(tmp_path / "wh"))
    offers = jobs.streaming_offer_extraction(w, w.inputs.path("fetched_pages"), str(tmp_path / "ck"))
    assert offers.count() > 50 and shuffled(offers) == 0
    pages = w.read("fetched_pages")
    kept = extract.extract_offers(extract.newest_pages(pages), keep_pages=True)
    assert pages.select("url").distinct().count() <= shuffled(kept) <= pages.count()


def test_newest_rows_settle_in_a_bounded_number_of_parts(spark, tmp_path):
    """One price per file and micro-batch, in mixed order and with a file that comes twice."""
    import datetime as dt

    from pricelens.sources import schemas

    t = dt.datetime(2026, 3, 1)
    w = Warehouse(spark, data_dir("sf0.001"), str(tmp_path / "wh"))
    table = jobs.NewestTable(w, "stream_latest_prices", ["product_id", "currency_id"], ["observed_at", "id"])
    sizes = []
    for hour in (3, 1, 7, 7, 2, 5, 6, 4):
        at = t + dt.timedelta(hours=hour)
        table.add(spark.createDataFrame([(hour, 1, 1, float(hour), at.date(), at, None, 1),
                                         (100 + hour, 2, None, None, at.date(), at, hour, 1)], schemas.PRICES))
        sizes.append(sum(w.part_sizes("stream_latest_prices")))
    assert max(sizes) <= 4
    assert _rows(table.read(), ["product_id", "currency_id", "id", "amount", "sales_rank"]) == [
        (1, 1, 7, 7.0, None), (2, None, 107, None, 7)]


def test_incremental_load_reads_only_the_files_of_its_batches(spark, tmp_path):
    """Batches arrive in several files, one of them in two; a folder name needs escaping in URLs."""
    from pricelens.sources import schemas

    w = Warehouse(spark, data_dir("sf0.001"), str(tmp_path / "wh"))
    urls = [r["url"] for r in w.read("product_urls").select("url").distinct().orderBy("url").limit(4).collect()]
    folder = str(tmp_path / "staged prices+50%")
    # Made-up offers.
    files = [[(1, urls[0], "$1.00", 1, 900001)], [(2, urls[1], "$2.00", 2, 900002)],
             [(3, urls[2], "$3.00", 3, 900001), (4, urls[3], "0", None, 900001)]]
    for rows in files:
        spark.createDataFrame(rows, schemas.STAGED_PRICES).coalesce(1).write.mode("append").parquet(folder)
        got = jobs.incremental_price_load(w, folder, str(tmp_path / "ck"), max_files=1)
    assert {(r["batch_id"], r["amount"]) for r in got.collect()} == {(900001, 1.0), (900001, 3.0), (900002, 2.0)}
    assert len(jobs.arrived_rows(w, "staged_prices", [900001]).inputFiles()) == 2
    assert len(jobs.arrived_rows(w, "staged_prices", [900002]).inputFiles()) == 1
    assert jobs.arrived_rows(w, "staged_prices", [7]).count() == 0


def test_streaming_catalog_load_matches_batch(spark, tmp_path):
    from pricelens.plans import catalog

    folder = data_dir("sf0.01")
    batch = Warehouse(spark, folder, str(tmp_path / "batch"))
    want = catalog.load_catalog(batch)
    stream = Warehouse(spark, folder, str(tmp_path / "stream"))
    got = jobs.streaming_catalog_load(stream, stream.inputs.path("staged_products"),
                                      stream.inputs.path("staged_links"), str(tmp_path / "ck"))
    cols = ["title", "isbn", "authors"]
    assert _rows(got, cols) == _rows(want, cols)
    again = jobs.streaming_catalog_load(stream, stream.inputs.path("staged_products"),
                                        stream.inputs.path("staged_links"), str(tmp_path / "ck2"))
    assert again.count() == 0
