"""pricelens: catalogue and cross-market book-price analytics on Spark.

The library turns stored web pages of a home store (prices in BRL) and a
foreign store (USD) into a deduplicated catalogue and price history, and ranks
books by how much dearer they are at home than abroad.

Sub-packages:

* ``sources``   - reading input tables, the newest-page table, versioned
  warehouse tables and staging sinks.
* ``functions`` - column expressions (URL canonicalisation, price parsing) and
  the per-row HTML tree helper used inside Arrow batch jobs.
* ``operators`` - reusable DataFrame operators (top row per key, id
  assignment, page extraction, category traversal, connected components,
  integrity checks).
* ``plans``     - the jobs themselves: price comparison, history analytics,
  catalogue and price loads, crawl discovery.
* ``streaming`` - Structured Streaming versions of the loads and upserts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
