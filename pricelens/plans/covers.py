"""A folder of cover images, one file per ISBN, kept up to date from fetched responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.relational import top_per_key
from pricelens.plans.discovery import image_manifest
from pricelens.sources.files import stored_names, write_files


def update_cover_folder(fetched_pages: DataFrame, image_responses: DataFrame, folder: str) -> DataFrame:
    """Write the covers that are fetched but not yet in ``folder``, and report on every listed book.

    Returns isbn, image_url, file_name and status: 'kept' for a cover that was
    there before, which is never changed; 'written' for a new one; 'to_fetch'
    where no successful response is stored.  A second run writes nothing.
    """
    listed = image_manifest(fetched_pages).withColumn("file_name", F.concat("isbn", F.lit(".jpg"))).checkpoint()
    kept = stored_names(listed, folder).withColumn("kept", F.lit(True))
    ok = image_responses.filter((F.col("status") == 200) & F.col("content").isNotNull())
    images = top_per_key(ok.select(F.col("url").alias("image_url"), F.length("content").alias("size"), "content"),
                         ["image_url"], ["size", "content"], ["content"])
    status = (F.when(F.col("kept"), "kept").when(F.col("fetched"), "written").otherwise("to_fetch"))
    # The report is stored first: once the files are written, it could not be told what was there before.
    report = (listed.join(kept, "file_name", "left")
              .join(ok.select(F.col("url").alias("image_url"), F.lit(True).alias("fetched")).distinct(),
                    "image_url", "left")
              .select("isbn", "image_url", "file_name", status.alias("status")).checkpoint())
    write_files(report.filter("status = 'written'").join(images, "image_url"), folder)
    return report
