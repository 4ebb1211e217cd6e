"""The stored history of listings, to which batches of pages are merged in any order.

The table holds one row per observation, so a late page can still split a version. Only rows that open a
version carry the listing's text. Rows are partitioned by a hash of the id, and a merge rewrites just the
partitions that its pages touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.operators.history import latest_observations, mark_versions, observe_listings, version_rows
from tagtrail.session import path_exists, store

#: Partitions of the table; it has to stay the same for the life of a table.
BUCKETS = 64


def merge_listing_history(spark: SparkSession, pages: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Add the listings on ``pages`` to the history at ``path``, which the first merge creates.

    Pages may be late, repeated or merged before; the table depends only on the pages, not on their order.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket")
    known = store(observe_listings(pages).select("*", bucket), "listing_observations")
    if path_exists(spark, path):
        touched = [row.bucket for row in known.select("bucket").distinct().collect()]
        stored = spark.read.parquet(path).where(F.col("bucket").isin(touched))
        in_order = Window.partitionBy("id").orderBy("fetched_at")
        listing = F.last("listing", ignorenulls=True).over(in_order)
        known = known.unionByName(stored.withColumn("listing", listing).select(*known.columns))
    marked = mark_versions(latest_observations(known))
    rows = marked.select(
        "id",
        "fetched_at",
        "page_id",
        "pos",
        F.when(F.col("opens"), F.col("listing")).alias("listing"),
        "opens",
        "valid_to",
        bucket,
    )
    # the rows are stored first, as they come from the partitions that are about to be replaced
    store(rows, "listing_history_merge").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("bucket").parquet(path)


def read_listing_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every listing, with the columns of ``HISTORY_COLUMNS``."""
    return version_rows(spark.read.parquet(path))
