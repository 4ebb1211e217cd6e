"""The event catalog table: upsert batches of fetched pages, newest version winning.

The table keeps, per listing id, the winning version (with its position, used to break
ties) and the number of distinct places holding the id; a sidecar table keeps the places, so
an upsert of an already-seen batch changes nothing.

Every upsert writes a new version folder and readers take the latest complete one, so a crash at any
point leaves the previous catalog in place. Older versions may be deleted once nothing reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators.catalog import CATALOG_COLUMNS, VERSION_ORDER, catalog_versions
from tagtrail.plans.versions import latest_version, version_folder

PLACE_COLUMNS = ["id", "page_id", "pos"]


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The current catalog: one row per id with the columns of ``CATALOG_COLUMNS``."""
    version = latest_version(spark, path, "places")
    return spark.read.parquet(f"{version_folder(path, version or 0)}/current").select(*CATALOG_COLUMNS)


def upsert_event_catalog(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Merge a batch of fetched pages into the catalog at ``path``.

    Per id the version with the latest ``fetched_at``, then greatest ``page_id``, then last
    position wins; ``versions`` counts distinct (page_id, pos) places over all batches.
    """
    batch = catalog_versions(pages)
    version = latest_version(spark, path, "places") or 0  # the places are written last
    new_places = batch.select(*PLACE_COLUMNS)
    if version:
        old = spark.read.parquet(f"{version_folder(path, version)}/current").drop("versions")
        old_places = spark.read.parquet(f"{version_folder(path, version)}/places")
        candidates = old.unionByName(batch)
        places = old_places.unionByName(new_places).distinct()
    else:
        candidates = batch
        places = new_places.distinct()
    fields = [c for c in candidates.columns if c != "id"]
    winners = candidates.groupBy("id").agg(
        F.max_by(F.struct(*fields), F.struct(*VERSION_ORDER)).alias("_w")
    ).select("id", "_w.*")
    versions = places.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    # a version that a crashed run left incomplete is written again
    target = version_folder(path, version + 1)
    winners.join(versions, "id").write.mode("overwrite").parquet(f"{target}/current")
    places.write.mode("overwrite").parquet(f"{target}/places")
