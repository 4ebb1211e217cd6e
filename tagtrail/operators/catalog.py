"""The event catalog: one current version per listing id, newer fetches winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.dates import event_day, parse_event_start
from tagtrail.functions.events import event_city
from tagtrail.sources.event_pages import page_elements
from tagtrail.sources.event_pages import EVENT_ENTRY_CTES

CATALOG_COLUMNS = [
    "id",
    "name",
    "description",
    "attending_count",
    "start_time",
    "city",
    "fetched_at",
    "page_id",
    "versions",
]
VERSION_ORDER = ["fetched_at", "page_id", "pos"]


def catalog_versions(pages: DataFrame) -> DataFrame:
    """Every listing version with an id: the fields the catalog keeps, plus its place."""
    e = F.col("entry")
    return (
        page_elements(pages)
        .where(e.isNotNull() & e["id"].isNotNull())
        .select(
            e["id"].alias("id"),
            e["name"].alias("name"),
            e["description"].alias("description"),
            e["attending_count"].alias("attending_count"),
            e["start_time"].alias("start_time"),
            e["place"]["location"]["city"].alias("city"),
            "fetched_at",
            "page_id",
            "pos",
        )
    )


def event_catalog(versions: DataFrame) -> DataFrame:
    """One row per id from its winning version (latest fetch, then page_id, then position).

    Identical stored copies of a page hold the same places, so they collapse first; then a
    hash aggregate picks the winner and counts distinct places as ``versions``.
    """
    places = versions.dropDuplicates(["id", "page_id", "pos"])
    fields = [c for c in versions.columns if c != "id"]
    winner = F.max_by(F.struct(*fields), F.struct(*VERSION_ORDER)).alias("_w")
    return (
        places.groupBy("id")
        .agg(winner, F.count(F.lit(1)).alias("versions"))
        .select("id", "_w.*", "versions")
    )


def events_by_city_day(catalog: DataFrame) -> DataFrame:
    """Current listings and their attendance per event day (UTC) and city."""
    return (
        catalog.select(
            event_day(parse_event_start(F.col("start_time"))).alias("day"),
            event_city(F.col("city")).alias("city"),
            F.coalesce("attending_count", F.lit(0)).alias("_att"),
        )
        .groupBy("day", "city")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("_att").cast("bigint").alias("attendance"))
    )


# Expected-result SQL (DuckDB) for the catalog, used to test the Spark operators.
EVENT_CATALOG_CTE = r"""
catalog_places AS (
  SELECT DISTINCT page_id, pos, fetched_at, e.id AS id, e.name AS name, e.description AS description,
         e.attending_count AS attending_count, e.start_time AS start_time,
         e.place.location.city AS city
  FROM page_elements WHERE e IS NOT NULL AND e.id IS NOT NULL),
event_catalog AS (
  SELECT id, name, description, attending_count, start_time, city, fetched_at, page_id,
         count(*) OVER (PARTITION BY id) AS versions
  FROM catalog_places
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
"""
EVENT_CATALOG_UPSERT_SQL = (
    "WITH " + EVENT_ENTRY_CTES + EVENT_CATALOG_CTE + "t AS (SELECT 1) SELECT * FROM event_catalog"
)
EVENTS_BY_CITY_DAY_SQL = (
    "WITH " + EVENT_ENTRY_CTES + EVENT_CATALOG_CTE + r"""
dated AS (
  SELECT CASE WHEN regexp_full_match(start_time,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
              THEN TRY_STRPTIME(start_time, '%Y-%m-%dT%H:%M:%S%z') END AS start,
         coalesce(city, 'undefined') AS city, coalesce(attending_count, 0) AS att
  FROM event_catalog)
SELECT coalesce(CAST(DATE '1970-01-01' + CAST(floor(epoch(start) / 86400) AS INTEGER) AS DATE),
                DATE '2016-10-05') AS day,
       city, count(*) AS events, CAST(sum(att) AS BIGINT) AS attendance
FROM dated GROUP BY ALL"""
)
