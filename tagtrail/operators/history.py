"""Listing histories: every version of a listing with the time it was current.

An observation is what the pages of one fetch say about a listing. A version begins with the first
observation that differs from the one before, and ends where the next version begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.dates import utc_date
from tagtrail.functions.events import search_terms
from tagtrail.operators.catalog import catalog_versions
from tagtrail.operators.keywords import KEYWORD_ROWS_CTE
from tagtrail.operators.logs import ENRICHED_CTES
from tagtrail.sources.event_pages import EVENT_ENTRY_CTES

LISTING_FIELDS = ["name", "description", "attending_count", "start_time", "city"]
HISTORY_COLUMNS = ["id", *LISTING_FIELDS, "valid_from", "valid_to"]


def observe_listings(pages: DataFrame) -> DataFrame:
    """One row per listing id and fetch time: id, fetched_at, page_id, pos and ``listing``.

    ``listing`` is a struct of ``LISTING_FIELDS``. Where several pages of one fetch time hold the id, the
    greatest page_id counts, then the last position.
    """
    rows = catalog_versions(pages).select(
        "id", "fetched_at", "page_id", "pos", F.struct(*LISTING_FIELDS).alias("listing")
    )
    return latest_observations(rows)


def latest_observations(observations: DataFrame) -> DataFrame:
    """The observation that counts for every id and fetch time."""
    winner = F.max_by(F.struct("page_id", "pos", "listing"), F.struct("page_id", "pos")).alias("_w")
    return observations.groupBy("id", "fetched_at").agg(winner).select("id", "fetched_at", "_w.*")


def mark_versions(observations: DataFrame) -> DataFrame:
    """Observations with ``opens`` (a new version begins here) and that version's ``valid_to``."""
    in_order = Window.partitionBy("id").orderBy("fetched_at")
    before = F.lag(F.struct("listing")).over(in_order)
    opens = before.isNull() | ~before["listing"].eqNullSafe(F.col("listing"))
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    marked = observations.withColumn("opens", opens)
    next_opening = F.min(F.when(F.col("opens"), F.col("fetched_at"))).over(later)
    return marked.withColumn("valid_to", F.when(F.col("opens"), next_opening))


def version_rows(marked: DataFrame) -> DataFrame:
    """The versions among marked observations, with the columns of ``HISTORY_COLUMNS``."""
    return marked.where("opens").select(
        "id", "listing.*", F.col("fetched_at").alias("valid_from"), "valid_to"
    )


def listings_as_of_day(keyword_days: DataFrame, history: DataFrame) -> DataFrame:
    """For each keyword and day, the listings that matched it as they were known at the day's end.

    ``keyword_days`` has keyword, day and further columns, which are kept. Adds ``listings`` and
    ``attending`` (null attendance as 0). Instead of comparing days with intervals, every version adds
    to its terms on its first day and takes itself away on the day it ends; sums over the days in order
    then give each day's state. A listing with many versions is spread over its terms and days.
    """
    matched = keyword_days.withColumn("term", F.lower("keyword"))
    attending = F.coalesce("attending_count", F.lit(0)).cast("bigint")
    versions = history.select(
        F.explode(search_terms("name", "description")).alias("term"),
        utc_date(F.col("valid_from")).alias("first"),
        utc_date(F.col("valid_to")).alias("end"),
        attending.alias("attending"),
    ).where("end is null or end > first")
    steps = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign")),
    )
    changes = (
        versions.join(matched.select("term").distinct(), "term", "left_semi")
        .select("term", "attending", F.inline(steps))
        .where("day is not null")
        .groupBy("term", "day")
        .agg(
            F.sum("sign").cast("bigint").alias("listings"),
            F.sum(F.col("sign") * F.col("attending")).cast("bigint").alias("attending"),
        )
    )
    # a term has one row per day at most on either side
    asked = matched.select("term", "day").distinct().withColumn("asked", F.lit(True))
    both = asked.join(changes, ["term", "day"], "full_outer")
    so_far = Window.partitionBy("term").orderBy("day")
    known = both.select(
        "term",
        "day",
        "asked",
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("listings", "attending")),
    ).where("asked")
    return matched.join(known.drop("asked"), ["term", "day"]).select(
        *keyword_days.columns, "listings", "attending"
    )


# Expected-result SQL (DuckDB) for listing histories, used to test the Spark operators.
LISTING_HISTORY_CTE = r"""
observations AS (
  SELECT * FROM (
    SELECT e.id AS id, e.name AS name, e.description AS description, e.attending_count AS attending_count,
           e.start_time AS start_time, e.place.location.city AS city, fetched_at, page_id, pos
    FROM page_elements WHERE e IS NOT NULL AND e.id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY page_id DESC, pos DESC) = 1),
openings AS (
  SELECT *, (name, description, attending_count, start_time, city) IS NOT DISTINCT FROM lag(
              (name, description, attending_count, start_time, city)) OVER w
            AND row_number() OVER w > 1 AS same
  FROM observations WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
listing_history AS (
  SELECT id, name, description, attending_count, start_time, city, fetched_at AS valid_from,
         lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to
  FROM openings WHERE NOT same),
"""
EVENT_LISTING_HISTORY_SQL = (
    "WITH " + EVENT_ENTRY_CTES + LISTING_HISTORY_CTE + "t AS (SELECT 1) SELECT * FROM listing_history"
)
LISTING_AS_OF_LOG_DAY_SQL = (
    "WITH " + ENRICHED_CTES + KEYWORD_ROWS_CTE + EVENT_ENTRY_CTES + LISTING_HISTORY_CTE + r"""
keyword_days AS (SELECT keyword, day, count(*) AS records FROM keyword_rows GROUP BY keyword, day),
version_terms AS (
  SELECT id, coalesce(attending_count, 0) AS att, valid_from, valid_to,
         unnest(list_distinct(regexp_extract_all(lower(concat_ws(' ', name, description)),
                '[\p{L}\p{N}](?:[^ \t\n\x0B\f\r]*[\p{L}\p{N}])?'))) AS term
  FROM listing_history)
SELECT k.keyword, k.day, any_value(records) AS records, count(v.id) AS listings,
       CAST(coalesce(sum(v.att), 0) AS BIGINT) AS attending
FROM keyword_days k LEFT JOIN version_terms v
  ON v.term = lower(k.keyword) AND epoch(v.valid_from) < epoch(k.day + 1)
     AND (v.valid_to IS NULL OR epoch(v.valid_to) >= epoch(k.day + 1))
GROUP BY k.keyword, k.day"""
)
