"""Data-quality audits of the raw inputs: unknown ids, late and repeated lines, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.dates import file_day, log_hour
from tagtrail.functions.text import WHITESPACE
from tagtrail.operators.logs import ENRICHED_CTES, LOG_CTES
from tagtrail.sources.dictionaries import DICTIONARY_CTES
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.session import materialize
from tagtrail.sources.event_pages import EVENT_ENTRY_CTES


def text_hash(column: str) -> Column:
    """A 256-bit hash that stands for a text in counts, so that texts need not be shuffled."""
    return F.unhex(F.sha2(F.col(column), 256))


def unknown_tag_ids(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag ids used by records but absent from the tag dictionary: records, first/last day.

    Records are reduced to (tag_id, day) counts before the anti-join.
    """
    per_day = records.groupBy("tag_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_day.join(tags.select("tag_id"), "tag_id", "left_anti")
        .groupBy("tag_id")
        .agg(
            F.sum("_n").alias("records"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def unknown_city_ids(records: DataFrame, cities: DataFrame) -> DataFrame:
    """City ids used by records but absent from the city dictionary: records, distinct days."""
    per_day = records.groupBy("city_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_day.join(cities.select("city_id"), "city_id", "left_anti")
        .groupBy("city_id")
        .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("days"))
    )


def late_log_records(records: DataFrame) -> DataFrame:
    """Records whose day is earlier than the day in their file's name, with days late."""
    with_file_day = records.select(
        "file", "line_no", "day", file_day(F.col("file")).alias("file_day")
    )
    return with_file_day.where(F.col("day") < F.col("file_day")).select(
        "file",
        "line_no",
        "day",
        "file_day",
        F.datediff("file_day", "day").cast("int").alias("days_late"),
    )


def hourly_log_volume(classified: DataFrame) -> DataFrame:
    """Well-formed records per (day, hour of the record timestamp); bad hours under null."""
    return (
        classified.where(F.col("reason").isNull())
        .select("day", log_hour(F.col("ts")).alias("hour"))
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def duplicate_log_lines(log_lines: DataFrame) -> DataFrame:
    """Line texts held by two or more rows: copies, distinct places and distinct files.

    Texts are counted by a 256-bit hash; the text itself is fetched only for hashes that occur
    twice or more. Three aggregation levels, each combining map-side: per place, per file, per
    text. A text repeated across a large share of the log (an empty line, say) is spread over its
    places and files first, so it never lands in one task as raw rows.
    """
    hashed = log_lines.select(text_hash("line").alias("_text"), "file", "line_no")
    by_place = hashed.groupBy("_text", "file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    by_file = by_place.groupBy("_text", "file").agg(
        F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_places")
    )
    repeated = materialize(
        by_file.groupBy("_text")
        .agg(
            F.sum("_copies").alias("copies"),
            F.sum("_places").alias("places"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.col("copies") >= 2)
    )
    small, _ = broadcast_if_small(repeated.select("_text"))
    texts = (
        log_lines.select(text_hash("line").alias("_text"), "line")
        .join(small, "_text", "left_semi")
        .groupBy("_text")
        .agg(F.min("line").alias("line"))
    )
    return repeated.join(texts, "_text").select("line", "copies", "places", "files")


def file_ingest_audit(classified: DataFrame) -> DataFrame:
    """Per landed file: landing time, rows, malformed, repeated and late rows, day range.

    Aggregated first per (file, hash of the line) and then per file, each level combining map-side,
    so a file holding a large share of all lines is never gathered into one task.
    """
    ok = F.col("reason").isNull()
    late = ok & (F.col("day") < file_day(F.col("file")))
    per_text = classified.groupBy("file", text_hash("line").alias("_text")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("landed_at").alias("_landed"),
        F.sum(F.when(ok, 0).otherwise(1)).alias("_malformed"),
        F.sum(F.when(late, 1).otherwise(0)).alias("_late"),
        F.min(F.when(ok, F.col("day"))).alias("_min_day"),
        F.max(F.when(ok, F.col("day"))).alias("_max_day"),
    )
    return per_text.groupBy("file").agg(
        F.max("_landed").alias("landed_at"),
        F.sum("_rows").alias("rows"),
        F.sum("_malformed").alias("malformed"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated"),
        F.sum("_late").alias("late"),
        F.min("_min_day").alias("min_day"),
        F.max("_max_day").alias("max_day"),
    )


def event_city_coverage(entries: DataFrame, cities: DataFrame) -> DataFrame:
    """Event city texts with their entry counts and whether the city dictionary knows them."""
    folded = F.lower(F.regexp_replace("city", f"^{WHITESPACE}+|{WHITESPACE}+\\z", ""))
    per_text = entries.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("entries")
    )
    known = cities.select(
        F.lower("city").alias("_folded")
    ).distinct().withColumn("known", F.lit(True))
    return per_text.withColumn("_folded", folded).join(known, "_folded", "left").select(
        "city", "entries", F.coalesce("known", F.lit(False)).alias("known")
    )


def relisted_events(entries: DataFrame) -> DataFrame:
    """Event ids held by two or more distinct (page_id, pos) places, and how they vary."""
    places = (
        entries.where(F.col("id").isNotNull())
        .groupBy("id", "page_id", "pos")
        .agg(
            F.min("fetched_at").alias("_first"),
            F.max("fetched_at").alias("_last"),
            F.first("attending_count", ignorenulls=True).alias("_attending"),
        )
    )
    return (
        places.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("_attending").alias("attendance_values"),
            F.min("_first").alias("first_fetched"),
            F.max("_last").alias("last_fetched"),
        )
        .where(F.col("listings") >= 2)
    )


# Expected-result SQL (DuckDB) for the audits, used to test the Spark operators.
FILE_DAY_SQL_EXPR = r"""CAST(TRY_STRPTIME(regexp_extract(file, '^[^.]*\.([0-9]{8})', 1), '%Y%m%d') AS DATE)"""
UNKNOWN_TAG_IDS_SQL = (
    "WITH " + ENRICHED_CTES + r"""t AS (SELECT 1)
SELECT tag_id, count(*) AS records, min(day) AS first_day, max(day) AS last_day
FROM log_records WHERE tag_id NOT IN (SELECT tag_id FROM tags) GROUP BY tag_id"""
)
UNKNOWN_CITY_IDS_SQL = (
    "WITH " + ENRICHED_CTES + r"""t AS (SELECT 1)
SELECT city_id, count(*) AS records, count(DISTINCT day) AS days
FROM log_records WHERE city_id NOT IN (SELECT city_id FROM cities) GROUP BY city_id"""
)
LATE_LOG_RECORDS_SQL = (
    "WITH " + LOG_CTES + r"""
with_file_day AS (SELECT file, line_no, day, """ + FILE_DAY_SQL_EXPR + r""" AS file_day FROM log_records)
SELECT file, line_no, day, file_day, CAST(file_day - day AS INTEGER) AS days_late
FROM with_file_day WHERE day < file_day"""
)
DUPLICATE_LOG_LINES_SQL = r"""
SELECT line, count(*) AS copies, count(DISTINCT (file, line_no)) AS places, count(DISTINCT file) AS files
FROM log_lines GROUP BY line HAVING count(*) >= 2"""
FILE_INGEST_AUDIT_SQL = (
    "WITH " + LOG_CTES + r"""
flagged AS (
  SELECT *, reason IS NULL AND day < """ + FILE_DAY_SQL_EXPR + r""" AS is_late FROM log_classified)
SELECT file, max(landed_at) AS landed_at, count(*) AS rows,
       CAST(sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS malformed,
       count(*) - count(DISTINCT line) AS repeated,
       CAST(sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS BIGINT) AS late,
       min(CASE WHEN reason IS NULL THEN day END) AS min_day,
       max(CASE WHEN reason IS NULL THEN day END) AS max_day
FROM flagged GROUP BY file"""
)
HOURLY_LOG_VOLUME_SQL = (
    "WITH " + LOG_CTES + r"""t AS (SELECT 1)
SELECT day,
       CASE WHEN regexp_full_match(substr(ts, 9, 2), '([01][0-9]|2[0-3])')
            THEN CAST(substr(ts, 9, 2) AS INTEGER) END AS hour,
       count(*) AS records
FROM log_classified WHERE reason IS NULL GROUP BY ALL"""
)
EVENT_CITY_COVERAGE_SQL = (
    "WITH " + DICTIONARY_CTES + EVENT_ENTRY_CTES + r"""t AS (SELECT 1)
SELECT city, count(*) AS entries,
       lower(regexp_replace(city, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
         IN (SELECT lower(city) FROM cities) AS known
FROM entries WHERE city IS NOT NULL GROUP BY city"""
)
RELISTED_EVENTS_SQL = (
    "WITH " + EVENT_ENTRY_CTES + r"""
places AS (SELECT id, page_id, pos, min(fetched_at) AS f0, max(fetched_at) AS f1,
                  any_value(attending_count) AS att
           FROM entries WHERE id IS NOT NULL GROUP BY id, page_id, pos)
SELECT id, count(*) AS listings, count(DISTINCT att) AS attendance_values,
       min(f0) AS first_fetched, max(f1) AS last_fetched
FROM places GROUP BY id HAVING count(*) >= 2"""
)
