"""Saved pages of event listings: flattening, parsing and validation of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagtrail.functions.dates import EVENT_START_SHAPE, parse_event_start
from tagtrail.sources.tables import EVENT_PAGES_SCHEMA
from tagtrail.sources.text_lines import scan_text_lines

ENTRY_FIELDS = ("id", "name", "description", "attending_count")


def page_elements(pages: DataFrame) -> DataFrame:
    """Every element of every page's ``data``, null elements included, with 1-based ``pos``."""
    return pages.select(
        "page_id", "fetched_at", F.posexplode("data").alias("_pos0", "entry")
    ).select("page_id", "fetched_at", (F.col("_pos0") + 1).cast("int").alias("pos"), "entry")


def load_event_pages(pages: DataFrame) -> DataFrame:
    """One row per non-null listing: page_id, fetched_at, pos, id, name, description,
    attending_count, start (instant, null when missing or malformed) and city (null when
    place, location or city is missing). A page stored twice yields its entries twice.
    """
    e = F.col("entry")
    return (
        page_elements(pages)
        .where(e.isNotNull())
        .select(
            "page_id",
            "fetched_at",
            "pos",
            *[e[c].alias(c) for c in ENTRY_FIELDS],
            parse_event_start(e["start_time"]).alias("start"),
            e["place"]["location"]["city"].alias("city"),
        )
    )


def event_page_validation(pages: DataFrame) -> DataFrame:
    """One row per failed check of a page element: page_id, pos, problem.

    A null element fails ``null_entry`` only. Other checks: missing_id, missing_start,
    bad_start, missing_city, missing_attendance, negative_attendance, blank_description.
    """
    e = F.col("entry")
    start = e["start_time"]
    is_null = e.isNull()
    checks = [
        ("null_entry", is_null),
        ("missing_id", ~is_null & (e["id"].isNull() | (e["id"] == ""))),
        ("missing_start", ~is_null & (start.isNull() | (start == ""))),
        (
            "bad_start",
            ~is_null
            & (start != "")
            & (~start.rlike(EVENT_START_SHAPE) | parse_event_start(start).isNull()),
        ),
        ("missing_city", ~is_null & e["place"]["location"]["city"].isNull()),
        ("missing_attendance", ~is_null & e["attending_count"].isNull()),
        ("negative_attendance", ~is_null & (e["attending_count"] < 0)),
        (
            "blank_description",
            ~is_null
            & (e["description"].isNull() | e["description"].rlike(r"^[ \t\n\x0B\f\r]*\z")),
        ),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    return page_elements(pages).select(
        "page_id", "pos", F.explode(problems).alias("problem")
    )


# Expected-result SQL (DuckDB) for flattening pages, used to test the Spark operators.
# CTE bodies over event_pages; prow tells stored copies of a page apart.
EVENT_ENTRY_CTES = r"""
page_rows AS (SELECT row_number() OVER () AS prow, page_id, fetched_at, data FROM event_pages),
page_elements AS (
  SELECT prow, page_id, fetched_at, CAST(generate_subscripts(data, 1) AS INTEGER) AS pos,
         unnest(data) AS e
  FROM page_rows),
entries AS (
  SELECT prow, page_id, fetched_at, pos, e.id AS id, e.name AS name, e.description AS description,
         e.attending_count AS attending_count, e.start_time AS start_time,
         CASE WHEN regexp_full_match(e.start_time,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
              THEN TRY_STRPTIME(e.start_time, '%Y-%m-%dT%H:%M:%S%z') END AS start,
         e.place.location.city AS city
  FROM page_elements WHERE e IS NOT NULL),
entries_norm AS (
  SELECT *, CAST(coalesce(attending_count, 0) AS BIGINT) AS att,
         coalesce(CAST(DATE '1970-01-01' + CAST(floor(epoch(start) / 86400) AS INTEGER) AS DATE),
                  DATE '2016-10-05') AS eday,
         coalesce(city, 'undefined') AS ecity,
         list_filter(regexp_split_to_array(coalesce(description, ''), '[ \t\n\x0B\f\r]+'),
                     lambda x: x <> '') AS words,
         list_distinct(regexp_extract_all(lower(concat_ws(' ', name, description)),
                       '[\p{L}\p{N}](?:[^ \t\n\x0B\f\r]*[\p{L}\p{N}])?')) AS terms
  FROM entries),
"""
LOAD_EVENT_PAGES_SQL = (
    "WITH " + EVENT_ENTRY_CTES + r"""t AS (SELECT 1)
SELECT page_id, fetched_at, pos, id, name, description, attending_count, start, city FROM entries"""
)
EVENT_DAY_SQL = "WITH " + EVENT_ENTRY_CTES + "t AS (SELECT 1) SELECT page_id, pos, eday AS day FROM entries_norm"
EVENT_CITY_SQL = "WITH " + EVENT_ENTRY_CTES + "t AS (SELECT 1) SELECT page_id, pos, ecity AS city FROM entries_norm"
TOKENIZE_DESCRIPTIONS_SQL = (
    "WITH " + EVENT_ENTRY_CTES + "t AS (SELECT 1) SELECT page_id, pos, words FROM entries_norm"
)
EVENT_PAGE_VALIDATION_SQL = (
    "WITH " + EVENT_ENTRY_CTES + r"""
checks AS (
  SELECT page_id, pos, e IS NULL AS null_entry,
         e IS NOT NULL AND (e.id IS NULL OR e.id = '') AS missing_id,
         e IS NOT NULL AND (e.start_time IS NULL OR e.start_time = '') AS missing_start,
         e IS NOT NULL AND e.start_time <> '' AND (
           NOT regexp_full_match(e.start_time,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
           OR TRY_STRPTIME(e.start_time, '%Y-%m-%dT%H:%M:%S%z') IS NULL) AS bad_start,
         e IS NOT NULL AND e.place.location.city IS NULL AS missing_city,
         e IS NOT NULL AND e.attending_count IS NULL AS missing_attendance,
         e IS NOT NULL AND e.attending_count < 0 AS negative_attendance,
         e IS NOT NULL AND (e.description IS NULL
                            OR regexp_full_match(e.description, '[ \t\n\x0B\f\r]*')) AS blank_description
  FROM page_elements)
SELECT page_id, pos, problem FROM checks
UNPIVOT (failed FOR problem IN (null_entry, missing_id, missing_start, bad_start, missing_city,
                                missing_attendance, negative_attendance, blank_description))
WHERE failed"""
)


def scan_event_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages as JSON Lines, one page per line: file, line_no, line, file_path and ``page``.

    ``page`` is null where the line is no JSON object. Blank lines hold no page and are left out.
    """
    whole = StructType([*EVENT_PAGES_SCHEMA.fields, StructField("_malformed", StringType())])
    page = F.from_json("line", whole, {"columnNameOfCorruptRecord": "_malformed"})
    lines = scan_text_lines(spark, path).where(F.trim("line") != "")
    parsed = lines.withColumn("page", page)
    good = F.col("page._malformed").isNull() & F.col("line").rlike(r"^\s*\{")
    return parsed.withColumn("page", F.when(good, F.col("page").dropFields("_malformed")))


def page_quarantine(scanned: DataFrame) -> DataFrame:
    """Lines of ``scan_event_pages_json`` that hold no readable page: file, line_no, line, reason."""
    return scanned.where(F.col("page").isNull()).select(
        "file", "line_no", "line", F.lit("bad_json").alias("reason")
    )


def pages_of_lines(scanned: DataFrame) -> DataFrame:
    """The readable pages of ``scan_event_pages_json``, with the fixed page schema.

    A page without a ``page_id`` gets one derived from its file's full path and its line, so
    files of one name in different folders hold different pages, and listings keep their
    identity however the files are split among tasks.
    """
    derived = F.xxhash64("file_path", "line_no")
    return scanned.where(F.col("page").isNotNull()).select(
        F.coalesce(F.col("page.page_id"), derived).alias("page_id"),
        F.col("page.fetched_at").alias("fetched_at"),
        F.col("page.data").alias("data"),
    )


def read_event_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages as JSON Lines, one page per line; lines without a readable page are left out."""
    return pages_of_lines(scan_event_pages_json(spark, path))
