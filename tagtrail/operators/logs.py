"""Bid log parsing, quarantine, dictionary lookups and the enriched log.

A log line is split on whitespace runs after trailing whitespace is stripped. Counting from
zero over ``n`` fields, field 1 is the record timestamp (its first eight characters are the
day), field ``n-15`` the city id and field ``n-2`` the tag id. Counting from the end makes the
variable-width user agent harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.functions.dates import log_day
from tagtrail.functions.text import bigint_or_null, field, split_fields, with_fields
from tagtrail.sources.dictionaries import DICTIONARY_CTES

MIN_LOG_FIELDS = 15
ENRICHED_COLUMNS = ("file", "line_no", "tag_id", "city_id", "day", "keywords", "city")


def classify_log_lines(log_lines: DataFrame) -> DataFrame:
    """Every log line with its parsed fields and the first reason it is malformed (or null).

    Adds ``ts`` (field 1), ``tag_id``, ``city_id``, ``day`` and ``reason``, checked in the
    order too_few_fields, bad_tag_id, bad_city_id, bad_date.
    """
    fields = F.col("_fields")
    split = with_fields(log_lines)
    n = F.size(fields)
    parsed = split.select(
        *log_lines.columns,
        n.alias("n_fields"),
        field(fields, 1).alias("ts"),
        bigint_or_null(field(fields, -2)).alias("tag_id"),
        bigint_or_null(field(fields, -15)).alias("city_id"),
        log_day(field(fields, 1)).alias("day"),
    )
    reason = (
        F.when(F.col("n_fields") < MIN_LOG_FIELDS, F.lit("too_few_fields"))
        .when(F.col("tag_id").isNull(), F.lit("bad_tag_id"))
        .when(F.col("city_id").isNull(), F.lit("bad_city_id"))
        .when(F.col("day").isNull(), F.lit("bad_date"))
    )
    return parsed.withColumn("reason", reason)


def parse_log_records(log_lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Well-formed log records: file, line_no, tag_id, city_id, day (repeats kept).

    ``on_malformed='drop'`` leaves malformed lines out (see ``log_quarantine`` for them);
    ``'fail'`` raises an error on the first malformed line instead.
    """
    classified = classify_log_lines(log_lines)
    if on_malformed == "fail":
        classified = classified.where(
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("malformed log line: "), F.col("reason"))),
            ).isNull()
        )
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", "tag_id", "city_id", "day"
    )


def log_quarantine(log_lines: DataFrame) -> DataFrame:
    """Malformed log lines with the first failing check: file, line_no, line, reason."""
    return (
        classify_log_lines(log_lines)
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "line", "reason")
    )


def log_day_rows(log_lines: DataFrame) -> DataFrame:
    """Every log line with the day of its timestamp field (null when it has none)."""
    return log_lines.select(
        "file", "line_no", log_day(field(split_fields(F.col("line")), 1)).alias("day")
    )


def lookup_keywords(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Left lookup of records against the tag dictionary; unknown ids get null keywords.

    The dictionary has one row per id, so no record is multiplied. No broadcast is forced: the
    dictionary grows with the data, and adaptive execution broadcasts it only when its measured
    size allows. Otherwise it can split a busy tag id over several tasks, provided that ``tags`` is
    a stored table; it cannot if ``tags`` still has to be aggregated.
    """
    return records.join(tags, on="tag_id", how="left")


def lookup_city(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Left lookup of records against the city dictionary; unknown ids get a null city."""
    return records.join(cities, on="city_id", how="left")


def enrich_logs(records: DataFrame, tags: DataFrame, cities: DataFrame) -> DataFrame:
    """Parsed records with their keyword list and city name attached, one row per record."""
    enriched = lookup_city(lookup_keywords(records, tags), cities)
    extra = [c for c in records.columns if c not in ENRICHED_COLUMNS]
    return enriched.select(*[c for c in ENRICHED_COLUMNS if c in enriched.columns], *extra)


def log_facts(records: DataFrame, tags: DataFrame, cities: DataFrame) -> DataFrame:
    """The enriched log pre-aggregated to ``(day, city_id, tag_id)`` with a ``records`` count.

    Every keyword report is a function of these counts, so the log is reduced map-side by a
    hash aggregate before any join; the dictionary lookups then touch one row per distinct
    triple instead of one per log record, and a hot city or tag becomes a handful of rows.
    """
    counts = records.groupBy("day", "city_id", "tag_id").agg(F.count(F.lit(1)).alias("records"))
    return lookup_city(lookup_keywords(counts, tags), cities).select(
        "day", "city_id", "city", "tag_id", "keywords", "records"
    )


def register_logs_view(spark: SparkSession, logs: DataFrame, name: str = "logs") -> DataFrame:
    """Publish ``logs`` as the session SQL view ``name`` and return ``SELECT * FROM name``."""
    logs.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


def preview_logs(logs: DataFrame, n: int = 15, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of the log; which rows is unspecified unless ``order_by`` is given."""
    if order_by:
        return logs.orderBy(*order_by).limit(n)
    return logs.limit(n)


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each record with probability ``fraction``, by a seeded hash of its place.

    The sample depends on the records alone, never on how their files are split. Copies of a record
    are numbered and drawn one by one. Apply it to parsed records before the lookups, so the joins
    only see the sample.
    """
    place = ["file", "line_no"]
    others = [c for c in records.columns if c not in place]
    copies = records.groupBy(*place, *others).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*records.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    draw = F.pmod(F.xxhash64(*place, "_copy", F.lit(seed)), F.lit(1_000_000))
    return numbered.where(draw < int(fraction * 1_000_000)).select(*records.columns)


# Expected-result SQL (DuckDB) for parsing and enrichment, used to test the Spark operators.
# CTE bodies over log_lines; ENRICHED_CTE also needs the dictionary CTEs (tags, cities).
LOG_CTES = r"""
log_split AS (
  SELECT file, line_no, landed_at, line,
         CASE WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                         '[ \t\n\x0B\f\r]+') END AS f
  FROM log_lines),
log_parsed AS (
  SELECT file, line_no, landed_at, line, len(f) AS n, f[2] AS ts,
         CASE WHEN len(f) >= 15 AND regexp_full_match(f[-2], '[+-]?[0-9]+')
              THEN TRY_CAST(f[-2] AS BIGINT) END AS tag_id,
         CASE WHEN len(f) >= 15 AND regexp_full_match(f[-15], '[+-]?[0-9]+')
              THEN TRY_CAST(f[-15] AS BIGINT) END AS city_id,
         CASE WHEN regexp_full_match(substr(f[2], 1, 8), '[0-9]{8}')
              THEN CAST(TRY_STRPTIME(substr(f[2], 1, 8), '%Y%m%d') AS DATE) END AS day
  FROM log_split),
log_classified AS (
  SELECT *, CASE WHEN n < 15 THEN 'too_few_fields' WHEN tag_id IS NULL THEN 'bad_tag_id'
                 WHEN city_id IS NULL THEN 'bad_city_id' WHEN day IS NULL THEN 'bad_date' END AS reason
  FROM log_parsed),
log_records AS (
  SELECT file, line_no, tag_id, city_id, day FROM log_classified WHERE reason IS NULL),
"""
ENRICHED_CTE = r"""
enriched AS (
  SELECT r.file, r.line_no, r.tag_id, r.city_id, r.day, t.keywords, c.city
  FROM log_records r LEFT JOIN tags t ON r.tag_id = t.tag_id
  LEFT JOIN cities c ON r.city_id = c.city_id),
"""
ENRICHED_CTES = DICTIONARY_CTES + LOG_CTES + ENRICHED_CTE

PARSE_LOG_RECORDS_SQL = "WITH " + LOG_CTES + "t AS (SELECT 1) SELECT * FROM log_records"
LOG_QUARANTINE_SQL = (
    "WITH " + LOG_CTES
    + "t AS (SELECT 1) SELECT file, line_no, line, reason FROM log_classified WHERE reason IS NOT NULL"
)
LOG_DAY_SQL = "WITH " + LOG_CTES + "t AS (SELECT 1) SELECT file, line_no, day FROM log_parsed"
LOOKUP_KEYWORDS_SQL = (
    "WITH " + ENRICHED_CTES + "t AS (SELECT 1) SELECT file, line_no, tag_id, keywords FROM enriched"
)
LOOKUP_CITY_SQL = (
    "WITH " + ENRICHED_CTES + "t AS (SELECT 1) SELECT file, line_no, city_id, city FROM enriched"
)
ENRICH_LOGS_SQL = "WITH " + ENRICHED_CTES + "t AS (SELECT 1) SELECT * FROM enriched"
