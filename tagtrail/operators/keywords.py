"""Keyword reports over the enriched log.

Most operators accept either enriched log rows or the pre-aggregated ``log_facts`` counts:
a ``records`` column, when present, weights each row; otherwise every row counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.keywords import keyword_set
from tagtrail.operators.logs import ENRICHED_CTES


def _weight(df: DataFrame) -> Column:
    return F.col("records") if "records" in df.columns else F.lit(1).cast("bigint")


def explode_keywords(logs: DataFrame) -> DataFrame:
    """One row per keyword occurrence: file, line_no, day, city, keyword (repeats kept)."""
    return logs.select("file", "line_no", "day", "city", F.explode("keywords").alias("keyword"))


def keyword_set_rows(logs: DataFrame) -> DataFrame:
    """Each record's keyword list as a sorted set: file, line_no, keyword_set."""
    return logs.select("file", "line_no", keyword_set(F.col("keywords")).alias("keyword_set"))


def distinct_keywords(logs: DataFrame) -> DataFrame:
    """The distinct keywords (exact, case-sensitive) that occur in the log."""
    return logs.select(F.explode("keywords").alias("keyword")).distinct()


def first_log_days(logs: DataFrame) -> DataFrame:
    """The earliest record day of each keyword: keyword, first_log_day."""
    pairs = logs.select(F.explode("keywords").alias("keyword"), "day")
    return pairs.groupBy("keyword").agg(F.min("day").alias("first_log_day"))


def keywords_by_day_city(logs: DataFrame) -> DataFrame:
    """The sorted set of distinct keywords seen per (day, city); [] when none is known.

    Keywords are first made distinct per (day, city, keyword), which spreads a hot city over
    many tasks, and only then gathered per group; ``explode_outer`` keeps groups whose
    records have no known tag.
    """
    pairs = logs.select("day", "city", F.explode_outer("keywords").alias("keyword")).distinct()
    return pairs.groupBy("day", "city").agg(
        F.array_sort(F.collect_list("keyword")).alias("keywords")
    )


def new_keywords_per_day_city(report: DataFrame) -> DataFrame:
    """Keywords appearing in a city for the first time, on the day they first appear."""
    return (
        report.select("day", "city", F.explode("keywords").alias("keyword"))
        .groupBy("city", "keyword")
        .agg(F.min("day").alias("day"))
        .select("day", "city", "keyword")
    )


def keyword_rows(logs: DataFrame) -> DataFrame:
    """Each record's distinct keywords, one row each, with the record weight ``_w``."""
    return logs.select(
        "day",
        "city",
        "tag_id",
        _weight(logs).alias("_w"),
        F.explode(F.array_distinct("keywords")).alias("keyword"),
    )


def keyword_daily_frequency(logs: DataFrame) -> DataFrame:
    """Per (keyword, day): records carrying the keyword and distinct non-null cities."""
    return (
        keyword_rows(logs)
        .groupBy("keyword", "day")
        .agg(F.sum("_w").alias("records"), F.count_distinct("city").alias("cities"))
    )


def top_keywords_per_city(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords carried by the most records in each city, ranked without gaps.

    Ties break by keyword in code-point order. ``row_number`` under a rank filter plans as a
    window group limit, so each task forwards only its local top ``k`` per city.
    """
    counts = keyword_rows(logs).groupBy("city", "keyword").agg(F.sum("_w").alias("records"))
    order = Window.partitionBy("city").orderBy(F.desc("records"), F.asc("keyword"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("city", "rank", "keyword", "records")
    )


def keyword_cooccurrence(logs: DataFrame) -> DataFrame:
    """How many records carry each unordered pair of different keywords together.

    Pairs are built from each dictionary entry's keyword set (bounded by one line), weighted
    by the records that point to it, so the work does not grow with repeated log rows.
    """
    sets = (
        logs.where(F.col("keywords").isNotNull())
        .groupBy("tag_id", "keywords")
        .agg(F.sum(_weight(logs)).alias("_w"))
        .select("_w", keyword_set(F.col("keywords")).alias("_set"))
    )
    pairs = F.flatten(
        F.transform(
            F.col("_set"),
            lambda a, i: F.transform(
                F.slice(F.col("_set"), i + 2, F.greatest(F.size("_set") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")),
            ),
        )
    )
    return (
        sets.select("_w", F.explode(pairs).alias("_pair"))
        .groupBy("_pair.keyword_a", "_pair.keyword_b")
        .agg(F.sum("_w").alias("records"))
    )


def log_volume_by_day_city(logs: DataFrame) -> DataFrame:
    """Per (day, city): records, distinct tag ids, and records whose tag id is unknown."""
    w = _weight(logs)
    return logs.groupBy("day", "city").agg(
        F.sum(w).alias("records"),
        F.count_distinct("tag_id").alias("tag_ids"),
        F.sum(F.when(F.col("keywords").isNull(), w).otherwise(0)).alias("unknown_tag_records"),
    )


def keyword_record_counts(logs: DataFrame) -> DataFrame:
    """Per keyword: records whose list contains it (once per record)."""
    return keyword_rows(logs).groupBy("keyword").agg(F.sum("_w").alias("records"))


# Expected-result SQL (DuckDB) for the keyword reports, used to test the Spark operators.
EXPLODE_KEYWORDS_SQL = (
    "WITH " + ENRICHED_CTES
    + "t AS (SELECT 1) SELECT file, line_no, day, city, unnest(keywords) AS keyword FROM enriched"
)
KEYWORD_SET_SQL = (
    "WITH " + ENRICHED_CTES
    + "t AS (SELECT 1) SELECT file, line_no, list_sort(list_distinct(keywords)) AS keyword_set FROM enriched"
)
DISTINCT_KEYWORDS_SQL = (
    "WITH " + ENRICHED_CTES + "t AS (SELECT 1) SELECT DISTINCT unnest(keywords) AS keyword FROM enriched"
)
KEYWORD_REPORT_CTE = r"""
day_city_groups AS (SELECT DISTINCT day, city FROM enriched),
day_city_keywords AS (
  SELECT day, city, list_sort(list_distinct(list(keyword))) AS keywords
  FROM (SELECT day, city, unnest(keywords) AS keyword FROM enriched) GROUP BY day, city),
keyword_report AS (
  SELECT g.day, g.city, coalesce(k.keywords, []::VARCHAR[]) AS keywords
  FROM day_city_groups g LEFT JOIN day_city_keywords k
    ON g.day = k.day AND g.city IS NOT DISTINCT FROM k.city),
"""
KEYWORDS_BY_DAY_CITY_SQL = (
    "WITH " + ENRICHED_CTES + KEYWORD_REPORT_CTE + "t AS (SELECT 1) SELECT * FROM keyword_report"
)
NEW_KEYWORDS_PER_DAY_CITY_SQL = (
    "WITH " + ENRICHED_CTES + KEYWORD_REPORT_CTE + r"""t AS (SELECT 1)
SELECT min(day) AS day, city, keyword
FROM (SELECT day, city, unnest(keywords) AS keyword FROM keyword_report)
GROUP BY city, keyword"""
)
KEYWORD_ROWS_CTE = r"""
keyword_rows AS (
  SELECT file, line_no, day, city, tag_id, unnest(list_distinct(keywords)) AS keyword FROM enriched),
"""
KEYWORD_DAILY_FREQUENCY_SQL = (
    "WITH " + ENRICHED_CTES + KEYWORD_ROWS_CTE + r"""t AS (SELECT 1)
SELECT keyword, day, count(*) AS records, count(DISTINCT city) AS cities
FROM keyword_rows GROUP BY keyword, day"""
)
TOP_KEYWORDS_PER_CITY_SQL = (
    "WITH " + ENRICHED_CTES + KEYWORD_ROWS_CTE + r"""
counts AS (SELECT city, keyword, count(*) AS records FROM keyword_rows GROUP BY city, keyword),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY records DESC, keyword) AS INTEGER) AS rank
           FROM counts)
SELECT city, rank, keyword, records FROM ranked WHERE rank <= 10"""
)
KEYWORD_COOCCURRENCE_SQL = (
    "WITH " + ENRICHED_CTES + r"""
sets AS (SELECT row_number() OVER () AS rid, list_distinct(keywords) AS s FROM enriched WHERE keywords IS NOT NULL),
items AS (SELECT rid, unnest(s) AS k FROM sets)
SELECT a.k AS keyword_a, b.k AS keyword_b, count(*) AS records
FROM items a JOIN items b ON a.rid = b.rid AND a.k < b.k
GROUP BY a.k, b.k"""
)
LOG_VOLUME_BY_DAY_CITY_SQL = (
    "WITH " + ENRICHED_CTES + r"""t AS (SELECT 1)
SELECT day, city, count(*) AS records, count(DISTINCT tag_id) AS tag_ids,
       CAST(sum(CASE WHEN keywords IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_tag_records
FROM enriched GROUP BY day, city"""
)
