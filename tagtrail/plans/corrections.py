"""Corrections of a stored keyword report after dictionary ids were issued again.

The change spreads from the re-issued ids to the (day, city) rows whose records carry them, and only
those rows are computed again. The table is partitioned by day and a hash of the city name, so only the
files that hold such rows are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators.keywords import KEYWORD_REPORT_CTE, keywords_by_day_city
from tagtrail.operators.logs import ENRICHED_CTES, lookup_city, lookup_keywords
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.session import store

GROUP = ["day", "city"]
BUCKETS = 32


def record_counts(records: DataFrame) -> DataFrame:
    """Records per (day, city_id, tag_id): all that the report needs of the log."""
    return records.groupBy("day", "city_id", "tag_id").agg(F.count(F.lit(1)).alias("records"))


def _report(counts: DataFrame, tags: DataFrame, cities: DataFrame) -> DataFrame:
    return keywords_by_day_city(lookup_city(lookup_keywords(counts, tags), cities))


def _write(rows: DataFrame, path: str) -> None:
    """Replace the partitions that ``rows`` belong to."""
    bucket = F.pmod(F.xxhash64("city"), F.lit(BUCKETS)).cast("int").alias("bucket")
    rows.select(*GROUP, "keywords", bucket).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day", "bucket").parquet(path)


def write_keyword_report(counts: DataFrame, tags: DataFrame, cities: DataFrame, path: str) -> None:
    """Store the keyword report of ``record_counts`` as a table that can be corrected."""
    _write(_report(counts, tags, cities), path)


def read_keyword_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report: day, city and keywords. Rows without keywords stand for removed groups."""
    return spark.read.parquet(path).where("keywords is not null").select(*GROUP, "keywords")


def _changed_ids(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """Ids whose entry is not the same in both dictionaries."""
    both = old.withColumnRenamed(value, "_old").join(new, key, "full_outer")
    changed, _ = broadcast_if_small(both.where(~F.col("_old").eqNullSafe(F.col(value))).select(key))
    return changed


def _in_groups(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    a, b = rows.alias("a"), groups.alias("b")
    same = (F.col("a.day") == F.col("b.day")) & F.col("a.city").eqNullSafe(F.col("b.city"))
    return a.join(b, same, how)


def correct_keyword_report(
    spark: SparkSession,
    counts: DataFrame,
    old: tuple[DataFrame, DataFrame],
    new: tuple[DataFrame, DataFrame],
    path: str,
) -> DataFrame:
    """Bring the report at ``path`` from the ``old`` to the ``new`` (tags, cities); return what changed.

    One row per keyword that only one of the two reports has for a day and city: day, city, keyword and
    change ('added' or 'removed'). Groups that no longer occur are removed, and a repeated run finds
    nothing to change. ``counts`` are those of ``record_counts``.
    """
    tags = _changed_ids(old[0], new[0], "tag_id", "keywords")
    cities = _changed_ids(old[1], new[1], "city_id", "city")
    touched = (
        counts.join(tags, "tag_id", "left_semi")
        .select("day", "city_id")
        .union(counts.join(cities, "city_id", "left_semi").select("day", "city_id"))
        .distinct()
    )
    groups = lookup_city(touched, old[1]).select(*GROUP).union(lookup_city(touched, new[1]).select(*GROUP))
    groups, _ = broadcast_if_small(groups.distinct())

    named = lookup_city(counts, new[1])
    corrected = keywords_by_day_city(lookup_keywords(_in_groups(named, groups, "left_semi"), new[0]))
    before = _in_groups(read_keyword_report(spark, path), groups, "left_semi")
    tagged = before.select(*GROUP, "keywords", F.lit(-1).alias("side")).union(
        corrected.select(*GROUP, "keywords", F.lit(1).alias("side"))
    )
    versions = store(tagged, "corrected_groups")
    changes = (
        versions.select(*GROUP, "side", F.explode("keywords").alias("keyword"))
        .groupBy(*GROUP, "keyword")
        .agg(F.sum("side").alias("side"))
        .where("side != 0")
        .select(*GROUP, "keyword", F.when(F.col("side") > 0, "added").otherwise("removed").alias("change"))
    )
    # groups whose row is another one now, or gone
    is_new = F.col("side") > 0
    rows = versions.groupBy(*GROUP).agg(
        F.max(F.when(~is_new, F.col("keywords"))).alias("_before"),
        F.max(F.when(is_new, F.col("keywords"))).alias("keywords"),
    )
    differing = store(rows.where(~F.col("_before").eqNullSafe(F.col("keywords"))), "differing_groups")
    _replace_rows(spark, differing.select(*GROUP, "keywords"), path)
    return changes


def _replace_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Put ``rows`` into the table; other rows of the same partitions are copied."""
    stored = spark.read.parquet(path)
    bucket = F.pmod(F.xxhash64("city"), F.lit(BUCKETS)).cast("int").alias("bucket")
    partitions = rows.select("day", bucket).distinct()
    others = _in_groups(stored.join(partitions, ["day", "bucket"], "left_semi"), rows, "left_anti")
    _write(store(others.select(*GROUP, "keywords").union(rows), "replaced_partitions"), path)


# Expected-result SQL (DuckDB) for the corrections, used to test the Spark plan.
DICTIONARY_CORRECTION_SQL = (
    "WITH " + ENRICHED_CTES + KEYWORD_REPORT_CTE + r"""
first_tags AS (
  SELECT id AS tag_id, list_filter(string_split(value, ','), lambda x: x <> '') AS keywords
  FROM tag_parsed WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY file, line_no) = 1),
first_cities AS (
  SELECT id AS city_id, value AS city
  FROM city_parsed WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY file, line_no) = 1),
old_rows AS (
  SELECT DISTINCT r.day, c.city, unnest(t.keywords) AS keyword
  FROM log_records r JOIN first_tags t USING (tag_id) LEFT JOIN first_cities c USING (city_id)),
new_rows AS (SELECT day, city, unnest(keywords) AS keyword FROM keyword_report)
(SELECT *, 'added' AS change FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows))
UNION ALL (SELECT *, 'removed' FROM (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows))"""
)
