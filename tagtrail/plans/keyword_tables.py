"""Keyword report tables maintained across runs: day-partitioned rewrites and merges.

Without a transactional table format, a run never overwrites files it is reading: the rows
to write are first checkpointed to the cluster's checkpoint folder, which cuts the lineage
back to the table, and only the touched day partitions are then replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators.keywords import keywords_by_day_city
from tagtrail.operators.logs import log_facts, parse_log_records
from tagtrail.session import materialize

REPORT_COLUMNS = ["day", "city", "keywords"]


def _write_days(report: DataFrame, path: str) -> None:
    """Replace exactly the day partitions present in ``report``; other days stay."""
    (
        report.select(*REPORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_keyword_table(spark: SparkSession, path: str) -> DataFrame:
    """A day-partitioned keyword report table as ``day, city, keywords``."""
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def refresh_keyword_days(
    available_lines: DataFrame,
    new_lines: DataFrame,
    tags: DataFrame,
    cities: DataFrame,
    path: str,
) -> None:
    """Rewrite the report for every day that ``new_lines`` touch, from all available lines.

    The touched days are broadcast, since the calendar bounds them, so the log is filtered where it
    is read; a rerun with the same input writes the same partitions.
    """
    touched = parse_log_records(new_lines).select("day").distinct()
    records = parse_log_records(available_lines).join(F.broadcast(touched), "day", "left_semi")
    _write_days(keywords_by_day_city(log_facts(records, tags, cities)), path)


def load_keyword_table(records: DataFrame, tags: DataFrame, cities: DataFrame, path: str) -> None:
    """Initial load of the keyword report table from parsed records."""
    _write_days(keywords_by_day_city(log_facts(records, tags, cities)), path)


def merge_keyword_report(
    spark: SparkSession, records: DataFrame, tags: DataFrame, cities: DataFrame, path: str
) -> None:
    """Merge new records into the table: per touched (day, city), the sorted union of old and
    new keywords; new groups are inserted; untouched rows and days stay as they are.

    The merge is a set union, so repeating it with the same records changes nothing.
    """
    updates = keywords_by_day_city(log_facts(records, tags, cities)).alias("u")
    current = read_keyword_table(spark, path).join(
        updates.select("day").distinct(), "day", "left_semi"
    ).alias("t")
    same_group = (F.col("t.day") == F.col("u.day")) & F.col("t.city").eqNullSafe(F.col("u.city"))
    empty = F.array().cast("array<string>")
    merged = current.join(updates, same_group, "full_outer").select(
        F.coalesce("u.day", "t.day").alias("day"),
        F.when(F.col("u.day").isNotNull(), F.col("u.city")).otherwise(F.col("t.city")).alias("city"),
        F.array_sort(
            F.array_distinct(
                F.concat(F.coalesce("t.keywords", empty), F.coalesce("u.keywords", empty))
            )
        ).alias("keywords"),
    )
    _write_days(materialize(merged), path)
