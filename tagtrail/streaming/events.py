"""Streaming event jobs: listing ingest and the keyword event report as pages are fetched.

Pages land as Parquet files with the ``event_pages`` schema. Listing ingest appends to a
Parquet table through the file sink, whose commit log makes the output exactly-once across
restarts. The event report keeps partial sums (attendance and the occurrences of each word per day, city
and set of matching keywords, so that a listing is counted once, not once per keyword), written once per
micro-batch under its id. Every
``FOLD_BATCHES`` batches these are added up into one table, so a long-running stream stays quick to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrail.operators.words import count_words, merge_counts, repeat_words
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.plans.event_report import REPORT_COLUMNS, matched_entries, term_top_words
from tagtrail.plans.versions import VersionWriter, latest_version, version_folder
from tagtrail.sources.event_pages import load_event_pages
from tagtrail.sources.tables import EVENT_PAGES_SCHEMA

FOLD_BATCHES = 20
SUM_GROUP = ["day", "city", "keywords"]
PARTIAL_SUMS = (
    "day date, city string, keywords array<string>, total_attendance bigint, "
    "counts array<struct<word: string, n: bigint>>"
)


def page_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """Landed page files as a stream, oldest first."""
    return (
        spark.readStream.schema(EVENT_PAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def start_listing_ingest_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 4
) -> StreamingQuery:
    """Append every non-null listing of the landed pages to the Parquet table ``output``."""
    return (
        load_event_pages(page_stream(spark, landing, files_per_batch))
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_event_report_stream(
    spark: SparkSession,
    landing: str,
    keywords: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int = 4,
    fold_batches: int = FOLD_BATCHES,
) -> StreamingQuery:
    """Maintain attendance and word counts of keyword matches across batches.

    Each micro-batch matches its pages as the batch report does (so descriptions are tokenized
    once per entry and never carried per matching keyword) and writes its partial
    sums under its batch id; a replayed batch overwrites its own partials, so restarts never
    count twice. ``keywords`` (the log's distinct keywords) is static: it is materialized once
    and broadcast when its row count is within bounds. After every ``fold_batches`` batches all sums so far
    are folded into one table.
    Read the report with ``read_event_report``.
    """
    static_keywords, _ = broadcast_if_small(keywords.select("keyword").distinct())
    folded = VersionWriter(f"{output}/folded")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        matched, _ = matched_entries(
            static_keywords, load_event_pages(batch), prepared_keywords=static_keywords
        )
        sums = matched.select(
            "day",
            "city",
            F.array_sort("keywords").alias("keywords"),
            F.col("attending_count").alias("total_attendance"),
            count_words(F.col("words")).alias("counts"),
        )
        _added_up(sums).write.mode("overwrite").parquet(f"{output}/batches/batch={batch_id}")
        if (batch_id + 1) % fold_batches == 0:
            folded.write(_partial_sums(batch.sparkSession, output, batch_id), batch_id)

    return (
        page_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _partial_sums(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """All sums so far: those of the latest folded table and of the batches after it.

    With ``before``, a folded table of that batch is left out, as it is about to be written.
    """
    sums = spark.read.schema(f"{PARTIAL_SUMS}, batch int").parquet(f"{output}/batches")
    last = latest_version(spark, f"{output}/folded")
    if last is not None and last == before:
        # the batch is replayed: its own folded table may hold what it added the first time
        return _added_up(sums)
    if last is not None:
        older = spark.read.schema(PARTIAL_SUMS).parquet(version_folder(f"{output}/folded", last))
        sums = sums.where(F.col("batch") > last).drop("batch").unionByName(older)
    return _added_up(sums)


def _added_up(sums: DataFrame) -> DataFrame:
    added = sums.groupBy(*SUM_GROUP).agg(
        F.sum("total_attendance").cast("bigint").alias("total_attendance"), F.collect_list("counts").alias("parts")
    )
    return added.select(*SUM_GROUP, "total_attendance", merge_counts(F.col("parts")).alias("counts"))


def read_event_report(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """The keyword event report from the per-batch partial sums of ``start_event_report_stream``."""
    sums = _partial_sums(spark, output).select(
        "day",
        "city",
        F.col("total_attendance").alias("attending_count"),
        repeat_words(F.col("counts")).alias("words"),
        F.col("keywords").alias("terms"),
    )
    return term_top_words(sums, k).withColumnRenamed("term", "keyword").select(*REPORT_COLUMNS)
