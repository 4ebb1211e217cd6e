"""Streaming log jobs: enrichment, per-day keyword sets and hourly volume as files land.

Each job reads landed log files as a file stream, joins the static dictionaries, and keeps
its progress in a checkpoint folder, so a stopped job resumes where it left off. Outputs are
written per micro-batch under the batch id (enrichment) or as a new version of the complete
aggregate (reports, read with ``read_latest``), so a batch replayed after a failure rewrites the same files and nothing is lost
or counted twice. No watermark is set: late records and late files still update their own
day or hour, at the price of keeping every group's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrail.functions.dates import log_hour
from tagtrail.operators.logs import ENRICHED_COLUMNS, classify_log_lines, enrich_logs
from tagtrail.plans.versions import VersionWriter
from tagtrail.session import materialize
from tagtrail.sources.tables import LOG_LINES_SCHEMA

#: Landed bytes that one micro-batch takes. Each batch has a fixed cost, which many small files must not multiply.
BATCH_BYTES = 1 << 30


def log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed log files (Parquet with the ``log_lines`` schema) as a stream, oldest first.

    A micro-batch takes files of ``BATCH_BYTES`` in all, or ``files_per_batch`` files if that is given.
    """
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _good_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", "tag_id", "city_id", "day", "ts"
    )


def start_enriched_log_stream(
    spark: SparkSession,
    landing: str,
    tags: DataFrame,
    cities: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Enrich landed lines batch by batch into ``{output}/enriched``; malformed lines go to
    ``{output}/quarantine``. Runs until every landed file is processed."""
    tags, cities = materialize(tags), materialize(cities)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)  # both tables are written from it
        records = _good_records(batch).drop("ts")
        enriched = enrich_logs(records, tags, cities)
        enriched.write.mode("overwrite").parquet(f"{output}/enriched/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{output}/quarantine/batch={batch_id}")

    return (
        classify_log_lines(log_stream(spark, landing, files_per_batch))
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_enriched_log(spark: SparkSession, output: str) -> DataFrame:
    """The enriched table written by ``start_enriched_log_stream``."""
    return spark.read.parquet(f"{output}/enriched").select(*ENRICHED_COLUMNS)


def _complete_table_sink(frame: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    return (
        frame.writeStream.outputMode("complete")
        .foreachBatch(VersionWriter(output).write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_keyword_report_stream(
    spark: SparkSession,
    landing: str,
    tags: DataFrame,
    cities: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep each (day, city)'s keyword set as streaming state; write the complete report."""
    tags, cities = materialize(tags), materialize(cities)
    records = _good_records(classify_log_lines(log_stream(spark, landing, files_per_batch)))
    enriched = enrich_logs(records.drop("ts"), tags, cities)
    sets = (
        enriched.select("day", "city", F.explode_outer("keywords").alias("keyword"))
        .groupBy("day", "city")
        .agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
    )
    return _complete_table_sink(sets, output, checkpoint)


def start_hourly_volume_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Count records in one-hour windows of record time (UTC); past hours keep updating."""
    records = _good_records(classify_log_lines(log_stream(spark, landing, files_per_batch)))
    hour = log_hour(F.col("ts"))
    record_time = F.timestamp_seconds(
        F.unix_date("day").cast("bigint") * 86400 + hour.cast("bigint") * 3600
    )
    counts = (
        records.where(hour.isNotNull())
        .select(record_time.alias("record_time"))
        .groupBy(F.window("record_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("window_start"), "records")
    )
    return _complete_table_sink(counts, output, checkpoint)
