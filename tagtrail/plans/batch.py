"""The whole batch run: enriched log, keyword report and event report, written as text.

One run reads raw log lines, both dictionaries and saved event pages; it sets malformed lines
aside as quarantine tables, publishes the enriched log as the SQL view ``logs`` (and shows a
preview of it), records how many listings each keyword found, and writes both reports as
tab-separated text. The enriched log is written once, counted once by day, city and tag, and both
reports start from these counts. The raw text is parsed twice, once to set malformed lines aside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators.events import event_count_by_keyword
from tagtrail.operators.keywords import distinct_keywords, keywords_by_day_city
from tagtrail.operators.logs import (
    classify_log_lines,
    enrich_logs,
    log_facts,
    preview_logs,
    register_logs_view,
)
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.plans.event_report import group_top_words, matched_entries
from tagtrail.plans.render import render_event_report, render_keyword_report, write_lines
from tagtrail.session import materialize
from tagtrail.sources.dictionaries import (
    dictionary_quarantine,
    load_city_dictionary,
    load_tag_dictionary,
)
from tagtrail.sources.event_pages import (
    load_event_pages,
    page_quarantine,
    pages_of_lines,
    scan_event_pages_json,
)
from tagtrail.sources.text_lines import scan_text_lines


@dataclass(frozen=True)
class BatchOutputs:
    """Where one batch run wrote its results."""

    root: str

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched_log"

    @property
    def log_quarantine(self) -> str:
        return f"{self.root}/log_quarantine"

    @property
    def dictionary_quarantine(self) -> str:
        return f"{self.root}/dictionary_quarantine"

    @property
    def page_quarantine(self) -> str:
        return f"{self.root}/page_quarantine"

    @property
    def event_counts(self) -> str:
        return f"{self.root}/event_count_by_keyword"

    @property
    def keyword_report(self) -> str:
        return f"{self.root}/keyword_report"

    @property
    def event_report(self) -> str:
        return f"{self.root}/event_report"


def write_quarantines(log_lines: DataFrame, tag_lines: DataFrame, city_lines: DataFrame,
                      out: BatchOutputs, classified: DataFrame | None = None) -> None:
    """Write malformed log lines and unloadable dictionary lines, each with its reason."""
    classified = classified if classified is not None else classify_log_lines(log_lines)
    classified.where(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason"
    ).write.parquet(out.log_quarantine)
    dictionary_quarantine(tag_lines, "tag").unionByName(
        dictionary_quarantine(city_lines, "city")
    ).write.parquet(out.dictionary_quarantine)


def keyword_batch_run(
    spark: SparkSession,
    log_lines: DataFrame,
    tag_lines: DataFrame,
    city_lines: DataFrame,
    event_pages: DataFrame,
    out: BatchOutputs,
    show_preview: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run the whole batch and return both text reports as ``report, line`` rows.

    With ``strict`` a malformed dictionary line stops the run before it writes anything.
    """
    on_malformed = "fail" if strict else "drop"
    tags = materialize(load_tag_dictionary(tag_lines, on_malformed))
    cities = materialize(load_city_dictionary(city_lines, on_malformed=on_malformed))
    classified = classify_log_lines(log_lines)
    write_quarantines(log_lines, tag_lines, city_lines, out, classified)
    records = classified.where(F.col("reason").isNull()).select(
        "file", "line_no", "tag_id", "city_id", "day"
    )
    enrich_logs(records, tags, cities).write.parquet(out.enriched)
    logs = register_logs_view(spark, spark.read.parquet(out.enriched))
    if show_preview:
        preview_logs(logs).show(15, truncate=False)

    facts = materialize(log_facts(logs, tags, cities))
    write_lines(render_keyword_report(keywords_by_day_city(facts)), out.keyword_report)

    keywords, _ = broadcast_if_small(distinct_keywords(facts))
    matched, spellings = matched_entries(keywords, load_event_pages(event_pages), prepared_keywords=keywords)
    event_count_by_keyword(keywords, matched).write.parquet(out.event_counts)
    write_lines(render_event_report(group_top_words(matched, spellings)), out.event_report)

    reader = spark.read.option("lineSep", "\n")
    return reader.text(out.keyword_report).select(
        F.lit("keywords").alias("report"), F.col("value").alias("line")
    ).unionByName(
        reader.text(out.event_report).select(
            F.lit("events").alias("report"), F.col("value").alias("line")
        )
    )


def keyword_batch_from_files(
    spark: SparkSession,
    log_path: str,
    tag_path: str,
    city_path: str,
    pages_path: str,
    out: BatchOutputs,
    strict: bool = False,
) -> DataFrame:
    """The batch run over plain text files (log and dictionaries) and JSON pages, one per line.

    Lines that hold no readable page are set aside as ``page_quarantine``.
    """
    log_lines, tag_lines, city_lines = (
        scan_text_lines(spark, path) for path in (log_path, tag_path, city_path)
    )
    pages = scan_event_pages_json(spark, pages_path)
    report = keyword_batch_run(
        spark, log_lines, tag_lines, city_lines, pages_of_lines(pages), out, show_preview=False, strict=strict
    )
    page_quarantine(pages).write.parquet(out.page_quarantine)
    return report


__all__ = ["BatchOutputs", "keyword_batch_from_files", "keyword_batch_run", "write_quarantines"]
