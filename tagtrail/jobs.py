"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``log_lines``, ``tag_lines``, ``city_lines`` and ``event_pages`` from the folder,
composes the operators of this package and returns the resulting DataFrame (lazily, unless
the job's purpose is to write tables, in which case it returns what it wrote, read back).
Written outputs go to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.functions.dates import event_day, parse_event_start
from tagtrail.functions.events import event_city, tokenize_descriptions
from tagtrail.operators import approx, audiences, audits, bids, bursts, catalog, events, graph, history
from tagtrail.operators import keywords, logs, model, names, relevance, similarity, source_licenses, words
from tagtrail.plans import batch, catalog_table, corrections, event_report, history_table
from tagtrail.plans import keyword_tables, render
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.session import materialize, run_folder, store
from tagtrail.sources import dictionaries, event_pages
from tagtrail.sources.tables import Inputs

ENRICHED = list(logs.ENRICHED_COLUMNS)
# Log files that landed before this instant form the initial load of the merged report.
MERGE_CUTOFF = datetime(2016, 10, 9, tzinfo=timezone.utc)


# Shared building blocks -------------------------------------------------------------------

def _tags(inp: Inputs) -> DataFrame:
    return dictionaries.load_tag_dictionary(inp.tag_lines)


def _cities(inp: Inputs) -> DataFrame:
    return dictionaries.load_city_dictionary(inp.city_lines)


def _records(inp: Inputs) -> DataFrame:
    return logs.parse_log_records(inp.log_lines)


def _stored_tags(inp: Inputs) -> DataFrame:
    """The tag dictionary as a stored table, so that a join can split the records of a busy tag."""
    return materialize(_tags(inp))


def _enriched(inp: Inputs) -> DataFrame:
    return logs.enrich_logs(_records(inp), _stored_tags(inp), _cities(inp))


def _facts(inp: Inputs) -> DataFrame:
    return logs.log_facts(_records(inp), _tags(inp), _cities(inp))


def _keywords(inp: Inputs) -> DataFrame:
    return keywords.distinct_keywords(_facts(inp))


def _entries(inp: Inputs) -> DataFrame:
    return event_pages.load_event_pages(inp.event_pages)


def _normalized(inp: Inputs) -> DataFrame:
    kw, _ = broadcast_if_small(_keywords(inp))
    return events.normalize_events(kw, _entries(inp))


def _matched(inp: Inputs):
    return event_report.matched_entries(_keywords(inp), _entries(inp))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Parsing and enrichment -------------------------------------------------------------------

def parse_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed log records; malformed lines are set aside in a quarantine table."""
    inp = Inputs(spark, folder)
    logs.log_quarantine(inp.log_lines).write.parquet(run_folder(spark, "log_quarantine"))
    return _records(inp)


def log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed log lines with the first failing check, written as a quarantine table."""
    return _write_and_read(spark, logs.log_quarantine(Inputs(spark, folder).log_lines), "log_quarantine")


def log_day(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_day_rows(Inputs(spark, folder).log_lines)


def lookup_keywords(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return logs.lookup_keywords(_records(inp), _stored_tags(inp)).select(
        "file", "line_no", "tag_id", "keywords"
    )


def lookup_city(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return logs.lookup_city(_records(inp), _cities(inp)).select("file", "line_no", "city_id", "city")


def enrich_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched log, published as SQL view ``logs``; malformed lines set aside."""
    inp = Inputs(spark, folder)
    out = batch.BatchOutputs(run_folder(spark, "enrich_logs"))
    batch.write_quarantines(inp.log_lines, inp.tag_lines, inp.city_lines, out)
    return logs.register_logs_view(spark, _enriched(inp))


def register_logs_view(spark: SparkSession, folder: str) -> DataFrame:
    return logs.register_logs_view(spark, _enriched(Inputs(spark, folder)))


def preview_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.preview_logs(_enriched(Inputs(spark, folder)))


def sample_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded 1% Bernoulli sample, drawn before the lookups so joins see only the sample."""
    inp = Inputs(spark, folder)
    return logs.enrich_logs(logs.sample_records(_records(inp)), _tags(inp), _cities(inp))


# Dictionaries and text ----------------------------------------------------------------------

def _per_source(inp: Inputs, fn) -> DataFrame:
    return fn(inp.tag_lines, "tag").unionByName(fn(inp.city_lines, "city"))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    def one(lines: DataFrame, source: str) -> DataFrame:
        return dictionaries.drop_header_lines(lines).select(F.lit(source).alias("source"), "line_no", "line")

    return _per_source(Inputs(spark, folder), one)


def load_tag_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One keyword list per tag id; malformed lines are set aside in a quarantine table."""
    inp = Inputs(spark, folder)
    bad = dictionaries.dictionary_quarantine(inp.tag_lines, "tag")
    bad.write.parquet(run_folder(spark, "tag_dictionary_quarantine"))
    return _tags(inp)


def load_city_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One name per city id; malformed lines are set aside in a quarantine table."""
    inp = Inputs(spark, folder)
    bad = dictionaries.dictionary_quarantine(inp.city_lines, "city")
    bad.write.parquet(run_folder(spark, "city_dictionary_quarantine"))
    return _cities(inp)


def dedupe_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return _per_source(Inputs(spark, folder), dictionaries.dedupe_dictionary)


def dictionary_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unloadable dictionary lines with their reason, written as a quarantine table."""
    df = _per_source(Inputs(spark, folder), dictionaries.dictionary_quarantine)
    return _write_and_read(spark, df, "dictionary_quarantine").drop("file")


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.dictionary_conflicts(Inputs(spark, folder).tag_lines)


# Keyword reports ----------------------------------------------------------------------------

def explode_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.explode_keywords(_enriched(Inputs(spark, folder)))


def keyword_set(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.keyword_set_rows(_enriched(Inputs(spark, folder)))


def distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return _keywords(Inputs(spark, folder))


def keywords_by_day_city(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship keyword report, written (with the malformed lines set aside) and read back."""
    inp = Inputs(spark, folder)
    out = batch.BatchOutputs(run_folder(spark, "keywords_by_day_city"))
    batch.write_quarantines(inp.log_lines, inp.tag_lines, inp.city_lines, out)
    keywords.keywords_by_day_city(_facts(inp)).write.parquet(out.keyword_report)
    return spark.read.parquet(out.keyword_report)


def new_keywords_per_day_city(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.new_keywords_per_day_city(keywords.keywords_by_day_city(_facts(Inputs(spark, folder))))


def keyword_daily_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.keyword_daily_frequency(_facts(Inputs(spark, folder)))


def top_keywords_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.top_keywords_per_city(_facts(Inputs(spark, folder)))


def keyword_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.keyword_cooccurrence(_facts(Inputs(spark, folder)))


def log_volume_by_day_city(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.log_volume_by_day_city(_facts(Inputs(spark, folder)))


def daily_keyword_report_write(spark: SparkSession, folder: str) -> DataFrame:
    """Build the day-partitioned report in landing order: files landed before the cutoff,
    then all later files (rewriting only the days they touch), then the same run again."""
    inp = Inputs(spark, folder)
    tags, cities, lines = _tags(inp), _cities(inp), inp.log_lines
    path = run_folder(spark, "daily_keyword_report")
    early = lines.where(F.col("landed_at") < F.lit(MERGE_CUTOFF))
    late = lines.where(F.col("landed_at") >= F.lit(MERGE_CUTOFF))
    keyword_tables.refresh_keyword_days(early, early, tags, cities, path)
    keyword_tables.refresh_keyword_days(lines, late, tags, cities, path)
    keyword_tables.refresh_keyword_days(lines, late, tags, cities, path)
    return keyword_tables.read_keyword_table(spark, path)


def keyword_report_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load of early-landed files, then a merge of the later ones (run twice)."""
    inp = Inputs(spark, folder)
    tags, cities, lines = _tags(inp), _cities(inp), inp.log_lines
    path = run_folder(spark, "keyword_report_merge")
    early = logs.parse_log_records(lines.where(F.col("landed_at") < F.lit(MERGE_CUTOFF)))
    late = logs.parse_log_records(lines.where(F.col("landed_at") >= F.lit(MERGE_CUTOFF)))
    keyword_tables.load_keyword_table(early, tags, cities, path)
    keyword_tables.merge_keyword_report(spark, late, tags, cities, path)
    keyword_tables.merge_keyword_report(spark, late, tags, cities, path)
    return keyword_tables.read_keyword_table(spark, path)


def dictionary_correction_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Store the report of the dictionaries' first issue, correct it to the last, and list the changes."""
    inp = Inputs(spark, folder)
    counts = store(corrections.record_counts(_records(inp)), "record_counts")
    first, last = (
        (
            materialize(dictionaries.load_tag_dictionary(inp.tag_lines, issue=issue)),
            materialize(dictionaries.load_city_dictionary(inp.city_lines, issue=issue)),
        )
        for issue in ("first", "last")
    )
    path = run_folder(spark, "correctable_keyword_report")
    corrections.write_keyword_report(counts, *first, path)
    return corrections.correct_keyword_report(spark, counts, first, last, path)


def render_keyword_report(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "keyword_report_text")
    report = keywords.keywords_by_day_city(_facts(Inputs(spark, folder)))
    render.write_lines(render.render_keyword_report(report), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


# Approximate and graph queries --------------------------------------------------------------

def approx_distinct_keywords_by_day_city(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_keywords_by_day_city(_facts(Inputs(spark, folder)))


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_keywords(_enriched(Inputs(spark, folder)))


def approx_description_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_description_length_quantiles(_entries(Inputs(spark, folder)))


def keyword_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.keyword_components(_tags(Inputs(spark, folder)))


# Event listings -----------------------------------------------------------------------------

def load_event_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _entries(Inputs(spark, folder))


def event_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _entries(Inputs(spark, folder)).select("page_id", "pos", event_day(F.col("start")).alias("day"))


def event_city_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _entries(Inputs(spark, folder)).select("page_id", "pos", event_city(F.col("city")).alias("city"))


def tokenize_description_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _entries(Inputs(spark, folder)).select(
        "page_id", "pos", tokenize_descriptions(F.col("description")).alias("words")
    )


def event_page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checks of page entries, written as a findings table."""
    df = event_pages.event_page_validation(Inputs(spark, folder).event_pages)
    return _write_and_read(spark, df, "event_page_findings")


def relisted_events(spark: SparkSession, folder: str) -> DataFrame:
    return audits.relisted_events(_entries(Inputs(spark, folder)))


def event_city_coverage(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return audits.event_city_coverage(_entries(inp), _cities(inp))


def description_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return words.description_word_totals(_entries(Inputs(spark, folder)))


def _catalog(inp: Inputs) -> DataFrame:
    return catalog.event_catalog(catalog.catalog_versions(inp.event_pages)).select(
        *catalog.CATALOG_COLUMNS
    )


def event_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pages into the catalog table in fetch order, in two batches, the last twice."""
    pages = Inputs(spark, folder).event_pages
    path = run_folder(spark, "event_catalog")
    middle = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    first = pages.where(F.col("fetched_at") < F.lit(middle))
    second = pages.where(F.col("fetched_at") >= F.lit(middle))
    catalog_table.upsert_event_catalog(spark, first, path)
    catalog_table.upsert_event_catalog(spark, second, path)
    catalog_table.upsert_event_catalog(spark, second, path)
    return catalog_table.read_catalog(spark, path)


def event_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pages into the history table: the later half first, then the earlier one, then it again."""
    return _listing_history(Inputs(spark, folder))


def _listing_history(inp: Inputs) -> DataFrame:
    pages, path = inp.event_pages, run_folder(inp.spark, "listing_history")
    middle = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    late = pages.where(F.col("fetched_at") < F.lit(middle))
    history_table.merge_listing_history(inp.spark, pages.where(F.col("fetched_at") >= F.lit(middle)), path)
    history_table.merge_listing_history(inp.spark, late, path)
    history_table.merge_listing_history(inp.spark, late, path)
    return history_table.read_listing_history(inp.spark, path)


def listing_as_of_log_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyword's records per day, beside the listings known at the end of that day."""
    inp = Inputs(spark, folder)
    days = materialize(keywords.keyword_daily_frequency(_facts(inp)).select("keyword", "day", "records"))
    versions = history.version_rows(history.mark_versions(history.observe_listings(inp.event_pages)))
    return history.listings_as_of_day(days, versions)


def city_event_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten coming local events for each log city, by the keywords of its records."""
    inp = Inputs(spark, folder)
    return relevance.city_event_suggestions(materialize(_facts(inp)), materialize(_catalog(inp)))


def ranked_event_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most relevant current listings for each log keyword."""
    inp = Inputs(spark, folder)
    return relevance.ranked_event_search(materialize(_keywords(inp)), materialize(_catalog(inp)))


def events_by_city_day(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.events_by_city_day(_catalog(Inputs(spark, folder)))


def near_duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.near_duplicate_listings(_catalog(Inputs(spark, folder)))


# Keyword event search and reports ----------------------------------------------------------

def search_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return events.search_events(_keywords(inp), _entries(inp))


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(Inputs(spark, folder))


def events_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Listings nested once for all keywords that differ only in case, then handed to each of them."""
    inp = Inputs(spark, folder)
    kw, _ = broadcast_if_small(_keywords(inp))
    terms, _ = broadcast_if_small(kw.select(F.lower("keyword").alias("keyword")).distinct())
    nested = events.events_by_keyword(terms, events.normalize_events(terms, _entries(inp)))
    spellings = kw.select("keyword", F.lower("keyword").alias("term"))
    return nested.withColumnRenamed("keyword", "term").join(spellings, "term").select("keyword", "events")


def unnest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword and listing pairs; the same rows as unnesting ``events_by_keyword``."""
    return _normalized(Inputs(spark, folder)).select("keyword", *events.EVENT_FIELDS)


def event_count_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    kw, _ = broadcast_if_small(_keywords(inp))
    matched, _ = event_report.matched_entries(kw, _entries(inp), prepared_keywords=kw)
    return events.event_count_by_keyword(kw, matched)


def keywords_without_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    counts = materialize(keywords.keyword_record_counts(_facts(inp)))
    kw, _ = broadcast_if_small(counts.select("keyword"))
    matched, _ = event_report.matched_entries(kw, _entries(inp), prepared_keywords=kw)
    return events.keywords_without_events(kw, matched, counts)


def attendance_totals(spark: SparkSession, folder: str) -> DataFrame:
    return event_report.matched_attendance(*_matched(Inputs(spark, folder)))


def city_keyword_event_attendance(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    pairs = (
        _facts(inp)
        .where(F.col("city").isNotNull())
        .select("city", F.explode("keywords").alias("keyword"))
        .distinct()
    )
    return events.city_keyword_event_attendance(pairs, _normalized(inp))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return event_report.matched_word_counts(*_matched(Inputs(spark, folder)))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten words per keyword, event day and event city."""
    return event_report.ranked_rows(event_report.group_top_words(*_matched(Inputs(spark, folder))))


def word_count_map(spark: SparkSession, folder: str) -> DataFrame:
    groups = event_report.group_word_counts(*_matched(Inputs(spark, folder))).where(F.size("counts") > 0)
    return groups.select(*words.GROUP, F.map_from_entries("counts").alias("word_counts"))


def top_words_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    matched, spellings = _matched(Inputs(spark, folder))
    top = words.top_words(words.word_counts(event_report.per_term(matched), ["term"]), group=["term"])
    return top.join(spellings, "term").select("keyword", "rank", "word", "n")


def keyword_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """The event report, written with the per-keyword listing counts (zero included)."""
    inp = Inputs(spark, folder)
    root = run_folder(spark, "keyword_event_report")
    kw, _ = broadcast_if_small(_keywords(inp))
    # Both outputs match the listings anew, which is far less to do than keeping all matches.
    matched, spellings = event_report.matched_entries(kw, _entries(inp), prepared_keywords=kw)
    events.event_count_by_keyword(kw, matched).write.parquet(f"{root}/event_count_by_keyword")
    event_report.group_top_words(matched, spellings).write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def render_event_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    path = run_folder(spark, "event_report_text")
    report = event_report.keyword_event_report(_keywords(inp), _entries(inp))
    render.write_lines(render.render_event_report(report), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def keyword_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    out = batch.BatchOutputs(run_folder(spark, "keyword_batch_run"))
    return batch.keyword_batch_run(
        spark, inp.log_lines, inp.tag_lines, inp.city_lines, inp.event_pages, out
    )


def attendance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict past events by models that never saw them; write each log keyword's predicted draw."""
    inp = Inputs(spark, folder)
    past = model.training_events(inp.past_events)
    day = event_day(parse_event_start(F.col("start_time")))
    listings = _catalog(inp).select("id", "name", "description", "city", day.alias("day"))
    predicted = store(model.predict_listings(past, listings), "predicted_listings")
    model.keyword_draw(_keywords(inp), predicted).write.parquet(run_folder(spark, "keyword_draw"))
    return model.predict_past_events(past)


def city_day_keyword_attendance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance of matched listings per event city, keyword and week."""
    return event_report.weekly_attendance(*_matched(Inputs(spark, folder)))


def log_keyword_event_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each keyword's first log record to the first listing seen that matches it."""
    inp = Inputs(spark, folder)
    first_days = materialize(keywords.first_log_days(_facts(inp)))
    return events.keyword_event_lag(first_days, _entries(inp))


# Log audits ---------------------------------------------------------------------------------

def unknown_tag_ids(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return audits.unknown_tag_ids(_records(inp), _tags(inp))


def unknown_city_ids(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return audits.unknown_city_ids(_records(inp), _cities(inp))


def late_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_log_records(_records(Inputs(spark, folder)))


def duplicate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_log_lines(Inputs(spark, folder).log_lines)


def hourly_log_volume(spark: SparkSession, folder: str) -> DataFrame:
    return audits.hourly_log_volume(logs.classify_log_lines(Inputs(spark, folder).log_lines))


def file_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file counts, written as an audit table."""
    df = audits.file_ingest_audit(logs.classify_log_lines(Inputs(spark, folder).log_lines))
    return _write_and_read(spark, df, "file_ingest_audit")


# Bids ---------------------------------------------------------------------------------------

def _bids(inp: Inputs) -> DataFrame:
    return bids.bid_archive(bids.parse_bids(inp.log_lines))


def bid_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The table of all bids, partitioned by day; lines that are no bids are set aside with a reason."""
    root = run_folder(spark, "bid_log_archive")
    parsed = bids.parse_bids(Inputs(spark, folder).log_lines)
    rejected = parsed.where("reason is not null").select("file", "line_no", "line", "reason")
    rejected.write.parquet(f"{root}/quarantine")
    bids.bid_archive(parsed).write.mode("overwrite").partitionBy("day").parquet(f"{root}/bids")
    return spark.read.parquet(f"{root}/bids").select(*bids.BID_COLUMNS)


def bid_price_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return bids.bid_price_report(_bids(inp), _cities(inp))


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of visitor groups: ids that end alike, since a single id hardly ever returns."""
    inp = Inputs(spark, folder)
    records = _bids(inp).select(F.right("visitor_id", F.lit(2)).alias("visitor"), "bid_time", "tag_id")
    return bids.visitor_sessions(records, _tags(inp))


def keyword_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword pairs that reach largely the same visitors, over all days of the log."""
    inp = Inputs(spark, folder)
    path = run_folder(spark, "keyword_audiences")
    audiences.add_audiences(_bids(inp), path)
    return audiences.keyword_overlaps(*audiences.read_audiences(spark, path), _stored_tags(inp))


# Bursts, names and licences -------------------------------------------------------------------

def hourly_keyword_bursts(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return bursts.hourly_keyword_bursts(logs.classify_log_lines(inp.log_lines), _tags(inp))


def city_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return names.city_name_matches(_entries(inp).select("city"), _cities(inp))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    return source_licenses.scan_source_licenses(Inputs(spark, folder).files)
