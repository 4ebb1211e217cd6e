"""Maintained tables (day rewrites, merges, catalog upserts) and streams with restarts."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from oracle_compare import spark_rows
from tagtrail import jobs
from tagtrail.operators.keywords import distinct_keywords, keywords_by_day_city
from tagtrail.operators.logs import enrich_logs, log_facts, parse_log_records
from tagtrail.plans import catalog_table, keyword_tables
from tagtrail.plans.versions import VersionWriter, latest_version, read_latest
from tagtrail.sources.dictionaries import load_city_dictionary, load_tag_dictionary
from tagtrail.sources.event_pages import load_event_pages
from tagtrail.sources.tables import Inputs
from tagtrail.streaming import logs as stream_logs

CUTOFF = datetime(2016, 10, 9, tzinfo=timezone.utc)


def _day_files(path):
    out = {}
    for root, _, files in os.walk(path):
        for name in files:
            if name.endswith(".parquet"):
                out[os.path.join(root, name)] = os.path.getmtime(os.path.join(root, name))
    return out


def test_day_rewrites_touch_only_their_days(spark, small_folder, tmp_path):
    inp = Inputs(spark, small_folder)
    tags, cities, lines = load_tag_dictionary(inp.tag_lines), load_city_dictionary(inp.city_lines), inp.log_lines
    path = str(tmp_path / "daily")
    early = lines.where(F.col("landed_at") < F.lit(CUTOFF))
    late = lines.where(F.col("landed_at") >= F.lit(CUTOFF))
    keyword_tables.refresh_keyword_days(early, early, tags, cities, path)
    before = _day_files(path)
    keyword_tables.refresh_keyword_days(lines, late, tags, cities, path)
    after = _day_files(path)
    touched = {str(r.day) for r in parse_log_records(late).select("day").distinct().collect()}
    for file, mtime in before.items():
        day = file.split("day=")[1].split(os.sep)[0]
        if day not in touched:
            assert after.get(file) == mtime
    full = spark_rows(keywords_by_day_city(log_facts(parse_log_records(lines), tags, cities)))
    assert spark_rows(keyword_tables.read_keyword_table(spark, path)) == full
    keyword_tables.refresh_keyword_days(lines, late, tags, cities, path)
    assert spark_rows(keyword_tables.read_keyword_table(spark, path)) == full


def test_merge_is_idempotent_and_complete(spark, odd_folder):
    got = spark_rows(jobs.keyword_report_merge(spark, odd_folder))
    want = spark_rows(jobs.keywords_by_day_city(spark, odd_folder))
    assert got == want


def test_catalog_upsert_newer_fetch_wins_and_repeat_is_a_no_op(spark, small_folder, tmp_path):
    pages = Inputs(spark, small_folder).event_pages
    path = str(tmp_path / "catalog")
    catalog_table.upsert_event_catalog(spark, pages, path)
    once = spark_rows(catalog_table.read_catalog(spark, path))
    catalog_table.upsert_event_catalog(spark, pages, path)
    assert spark_rows(catalog_table.read_catalog(spark, path)) == once
    shifted = pages.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 30 DAYS")).withColumn(
        "data", F.transform("data", lambda e: e.withField("name", F.lit("renamed")))
    )
    catalog_table.upsert_event_catalog(spark, shifted, path)
    names = {r.name for r in catalog_table.read_catalog(spark, path).collect()}
    assert names == {"renamed"}


def _land(rows, landing, time_col, before):
    rows.where(F.col(time_col) < F.lit(before)).write.mode("append").parquet(landing)


def _land_rest(rows, landing, time_col, before):
    rows.where(F.col(time_col) >= F.lit(before)).write.mode("append").parquet(landing)


def test_enrichment_stream_survives_a_restart(spark, small_folder, tmp_path):
    inp = Inputs(spark, small_folder)
    tags, cities = load_tag_dictionary(inp.tag_lines), load_city_dictionary(inp.city_lines)
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(inp.log_lines, landing, "landed_at", CUTOFF)
    stream_logs.start_enriched_log_stream(spark, landing, tags, cities, out, ck, files_per_batch=1).awaitTermination()
    _land_rest(inp.log_lines, landing, "landed_at", CUTOFF)
    stream_logs.start_enriched_log_stream(spark, landing, tags, cities, out, ck, files_per_batch=1).awaitTermination()
    stream_logs.start_enriched_log_stream(spark, landing, tags, cities, out, ck, files_per_batch=1).awaitTermination()
    want = spark_rows(enrich_logs(parse_log_records(inp.log_lines), tags, cities))
    assert spark_rows(stream_logs.read_enriched_log(spark, out)) == want


def test_keyword_and_hourly_streams_update_past_groups(spark, small_folder, tmp_path):
    inp = Inputs(spark, small_folder)
    tags, cities = load_tag_dictionary(inp.tag_lines), load_city_dictionary(inp.city_lines)
    landing = str(tmp_path / "landing")
    _land(inp.log_lines, landing, "landed_at", CUTOFF)
    runs = [
        lambda: stream_logs.start_keyword_report_stream(
            spark, landing, tags, cities, str(tmp_path / "kw"), str(tmp_path / "kw_ck")),
        lambda: stream_logs.start_hourly_volume_stream(spark, landing, str(tmp_path / "hr"), str(tmp_path / "hr_ck")),
    ]
    for run in runs:
        run().awaitTermination()
    _land_rest(inp.log_lines, landing, "landed_at", CUTOFF)
    for run in runs:
        run().awaitTermination()
    want = spark_rows(keywords_by_day_city(log_facts(parse_log_records(inp.log_lines), tags, cities)))
    assert spark_rows(read_latest(spark, str(tmp_path / "kw")).select("day", "city", "keywords")) == want
    hourly = {r.window_start.hour: 0 for r in read_latest(spark, str(tmp_path / "hr")).collect()}
    batch = jobs.hourly_log_volume(spark, small_folder).where(F.col("hour").isNotNull())
    assert sum(r.records for r in read_latest(spark, str(tmp_path / "hr")).collect()) == sum(
        r.records for r in batch.collect())
    assert hourly


def test_many_small_log_files_make_one_batch(spark, small_folder, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "hours")
    lines = Inputs(spark, small_folder).log_lines
    lines.repartition(9).write.parquet(landing)
    stream_logs.start_hourly_volume_stream(spark, landing, out, str(tmp_path / "ck")).awaitTermination()
    assert latest_version(spark, out) == 0
    valid = jobs.hourly_log_volume(spark, small_folder).where("hour is not null").agg(F.sum("records")).first()[0]
    assert read_latest(spark, out).agg(F.sum("records")).first()[0] == valid


def test_readers_find_the_latest_complete_version(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(9).write.parquet(f"{path}/version-0")
    writer = VersionWriter(path)
    for version in range(1, 6):
        writer.write(spark.range(version), version)
    assert sorted(os.listdir(path)) == ["version-0", "version-3", "version-4", "version-5"]
    os.remove(f"{path}/version-5/_SUCCESS")  # as if the last write had been interrupted
    assert read_latest(spark, path).count() == 4
    writer.write(spark.range(7), 5)
    assert read_latest(spark, path).count() == 7
