"""Text and JSON inputs, undated groups, samples, quarantines, nested views and busy tags.

The small log lines, dictionaries and listings here are made up for the tests.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tagtrail import jobs
from tagtrail.operators import events, logs
from tagtrail.operators.audits import duplicate_log_lines
from tagtrail.plans.batch import BatchOutputs, keyword_batch_from_files, keyword_batch_run
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.session import materialize
from tagtrail.sources import dictionaries
from tagtrail.sources.event_pages import (
    load_event_pages,
    page_quarantine,
    pages_of_lines,
    read_event_pages_json,
    scan_event_pages_json,
)
from tagtrail.sources.tables import Inputs
from tagtrail.sources.text_lines import scan_text_lines


def listing(name, attending=5, start=None):
    return {
        "id": name,
        "name": name,
        "description": f"{name} {name} day",
        "attending_count": attending,
        "start_time": start,
    }


def test_sample_does_not_depend_on_how_files_are_split(spark, small_folder):
    records = logs.parse_log_records(Inputs(spark, small_folder).log_lines)

    def sample(frame):
        return sorted(map(str, logs.sample_records(frame, 0.2).collect()))

    one = sample(records.coalesce(1))
    assert one == sample(records.repartition(7))
    assert 0.1 * records.count() < len(one) < 0.3 * records.count()


def test_quarantined_dictionary_lines_keep_file_and_position(spark):
    lines = spark.createDataFrame(
        [("t.txt", 1, "ID Value"), ("t.txt", 2, "7 car"), ("t.txt", 3, "x")],
        "file string, line_no long, line string",
    )
    bad = dictionaries.dictionary_quarantine(lines, "tag").collect()
    assert [
        (r.source, r.file, r.line_no, r.reason) for r in bad
    ] == [("tag", "t.txt", 3, "too_few_fields")]
    assert dictionaries.load_tag_dictionary(lines).count() == 1
    with pytest.raises(Exception, match="malformed dictionary line"):
        dictionaries.load_tag_dictionary(lines, on_malformed="fail").collect()


def test_run_from_text_files_equals_the_run_over_tables(spark, tmp_path):
    def log_line(tag, city, day):
        fields = ["bid", f"{day}120000000", "1", "visitor", "agent", "ip", "region", str(city)]
        return "\t".join([*fields, *["x"] * 12, str(tag), "stream"])

    texts = {
        "log": [log_line(7, 1, "20161005"), log_line(8, 2, "20161006"), "broken"],
        "tags": ["ID\tKeyword", "7\tcar,boat", "8\tmusic", "bad"],
        "cities": ["Id City", "1 York", "2 Bath"],
    }
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    pages = [
        {"page_id": n, "data": [listing(k), None]} for n, k in enumerate(["car", "music", "car"])
    ]
    (tmp_path / "pages").write_text("".join(json.dumps(p) + "\n" for p in pages))
    paths = [str(tmp_path / name) for name in (*texts, "pages")]
    out = keyword_batch_from_files(spark, *paths, BatchOutputs(str(tmp_path / "out")))
    tables = [
        spark.createDataFrame(
            [(name, n, line) for n, line in enumerate(lines, 1)],
            "file string, line_no long, line string",
        )
        for name, lines in texts.items()
    ]
    expected = keyword_batch_run(
        spark,
        *tables,
        read_event_pages_json(spark, paths[3]),
        BatchOutputs(str(tmp_path / "tables")),
        show_preview=False,
    )
    assert sorted(out.collect()) == sorted(expected.collect())
    assert out.where("report = 'events'").count() == 2
    bad = spark.read.parquet(str(tmp_path / "out/dictionary_quarantine")).collect()
    assert [(r.file, r.line_no) for r in bad] == [("tags", 4)]
    with pytest.raises(Exception, match="malformed dictionary line"):
        keyword_batch_from_files(spark, *paths, BatchOutputs(str(tmp_path / "strict")), strict=True)
    assert not (tmp_path / "strict").exists()


def test_text_is_not_shuffled_for_its_positions(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    plan = scan_text_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_busy_tag_is_split_over_several_tasks(spark):
    tight = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in tight}
    try:
        for k, v in tight.items():
            spark.conf.set(k, v)
        records = spark.range(200_000, numPartitions=8).select(
            F.lit("f").alias("file"), F.col("id").alias("line_no"),
            F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("tag_id"),
        )
        lines = spark.range(5_000).selectExpr(
            "'t' as file", "id as line_no", "concat(id, ' car,boat') as line"
        )
        joined = logs.lookup_keywords(records, materialize(dictionaries.load_tag_dictionary(lines)))
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_only_hashes_and_places_of_log_lines_are_shuffled(spark, small_folder):
    lines = Inputs(spark, small_folder).log_lines.withColumn(
        "line", F.concat("line", F.repeat(F.lit(" x"), 50))
    )
    assert duplicate_log_lines(lines).count() == lines.groupBy("line").count().where(
        "count > 1"
    ).count()


def test_nested_listings_are_sorted_and_may_be_empty(spark):
    keywords = spark.createDataFrame([("car",), ("none",)], "keyword string")
    found = spark.createDataFrame(
        [("car", i, "n", "d", 1, datetime(2016, 10, 1).date(), "c") for i in ("b", "a", "a")],
        "keyword string, id string, name string, description string, attending_count long, day date, city string",
    )
    got = {
        r.keyword: [
            e.id for e in r.events
        ] for r in events.events_by_keyword(keywords, found).collect()
    }
    assert got == {"car": ["a", "a", "b"], "none": []}


def test_preview_shows_fifteen_records_of_the_log(spark, small_folder):
    rows = jobs.preview_logs(spark, small_folder).collect()
    everything = {(r.file, r.line_no) for r in jobs.enrich_logs(spark, small_folder).collect()}
    assert len(rows) == 15 and {(r.file, r.line_no) for r in rows} <= everything
    ordered = logs.preview_logs(
        jobs.enrich_logs(spark, small_folder), 3, ["file", "line_no"]
    ).collect()
    assert [(r.file, r.line_no) for r in ordered] == sorted((r.file, r.line_no) for r in ordered)


def test_lines_survive_other_splits_between_the_call_and_the_action(spark, tmp_path):
    for name, n in (("a.txt", 60_000), ("b.txt", 7)):
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(1, n + 1)))
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "3")
        lines = scan_text_lines(spark, str(tmp_path))
        spark.conf.set(setting, "17")
        assert lines.count() == 60_007
        assert lines.where("line != concat(file, ' ', line_no)").count() == 0
    finally:
        spark.conf.unset(setting)


def test_unreadable_pages_are_set_aside(spark, tmp_path):
    good = json.dumps({"page_id": 1, "data": [listing("car")]})
    (tmp_path / "pages.jsonl").write_text(f"{good}\n\n{good[:-9]}\n[1, 2]\n{{}}\n")
    scanned = scan_event_pages_json(spark, str(tmp_path))
    assert sorted((r.line_no, r.reason) for r in page_quarantine(scanned).collect()) == [
        (3, "bad_json"),
        (4, "bad_json"),
    ]
    assert [r.id for r in load_event_pages(pages_of_lines(scanned)).collect()] == ["car"]


def test_wide_rows_are_not_broadcast(spark):
    wide = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert broadcast_if_small(wide)[1]
    assert not broadcast_if_small(wide, max_bytes=5000)[1]
    assert not broadcast_if_small(wide, max_rows=9)[1]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_first_listing_day_is_a_utc_date(spark, zone):
    fetched = datetime.fromisoformat("2016-10-05T02:00:00+00:00")
    rows = [(1, fetched, 1, "a", "car", None)]
    schema = "page_id long, fetched_at timestamp, pos int, id string, name string, description string"
    first = spark.createDataFrame([("car", fetched.date())], "keyword string, first_log_day date")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        lag = events.keyword_event_lag(first, spark.createDataFrame(rows, schema)).collect()
        assert [(str(r.first_listing_day), r.lag_days) for r in lag] == [("2016-10-05", 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
