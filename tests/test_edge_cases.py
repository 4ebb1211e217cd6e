"""Edge cases of parsing, lookups, matching, counting and rendering, on rows built here."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tagtrail.functions.dates import event_day, log_day, parse_event_start
from tagtrail.functions.events import search_terms, tokenize_descriptions
from tagtrail.operators.keywords import keywords_by_day_city
from tagtrail.operators.logs import classify_log_lines, enrich_logs, log_quarantine, parse_log_records
from tagtrail.plans.render import render_event_report, render_keyword_report
from tagtrail.sources.dictionaries import load_city_dictionary, load_tag_dictionary
from tagtrail.sources.event_pages import load_event_pages
from tagtrail.sources.tables import DICTIONARY_LINES_SCHEMA, EVENT_PAGES_SCHEMA, LOG_LINES_SCHEMA

LANDED = datetime(2016, 10, 6, tzinfo=timezone.utc)


def log_line(ts="20161005101500000", city="10", tag="1", agent="agent", sep=" ", tail=""):
    fields = ["r", ts, agent, city] + list("abcdefghijkl") + [tag, "z"]
    return sep.join(fields) + tail


def logs_df(spark, lines, file="bid.20161005.000.0.txt"):
    rows = [(file, i + 1, LANDED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def dict_df(spark, lines, file="dict.txt"):
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], DICTIONARY_LINES_SCHEMA)


def entry(id_, desc, att=1, start="2016-11-01T10:00:00+0000", city="Oslo", name=None):
    place = {"location": {"city": city}} if city is not None else None
    return {"id": id_, "name": name, "description": desc, "attending_count": att,
            "start_time": start, "place": place}


def pages_df(spark, pages):
    rows = [(pid, LANDED, data) for pid, data in pages]
    return spark.createDataFrame(rows, EVENT_PAGES_SCHEMA)


def test_trailing_tab_and_tab_separated_log_lines(spark):
    lines = [log_line(tail="\t"), log_line(sep="\t"), log_line(tail="  \r"), log_line(sep=" \x0b ")]
    got = parse_log_records(logs_df(spark, lines)).collect()
    assert [(r.tag_id, r.city_id, r.day) for r in got] == [(1, 10, date(2016, 10, 5))] * 4


def test_malformed_lines_get_the_first_failing_reason(spark):
    lines = [
        "",
        "short line only",
        log_line(tag="x1"),
        log_line(city="null"),
        log_line(ts="20161301000000000"),
        log_line(ts="20160230000000000"),
        log_line(ts="2016100"),
        log_line(tag="99999999999999999999"),
        " " + log_line(),
        log_line(tag="+7", city="-3"),
    ]
    reasons = [r.reason for r in log_quarantine(logs_df(spark, lines)).orderBy("line_no").collect()]
    # A leading space makes field 0 empty, so field 1 is "r" and the day is missing.
    assert reasons == ["too_few_fields", "too_few_fields", "bad_tag_id", "bad_city_id",
                       "bad_date", "bad_date", "bad_date", "bad_tag_id", "bad_date"]
    ok = parse_log_records(logs_df(spark, lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.tag_id, r.city_id) for r in ok] == [(10, 7, -3)]


def test_fail_mode_raises_on_malformed_lines(spark):
    with pytest.raises(Exception, match="malformed log line"):
        parse_log_records(logs_df(spark, ["bad"]), on_malformed="fail").collect()


def test_log_day_ignores_time_and_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("20161005999999",), ("20160229",), ("20161000",), ("2016",)], "ts string")
    assert [r.d for r in df.select(log_day(F.col("ts")).alias("d")).collect()] == [
        date(2016, 10, 5), date(2016, 2, 29), None, None]


def test_dictionaries_drop_every_header_and_keep_the_last_line(spark):
    tags = dict_df(spark, ["ID\tKeyword", "1\tcar,auto", "2\tWine,,wine,", "ID\tKeyword", "ID",
                           "x\tjunk", "3", "1\tboat\tON", "007\tseven"])
    rows = {r.tag_id: r.keywords for r in load_tag_dictionary(tags).collect()}
    assert rows == {1: ["boat"], 2: ["Wine", "wine"], 7: ["seven"]}


def test_empty_dictionary_gives_empty_table(spark):
    assert load_tag_dictionary(dict_df(spark, [])).count() == 0


def test_city_names_keep_first_word_unless_tab_separated(spark):
    lines = ["Id City", "20 New York 1 2", "21 Øslo"]
    assert {r.city for r in load_city_dictionary(dict_df(spark, lines)).collect()} == {"New", "Øslo"}
    tabbed = dict_df(spark, ["Id\tCity", "20\tNew York\t1"])
    assert [r.city for r in load_city_dictionary(tabbed, sep="\t").collect()] == ["New York"]


def test_unknown_ids_keep_the_record_and_empty_groups_stay(spark):
    logs = parse_log_records(logs_df(spark, [log_line(tag="9", city="99"), log_line(tag="1", city="10")]))
    tags = load_tag_dictionary(dict_df(spark, ["h", "1 car"]))
    cities = load_city_dictionary(dict_df(spark, ["h", "10 Oslo"]))
    enriched = enrich_logs(logs, tags, cities).orderBy("line_no").collect()
    assert [(r.keywords, r.city) for r in enriched] == [(None, None), (["car"], "Oslo")]
    report = {(r.day, r.city): r.keywords for r in keywords_by_day_city(enrich_logs(logs, tags, cities)).collect()}
    assert report == {(date(2016, 10, 5), None): [], (date(2016, 10, 5), "Oslo"): ["car"]}


def test_event_start_offsets_move_the_day_and_bad_starts_default(spark):
    starts = ["2016-11-02T01:15:00+0300", "2016-11-01T23:30:00-0500", "TBA", "2016-13-01T00:00:00+0000",
              "", None, "2016-11-01T10:00:00+05:30"]
    df = spark.createDataFrame([(s,) for s in starts], "s string")
    got = [r.d for r in df.select(event_day(parse_event_start(F.col("s"))).alias("d")).collect()]
    assert got == [date(2016, 11, 1), date(2016, 11, 2)] + [date(2016, 10, 5)] * 5


def test_search_terms_fold_case_and_strip_punctuation(spark):
    df = spark.createDataFrame([("Car-show!", "the CARPET, (car) ... ¡Música! 42nd")], "n string, d string")
    terms = set(df.select(search_terms(F.col("n"), F.col("d")).alias("t")).first().t)
    assert terms == {"car-show", "the", "carpet", "car", "música", "42nd"}


def test_tokenize_keeps_case_punctuation_and_non_ascii(spark):
    df = spark.createDataFrame([(" Fast\tfast, x \x0b\n",), (None,), ("   ",)], "d string")
    got = [r.w for r in df.select(tokenize_descriptions(F.col("d")).alias("w")).collect()]
    assert got == [["Fast", "fast, x"], [], []]


def test_renderings_print_null_and_empty_fields(spark):
    report = spark.createDataFrame([(date(2016, 10, 5), None, []), (date(2016, 10, 6), "Oslo", ["a", "b"])],
                                   "day date, city string, keywords array<string>")
    assert sorted(r.line for r in render_keyword_report(report).collect()) == [
        "Oslo\t2016-10-06\ta b", "null\t2016-10-05\t"]
    events = spark.createDataFrame(
        [("car", date(2016, 11, 1), "Oslo", 35, [("red", 3), ("fast", 2)]), ("x", date(2016, 10, 5), "undefined", 0, [])],
        "keyword string, day date, city string, total_attendance bigint, top_words array<struct<word:string,n:bigint>>")
    assert sorted(r.line for r in render_event_report(events).collect()) == [
        "car\t2016-11-01\tOslo\t35\tred(3) fast(2)", "x\t2016-10-05\tundefined\t0\t"]


def test_classification_is_independent_of_partitioning(spark):
    lines = [log_line(tag=str(i % 5)) if i % 3 else "junk" for i in range(200)]
    one = classify_log_lines(logs_df(spark, lines).coalesce(1)).select("line_no", "reason").collect()
    many = classify_log_lines(logs_df(spark, lines).repartition(7)).select("line_no", "reason").collect()
    assert sorted(one) == sorted(many)
