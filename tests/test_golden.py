"""End to end over small raw files: text dictionaries and log, JSON pages."""

from datetime import date

from pyspark.sql import functions as F

from tagtrail.operators.events import event_count_by_keyword
from tagtrail.operators.keywords import distinct_keywords, keywords_by_day_city
from tagtrail.operators.logs import enrich_logs, parse_log_records
from tagtrail.sources.dictionaries import load_city_dictionary, load_tag_dictionary
from tagtrail.sources.event_pages import load_event_pages, read_event_pages_json
from tagtrail.sources.text_lines import scan_text_lines

TAGS = """id keywords status
1 car,auto ON
2 auto,music,auto ON
3 old ON
id keywords status
3 food,,wine, ON
4 unused ON
"""
CITIES = """id name
10 Oslo
20 New York
"""
LOGS = """r1 20161005101500000 agent 10 a b c d e f g h i j k l 1 z
r2 20161005235959999 a longer agent 10 a b c d e f g h i j k l 2 z
r3 20161006000000000 agent 20 a b c d e f g h i j k l 3 z
r4 20161006080000000 agent 99 a b c d e f g h i j k l 1 z
r5 20161007090000000 10 a b c d e f g h i j k l 9 z
"""
PAGES = "\n".join(
    [
        '{"data":[{"id":"e1","name":"Car show","description":"fast red fast","attending_count":10,'
        '"start_time":"2016-11-01T10:00:00+0000","place":{"location":{"city":"Oslo"}}},null,'
        '{"id":"e2","name":"Car, music","description":" red loud ","attending_count":20,'
        '"start_time":"2016-11-01T18:30:00+0000","place":{"location":{"city":"Oslo"}}}]}',
        '{"data":[{"id":"e3","name":"car meet","description":"Fast car red","attending_count":5,'
        '"start_time":"2016-11-02T01:15:00+0300","place":{"location":{"city":"Oslo"}}},'
        '{"id":"e4","name":"Wine night","description":"  ","place":{}},'
        '{"id":"e5","name":"Carpet sale","description":"unused","attending_count":7}]}',
        '{"data":[]}',
    ]
)


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")
    return str(folder / name)


def _inputs(spark, tmp_path):
    tags = load_tag_dictionary(scan_text_lines(spark, _write(tmp_path / "tags", "tags.txt", TAGS)))
    cities = load_city_dictionary(scan_text_lines(spark, _write(tmp_path / "cities", "cities.txt", CITIES)))
    logs = parse_log_records(scan_text_lines(spark, _write(tmp_path / "logs", "logs.txt", LOGS)))
    pages = read_event_pages_json(spark, _write(tmp_path / "pages", "pages.jsonl", PAGES))
    return enrich_logs(logs, tags, cities), load_event_pages(pages)


def test_keyword_report(spark, tmp_path):
    enriched, _ = _inputs(spark, tmp_path)
    rows = {(r.day, r.city): r.keywords for r in keywords_by_day_city(enriched).collect()}
    assert rows == {
        (date(2016, 10, 5), "Oslo"): ["auto", "car", "music"],
        (date(2016, 10, 6), "New"): ["food", "wine"],
        (date(2016, 10, 6), None): ["auto", "car"],
        (date(2016, 10, 7), "Oslo"): [],
    }


def test_text_positions_survive_split_reads(spark, tmp_path):
    lines = [f"line {i}\twith tab " if i % 7 else "" for i in range(1, 3001)]
    path = _write(tmp_path / "many", "many.txt", "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = scan_text_lines(spark, path)
        assert got.rdd.getNumPartitions() > 1
        rows = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows == list(enumerate(lines, start=1))
    assert got.select(F.countDistinct("file")).first()[0] == 1
