"""Tables that change in place: listing histories and corrected reports. All rows are made up for the tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from tagtrail.operators import history
from tagtrail.plans import corrections, history_table
from tagtrail.sources.tables import EVENT_PAGES_SCHEMA

NOON = datetime(2016, 10, 5, 12)


def page(number, hours, *listings):
    entries = [
        {"id": i, "name": name, "description": None, "attending_count": count, "start_time": None, "place": None}
        for i, name, count in listings
    ]
    return (number, NOON + timedelta(hours=hours), entries)


def files(path):
    return {f for f in Path(path).rglob("part-*")}


def versions(spark, path):
    rows = history_table.read_listing_history(spark, path).collect()
    return sorted(((r.id, r.name, r.attending_count, r.valid_from, r.valid_to) for r in rows), key=str)


def test_late_pages_split_versions(spark, tmp_path):
    path = str(tmp_path / "history")

    def merge(*pages):
        table = spark.createDataFrame(list(pages), EVENT_PAGES_SCHEMA)
        history_table.merge_listing_history(spark, table, path)

    def at(hours):
        return NOON + timedelta(hours=hours)

    merge(page(1, 0, ("a", "Fair", 5)), page(2, 4, ("a", "Fair", 5)))
    assert versions(spark, path) == [("a", "Fair", 5, at(0), None)]
    merge(page(3, 2, ("a", "Fair", 6)))
    split = [("a", "Fair", 5, at(0), at(2)), ("a", "Fair", 5, at(4), None), ("a", "Fair", 6, at(2), at(4))]
    assert versions(spark, path) == sorted(split, key=str)
    before = files(path)
    merge(page(4, 1, ("b", "Ball", None)))
    assert len(before - files(path)) <= 1
    assert ("b", "Ball", None, at(1), None) in versions(spark, path)


def test_any_order_of_pages_gives_the_same_history(spark, tmp_path):
    rnd = random.Random(4)
    pages = [
        page(n, rnd.randint(0, 9), *((rnd.choice("abc"), rnd.choice(["x", "y", None]), rnd.randint(1, 2)) for _ in range(3)))
        for n in range(30)
    ]
    table = spark.createDataFrame(pages, EVENT_PAGES_SCHEMA)
    want = history.version_rows(history.mark_versions(history.observe_listings(table)))
    want = sorted(((r.id, r.name, r.attending_count, r.valid_from, r.valid_to) for r in want.collect()), key=str)
    rnd.shuffle(pages)
    for part in (pages[:9], pages[9:20], pages[5:], pages[:3]):
        history_table.merge_listing_history(
            spark, spark.createDataFrame(part, EVENT_PAGES_SCHEMA), str(tmp_path / "h"), buckets=4
        )
    assert versions(spark, str(tmp_path / "h")) == want


def test_listings_count_from_the_day_they_are_known(spark):
    days = [("Fair", day, 1) for day in ("2016-10-04", "2016-10-05", "2016-10-06", "2016-10-09")]
    keyword_days = spark.createDataFrame(days, "keyword string, day string, records long").withColumn(
        "day", F.to_date("day")
    )
    known = [
        ("a", "fair", 5, datetime(2016, 10, 5, 23, 59), datetime(2016, 10, 7)),
        ("a", "fair", 9, datetime(2016, 10, 7), None),
        ("b", "Fair!", None, datetime(2016, 10, 5, 1), datetime(2016, 10, 5, 9)),
        ("c", "other", 7, datetime(2016, 10, 1), None),
    ]
    table = spark.createDataFrame(
        known, "id string, name string, attending_count long, valid_from timestamp, valid_to timestamp"
    ).withColumn("description", F.lit(None).cast("string"))
    got = history.listings_as_of_day(keyword_days, table).orderBy("day").collect()
    assert [(r.listings, r.attending) for r in got] == [(0, 0), (1, 5), (1, 5), (1, 9)]


def test_only_rows_of_reissued_ids_are_written_again(spark, tmp_path):
    path, first_day = str(tmp_path / "report"), NOON.date()
    rows = [(first_day + timedelta(days=d), c, t, 1) for d in range(3) for c in range(6) for t in range(2)]
    rows += [(first_day, 99, 7, 1)]
    counts = spark.createDataFrame(rows, "day date, city_id long, tag_id long, records long")

    def dictionaries(tags, cities):
        return (
            spark.createDataFrame(list(tags.items()), "tag_id long, keywords array<string>"),
            spark.createDataFrame(list(cities.items()), "city_id long, city string"),
        )

    cities = {c: f"City{c}" for c in range(6)} | {99: "Gone"}
    old = dictionaries({0: ["car"], 1: ["boat"], 7: ["old", "car"]}, cities)
    new = dictionaries({0: ["car"], 1: ["boat"], 7: ["new", "car"]}, cities | {99: "City1"})
    corrections.write_keyword_report(counts, *old, path)
    before = files(path)
    changes = corrections.correct_keyword_report(spark, counts, old, new, path)
    assert {tuple(r)[1:] for r in changes.collect()} == {
        ("Gone", "old", "removed"), ("Gone", "car", "removed"), ("City1", "new", "added")
    }
    assert 1 <= len(before - files(path)) <= 2
    report = {(r.day, r.city): r.keywords for r in corrections.read_keyword_report(spark, path).collect()}
    assert len(report) == 18 and report[first_day, "City1"] == ["boat", "car", "new"]
    corrected = files(path)
    assert corrections.correct_keyword_report(spark, counts, old, new, path).count() == 0
    assert files(path) == corrected
