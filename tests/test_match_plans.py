"""Keyword matches times words or texts are never shuffled."""

import re

from pyspark.sql import functions as F

from tagtrail import jobs
from tagtrail.operators.events import events_by_keyword, normalize_events
from tagtrail.plans.dimensions import broadcast_if_small
from tagtrail.sources.event_pages import load_event_pages
from tagtrail.sources.tables import EVENT_PAGES_SCHEMA


def _entries(spark, texts=("b a b", "a c", None)):
    # invented listings
    place = {"location": {"city": "Ayr"}}
    data = [
        {"id": str(i), "name": "Jazz", "description": text, "attending_count": i, "start_time": None, "place": place}
        for i, text in enumerate(texts)
    ]
    return load_event_pages(spark.createDataFrame([(1, None, data), (1, None, data)], EVENT_PAGES_SCHEMA))


def _keywords(spark):
    return broadcast_if_small(spark.createDataFrame([("jazz",), ("Jazz",), ("golf",)], "keyword string"))[0]


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)}


def test_only_entries_are_shuffled_not_their_matches(spark):
    found = normalize_events(_keywords(spark), _entries(spark))
    assert _shuffles(found) == {"page_id, pos"}
    assert found.count() == 12


def test_nested_listings_are_shuffled_by_keyword_once(spark):
    keywords = _keywords(spark)
    nested = events_by_keyword(keywords, normalize_events(keywords, _entries(spark)))
    assert _shuffles(nested) == {"keyword", "page_id, pos"}
    assert {r.keyword: len(r.events) for r in nested.collect()} == {"jazz": 6, "Jazz": 6, "golf": 0}


def test_nested_and_flat_matches_agree(spark, small_folder):
    nested = jobs.events_by_keyword(spark, small_folder).select("keyword", F.inline("events"))
    flat = jobs.unnest_events(spark, small_folder)
    assert nested.exceptAll(flat).count() == 0 == flat.exceptAll(nested).count()


def test_long_texts_come_first_in_each_partition(spark):
    found = normalize_events(_keywords(spark), _entries(spark, ["b " * (i * 7 % 50) for i in range(50)]))
    lengths = {}
    for row in found.select(F.spark_partition_id().alias("part"), F.length("description").alias("n")).collect():
        lengths.setdefault(row.part, []).append(row.n)
    assert sum(map(len, lengths.values())) == 200
    assert all(part == sorted(part, reverse=True) for part in lengths.values())
