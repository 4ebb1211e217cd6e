"""Words are counted once per set of listings, however many terms and keywords match it."""

import pyarrow as pa
from pyspark.sql import functions as F
from tagtrail.sources.event_pages import load_event_pages
from tagtrail.sources.tables import EVENT_PAGES_SCHEMA
from tagtrail.streaming.events import read_event_report, start_event_report_stream


def _entries(spark, texts):
    # invented listings
    place = {"location": {"city": "Ayr"}}
    data = [
        {"id": str(i), "name": None, "description": text, "attending_count": i, "start_time": None, "place": place}
        for i, text in enumerate(texts, 1)
    ]
    return load_event_pages(spark.createDataFrame([(1, None, data)], EVENT_PAGES_SCHEMA))


def test_stream_keeps_a_listing_once_however_many_keywords_match(spark, tmp_path):
    listing = {"id": "1", "name": "k1 k2 k3", "description": "b a b", "attending_count": 2, "start_time": None}
    pages = spark.createDataFrame([(1, None, [listing | {"place": None}])], EVENT_PAGES_SCHEMA)  # an invented page
    landing, output = str(tmp_path / "landing"), str(tmp_path / "report")
    pages.write.parquet(landing)
    keywords = spark.createDataFrame([("k1",), ("K1",), ("k2",), ("k3",)], "keyword string")
    start_event_report_stream(spark, landing, keywords, output, str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(f"{output}/batches").count() == 1
    report = {r.keyword: (r.total_attendance, [tuple(w) for w in r.top_words])
              for r in read_event_report(spark, output).collect()}
    assert report == dict.fromkeys(["k1", "K1", "k2", "k3"], (2, [("b", 2), ("a", 1)]))
