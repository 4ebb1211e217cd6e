"""Input tables: raw log lines, dictionary lines and saved event pages as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES = "log_lines"
TAG_LINES = "tag_lines"
CITY_LINES = "city_lines"
EVENT_PAGES = "event_pages"
PAST_EVENTS = "past_events"
FILES = "files"

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
DICTIONARY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
EVENT_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("attending_count", T.LongType()),
        T.StructField("start_time", T.StringType()),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField(
                        "location", T.StructType([T.StructField("city", T.StringType())])
                    )
                ]
            ),
        ),
    ]
)
EVENT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(EVENT_ENTRY_SCHEMA)),
    ]
)
PAST_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("attendance", T.LongType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("text", T.StringType())]
)
SCHEMAS = {
    FILES: FILES_SCHEMA,
    PAST_EVENTS: PAST_EVENTS_SCHEMA,
    LOG_LINES: LOG_LINES_SCHEMA,
    TAG_LINES: DICTIONARY_LINES_SCHEMA,
    CITY_LINES: DICTIONARY_LINES_SCHEMA,
    EVENT_PAGES: EVENT_PAGES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``{folder}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of the jobs, read lazily from one folder."""

    spark: SparkSession
    folder: str

    @property
    def log_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, LOG_LINES)

    @property
    def tag_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, TAG_LINES)

    @property
    def city_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, CITY_LINES)

    @property
    def event_pages(self) -> DataFrame:
        return read_table(self.spark, self.folder, EVENT_PAGES)

    @property
    def past_events(self) -> DataFrame:
        return read_table(self.spark, self.folder, PAST_EVENTS)

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.folder, FILES)
