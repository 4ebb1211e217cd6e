"""Calendar-day bucketing for log timestamps and event start times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start times look like 2016-10-05T19:30:00+0200: a local date-time and a +hhmm/-hhmm offset.
EVENT_START_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$"
EVENT_START_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
# Day given to listings without a usable start time.
DEFAULT_EVENT_DAY = "2016-10-05"


def log_day(ts_field: Column) -> Column:
    """The calendar day in the first eight characters (yyyyMMdd) of a log timestamp field.

    Null when the field is shorter than eight characters or the digits are not a real date
    (month 13, day 32, February 30, month 00). The time of day and time zones do not matter.
    """
    head = F.substring(ts_field, 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def log_hour(ts_field: Column) -> Column:
    """Hour of day from characters 9-10 of a log timestamp field; null unless 00 to 23."""
    hh = F.substring(ts_field, 9, 2)
    return F.when(hh.rlike(r"^([01][0-9]|2[0-3])$"), hh.cast("int"))


def parse_event_start(start_time: Column) -> Column:
    """Read ``yyyy-MM-dd'T'HH:mm:ss±hhmm`` as an instant; null when missing or malformed."""
    return F.when(
        start_time.rlike(EVENT_START_SHAPE),
        F.try_to_timestamp(start_time, F.lit(EVENT_START_FORMAT)),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def event_day(start: Column, default: str | None = DEFAULT_EVENT_DAY) -> Column:
    """UTC day of a parsed start instant, or the fixed ``default`` day when there is none.

    ``default=None`` keeps undated listings apart under a null day.
    """
    day = utc_date(start)
    if default is None:
        return day
    return F.coalesce(day, F.lit(default).cast("date"))


def file_day(file_name: Column) -> Column:
    """Day encoded in a landed file name ``bid.YYYYMMDD....``: the eight digits after the first dot."""
    digits = F.regexp_extract(file_name, r"^[^.]*\.([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
