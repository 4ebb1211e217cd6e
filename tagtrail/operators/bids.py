"""The typed archive of bids, what was bid, and the sessions of visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.dates import log_day
from tagtrail.functions.text import bigint_or_null, field, with_fields
from tagtrail.operators.logs import LOG_CTES
from tagtrail.sources.dictionaries import DICTIONARY_CTES

#: Lines of bids have this many fields or more; the user agent takes up what is beyond.
BID_FIELDS = 22
#: Where the fields lie: counted from the start, or from the end behind the user agent.
TEXT_FIELDS = {
    "log_type": 2, "visitor_id": 3, "ip": -17, "domain": -13, "url": -12, "anonymous_url": -11, "slot_id": -10,
    "visibility": -7, "format": -6, "creative_id": -4, "stream_id": -1,
}
NUMBER_FIELDS = {
    "region_id": -16, "city_id": -15, "ad_exchange": -14, "width": -9, "height": -8, "floor_price": -5,
    "bid_price": -3, "tag_id": -2,
}
BID_COLUMNS = [
    "bid_id", "day", "bid_time", "log_type", "visitor_id", "user_agent", "ip", "region_id", "city_id", "ad_exchange",
    "domain", "url", "anonymous_url", "slot_id", "width", "height", "visibility", "format", "floor_price",
    "creative_id", "bid_price", "tag_id", "stream_id",
]
SESSION_GAP = 30 * 60
SLICE = 6 * 3600


def _known(text: Column) -> Column:
    return F.when(text != "null", text)


def bid_time(ts: Column) -> Column:
    """A yyyyMMddHHmmssSSS field read in UTC; null unless it is exactly that and a real time."""
    parts = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{3})\z"
    return F.when(ts.rlike(parts), F.try_to_timestamp(F.regexp_replace(ts, parts, "$1-$2-$3T$4:$5:$6.$7Z")))


def parse_bids(log_lines: DataFrame) -> DataFrame:
    """Every log line with its place and the columns of ``BID_COLUMNS``, and why it is no bid (or null).

    ``reason`` is too_few_fields, bad_tag_id, bad_city_id or bad_date. Text stays as written, but the word
    null stands for a missing value everywhere except in ``bid_id``.
    """
    fields = F.col("_fields")
    agent = F.array_join(F.slice(fields, 5, F.greatest(F.size(fields) - (BID_FIELDS - 1), F.lit(0))), " ")
    columns = {
        "bid_id": field(fields, 0),
        "day": log_day(field(fields, 1)),
        "bid_time": bid_time(field(fields, 1)),
        "user_agent": _known(agent),
        **{name: _known(field(fields, at)) for name, at in TEXT_FIELDS.items()},
        **{name: bigint_or_null(field(fields, at)) for name, at in NUMBER_FIELDS.items()},
    }
    reason = (
        F.when(F.size(fields) < BID_FIELDS, "too_few_fields")
        .when(F.col("tag_id").isNull(), "bad_tag_id")
        .when(F.col("city_id").isNull(), "bad_city_id")
        .when(F.col("day").isNull(), "bad_date")
    )
    parsed = with_fields(log_lines).select(*log_lines.columns, fields, *(columns[c].alias(c) for c in BID_COLUMNS))
    return parsed.withColumn("reason", reason).drop("_fields")


def bid_archive(parsed: DataFrame) -> DataFrame:
    """One row per bid: of lines delivered again, the one that landed first counts, then file and line."""
    place = F.struct("landed_at", "file", "line_no")
    first = F.min_by(F.struct(*BID_COLUMNS[1:]), place).alias("_first")
    return parsed.where("reason is null").groupBy("bid_id").agg(first).select("bid_id", "_first.*")


def bid_price_report(bids: DataFrame, cities: DataFrame) -> DataFrame:
    """Bids, their sum and their exact median per day, ad exchange and city, with subtotals.

    ``level`` is 0 for all bids, 1 per day, 2 per exchange of a day and 3 per city of these. Equal prices of
    a group are counted before the subtotals multiply the rows.
    """
    priced = bids.where("bid_price is not null").join(cities, "city_id", "left")
    counts = priced.groupBy("day", "ad_exchange", "city", "bid_price").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.rollup("day", "ad_exchange", "city")
        .agg(
            (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
            F.sum("n").alias("bids"),
            F.sum(F.col("n") * F.col("bid_price")).alias("total_bid"),
            F.percentile("bid_price", 0.5, F.col("n")).alias("median_bid"),
        )
        .where("bids > 0")
        .select("level", "day", "ad_exchange", "city", "bids", "total_bid", "median_bid")
    )


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """``rows`` with ``_session``, counted up where a row starts over ``SESSION_GAP`` after all before."""
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(start) - F.unix_micros(reach)
    opened = rows.withColumn("_opens", (reach.isNull() | (gap > SESSION_GAP * 1_000_000)).cast("int"))
    return opened.withColumn("_session", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def visitor_sessions(bids: DataFrame, tags: DataFrame) -> DataFrame:
    """Sessions of each ``visitor``, cut where 30 minutes pass without a record.

    ``bids`` has visitor, bid_time and tag_id. Records are first put into sessions within slices of six
    hours, so a busy visitor is spread over many tasks; the pieces are then joined where they touch.
    Returns visitor, session_start, session_end, records and the sorted distinct keywords.
    """
    known = bids.where("visitor is not null and bid_time is not null").select(
        "visitor", "bid_time", "tag_id", F.floor(F.unix_seconds("bid_time") / SLICE).alias("_slice")
    )
    pieces = (
        _numbered(known, ["visitor", "_slice"], "bid_time", "bid_time")
        .groupBy("visitor", "_slice", "_session")
        .agg(
            F.min("bid_time").alias("start"),
            F.max("bid_time").alias("end"),
            F.count(F.lit(1)).alias("records"),
            F.collect_set("tag_id").alias("tag_ids"),
        )
        .drop("_session")
    )
    sessions = _numbered(pieces, ["visitor"], "start", "end")
    tagged = sessions.select("visitor", "_session", F.explode("tag_ids").alias("tag_id")).distinct()
    keywords = (
        tagged.join(tags, "tag_id")
        .select("visitor", "_session", F.explode("keywords").alias("keyword"))
        .groupBy("visitor", "_session")
        .agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
    )
    whole = sessions.groupBy("visitor", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("records").alias("records")
    )
    none = F.array().cast("array<string>")
    return whole.join(keywords, ["visitor", "_session"], "left").select(
        "visitor", "session_start", "session_end", "records", F.coalesce("keywords", none).alias("keywords")
    )


# Expected-result SQL (DuckDB) for the archive and its reports, used to test the Spark operators.
def _sql_field(name: str, at: int) -> str:
    text = f"f[{at + 1 if at >= 0 else at}]"
    if name in NUMBER_FIELDS:
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END AS {name}"
    return f"nullif({text}, 'null') AS {name}"


BID_CTES = (
    LOG_CTES + r"""
bid_archive AS (
  SELECT f[1] AS bid_id, p.day,
         CASE WHEN regexp_full_match(f[2], '[0-9]{17}') THEN
           TRY_STRPTIME(substr(f[2], 1, 14) || '.' || substr(f[2], 15) || '+00', '%Y%m%d%H%M%S.%g%z') END AS bid_time,
         nullif(array_to_string(f[5:len(f)-17], ' '), 'null') AS user_agent, """
    + ", ".join(_sql_field(name, at) for name, at in {**TEXT_FIELDS, **NUMBER_FIELDS}.items())
    + r"""
  FROM (SELECT DISTINCT file, line_no, landed_at, f FROM log_split) s
  JOIN (SELECT DISTINCT file, line_no, day FROM log_classified WHERE reason IS NULL AND n >= 22) p USING (file, line_no)
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY landed_at, file, line_no) = 1),
"""
)
BID_ARCHIVE_SQL = f"WITH {BID_CTES} t AS (SELECT 1) SELECT {', '.join(BID_COLUMNS)} FROM bid_archive"
BID_PRICE_REPORT_SQL = (
    "WITH " + DICTIONARY_CTES + BID_CTES + r"""
priced AS (SELECT * FROM bid_archive LEFT JOIN cities USING (city_id) WHERE bid_price IS NOT NULL)
SELECT CASE grouping(day, ad_exchange, city) WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS level,
       day, ad_exchange, city, count(*) AS bids, CAST(sum(bid_price) AS BIGINT) AS total_bid,
       median(bid_price) AS median_bid
FROM priced GROUP BY ROLLUP (day, ad_exchange, city) HAVING count(*) > 0"""
)
VISITOR_SESSIONS_SQL = (
    "WITH " + DICTIONARY_CTES + BID_CTES + r"""
visits AS (
  SELECT right(visitor_id, 2) AS visitor, bid_time, tag_id, row_number() OVER () AS r FROM bid_archive
  WHERE visitor_id IS NOT NULL AND bid_time IS NOT NULL),
cut AS (
  SELECT *, coalesce(bid_time - lag(bid_time) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM visits WINDOW w AS (PARTITION BY visitor ORDER BY bid_time, r)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY visitor ORDER BY bid_time, r) AS session FROM cut)
SELECT visitor, min(bid_time) AS session_start, max(bid_time) AS session_end, count(*) AS records,
       list_sort(list_distinct(flatten(list(coalesce(keywords, []::VARCHAR[]))))) AS keywords
FROM numbered LEFT JOIN tags USING (tag_id) GROUP BY visitor, session"""
)
