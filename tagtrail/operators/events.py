"""Event search: match log keywords against saved event listings, and what follows from it.

A listing matches keyword ``k`` when ``lower(k)`` is one of its search terms (see
``search_terms``); keywords that differ only in case get the same matches, and substrings never
match. Matching explodes each listing's distinct terms and equi-joins them with the keywords,
so it never compares every keyword with every listing.

Listings are identified by ``(page_id, pos)``. A page stored twice holds the same listings,
so matching runs once per identity and the copies are restored by joining back to the entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.dates import DEFAULT_EVENT_DAY, event_day, utc_date
from tagtrail.functions.events import (
    DEFAULT_EVENT_CITY,
    event_city,
    search_terms,
    tokenize_descriptions,
)
from tagtrail.functions.text import WHITESPACE
from tagtrail.operators.logs import ENRICHED_CTES
from tagtrail.sources.event_pages import EVENT_ENTRY_CTES

ENTRY_KEY = ["page_id", "pos"]
EVENT_FIELDS = ["id", "name", "description", "attending_count", "day", "city"]


def match_keys(keywords: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct ``(keyword, page_id, pos)`` matches between keywords and listing entries.

    Only the entry key travels with the exploded terms, never the description text.
    """
    terms = entries.select(*ENTRY_KEY, F.explode(search_terms("name", "description")).alias("term"))
    lowered = keywords.select("keyword", F.lower("keyword").alias("term"))
    return terms.join(lowered, on="term").select("keyword", *ENTRY_KEY).distinct()


def matching_entries(keywords: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries that match any keyword, with the search ``terms`` that match and the ``keywords`` these match.

    The terms of an entry are looked up without its texts, which a long description would otherwise
    repeat for each of its words.
    """
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_entry = entries.repartition(partitions, *ENTRY_KEY)
    terms = by_entry.select(*ENTRY_KEY, F.explode(search_terms("name", "description")).alias("term"))
    found = terms.join(keywords.select("keyword", F.lower("keyword").alias("term")), "term")
    matches = found.groupBy(*ENTRY_KEY).agg(
        F.collect_set("term").alias("terms"), F.collect_set("keyword").alias("keywords")
    )
    return by_entry.join(matches, ENTRY_KEY)


def search_events(keywords: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per (keyword, listing entry) match: keyword, page_id, pos, id."""
    return (
        match_keys(keywords, entries)
        .join(entries.select(*ENTRY_KEY, "id"), on=ENTRY_KEY)
        .select("keyword", *ENTRY_KEY, "id")
    )


def normalize_entries(
    entries: DataFrame,
    default_day: str | None = DEFAULT_EVENT_DAY,
    default_city: str = DEFAULT_EVENT_CITY,
    keep: list[str] | None = None,
) -> DataFrame:
    """Listing entries with attendance (null as 0), UTC day, city (defaulted), words and the columns ``keep``."""
    return entries.select(
        *ENTRY_KEY,
        "id",
        "name",
        "description",
        F.coalesce("attending_count", F.lit(0)).cast("bigint").alias("attending_count"),
        event_day(F.col("start"), default_day).alias("day"),
        event_city(F.col("city"), default_city).alias("city"),
        tokenize_descriptions(F.col("description")).alias("words"),
        *(keep or []),
    )


def normalize_events(keywords: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per match with the listing's id, text, attendance, day, city and words.

    Texts join the terms found in them, once per entry, before they are repeated for each keyword, so
    with keywords marked for broadcast matches are never shuffled. ``keywords`` must be distinct.
    Long texts come first in each partition: columnar files keep repeated values once as long as their
    dictionary has room, which these need most.
    """
    lowered = keywords.select("keyword", F.lower("keyword").alias("term"))
    found = matching_entries(keywords, entries)
    longest_first = found.sortWithinPartitions(F.length("description").desc())
    terms = normalize_entries(longest_first, keep=["terms"]).withColumn("term", F.explode("terms"))
    return terms.join(lowered, on="term").select("keyword", *EVENT_FIELDS, "words")


def events_by_keyword(keywords: DataFrame, events: DataFrame) -> DataFrame:
    """Each keyword with its matched listings nested and sorted; [] when none matched.

    This is the nested presentation for callers who want it; the reports never build it, so
    a popular keyword only becomes one large row when a caller asks for exactly that. Every keyword
    adds a null, which the list leaves out, so the long lists need no join afterwards.
    """
    found = events.select("keyword", F.struct(*EVENT_FIELDS).alias("event"))
    alone = keywords.select("keyword", F.lit(None).cast(found.schema["event"].dataType).alias("event"))
    return (
        found.unionByName(alone)
        .repartition("keyword")
        .groupBy("keyword")
        .agg(F.sort_array(F.collect_list("event")).alias("events"))
    )


def unnest_events(nested: DataFrame) -> DataFrame:
    """Inverse of ``events_by_keyword``: one row per keyword and listing; [] gives none."""
    return nested.select("keyword", F.inline("events"))


def event_count_by_keyword(keywords: DataFrame, matches: DataFrame) -> DataFrame:
    """Listings found per keyword, zero included.

    ``matches`` has one row per listing, with the search ``terms`` that it matches.
    """
    counts = matches.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_events"))
    return keywords.withColumn("term", F.lower("keyword")).join(counts, on="term", how="left").select(
        "keyword", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events")
    )


def keyword_event_lag(first_days: DataFrame, entries: DataFrame) -> DataFrame:
    """Per keyword: its first log day, the day its first matching listing was fetched, the days between.

    ``first_days`` has ``keyword`` and ``first_log_day``. The days are negative when the listing came
    first; both listing columns are null when nothing matches.
    """
    seen = entries.groupBy(*ENTRY_KEY).agg(F.min("fetched_at").alias("_fetched"))
    listed = (
        match_keys(first_days, entries)
        .join(seen, ENTRY_KEY)
        .groupBy("keyword")
        .agg(utc_date(F.min("_fetched")).alias("first_listing_day"))
    )
    return first_days.join(listed, "keyword", "left").select(
        "keyword",
        "first_log_day",
        "first_listing_day",
        F.datediff("first_listing_day", "first_log_day").alias("lag_days"),
    )


def keywords_without_events(
    keywords: DataFrame, matches: DataFrame, keyword_records: DataFrame
) -> DataFrame:
    """Keywords with no match, with how many log records carry them.

    ``matches`` has the search ``terms`` that each listing matches.
    """
    terms = matches.select(F.explode("terms").alias("term")).distinct()
    unmatched = keywords.withColumn("term", F.lower("keyword")).join(terms, "term", "left_anti")
    return unmatched.join(keyword_records, on="keyword", how="left").select(
        "keyword", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def city_keyword_event_attendance(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """For each (log city, keyword): matched listings held in a city of the same name.

    Event cities are compared with surrounding whitespace removed and case folded; the
    event day is ignored. Pairs without such listings get zeros.
    """
    folded = F.lower(F.regexp_replace("city", f"^{WHITESPACE}+|{WHITESPACE}+\\z", ""))
    per_city = (
        events.select("keyword", folded.alias("_city"), "attending_count")
        .groupBy("keyword", "_city")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.sum("attending_count").cast("bigint").alias("total_attendance"),
        )
    )
    keyed = pairs.select("city", "keyword", F.lower("city").alias("_city"))
    return keyed.join(per_city, on=["keyword", "_city"], how="left").select(
        "city",
        "keyword",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("total_attendance", F.lit(0)).cast("bigint").alias("total_attendance"),
    )


# Expected-result SQL (DuckDB) for event search, used to test the Spark operators.
MATCH_CTES = ENRICHED_CTES + EVENT_ENTRY_CTES + r"""
log_keywords AS (SELECT DISTINCT unnest(keywords) AS keyword FROM enriched),
entry_terms AS (SELECT prow, pos, unnest(terms) AS term FROM entries_norm),
matches AS (
  SELECT DISTINCT k.keyword, t.prow, t.pos
  FROM entry_terms t JOIN log_keywords k ON lower(k.keyword) = t.term),
normalized AS (
  SELECT m.keyword, n.page_id, n.pos, n.id, n.name, n.description, n.att AS attending_count,
         n.eday AS day, n.ecity AS city, n.words
  FROM matches m JOIN entries_norm n ON m.prow = n.prow AND m.pos = n.pos),
"""
SEARCH_EVENTS_SQL = "WITH " + MATCH_CTES + "t AS (SELECT 1) SELECT keyword, page_id, pos, id FROM normalized"
NORMALIZE_EVENTS_SQL = (
    "WITH " + MATCH_CTES + r"""t AS (SELECT 1)
SELECT keyword, id, name, description, attending_count, day, city, words FROM normalized"""
)
UNNEST_EVENTS_SQL = (
    "WITH " + MATCH_CTES + r"""t AS (SELECT 1)
SELECT keyword, id, name, description, attending_count, day, city FROM normalized"""
)
EVENT_COUNT_BY_KEYWORD_SQL = (
    "WITH " + MATCH_CTES + r"""t AS (SELECT 1)
SELECT k.keyword, count(n.keyword) AS n_events
FROM log_keywords k LEFT JOIN normalized n ON k.keyword = n.keyword GROUP BY k.keyword"""
)
KEYWORDS_WITHOUT_EVENTS_SQL = (
    "WITH " + MATCH_CTES + r"""t AS (SELECT 1)
SELECT k.keyword, (SELECT count(*) FROM enriched e WHERE list_contains(e.keywords, k.keyword)) AS records
FROM log_keywords k WHERE k.keyword NOT IN (SELECT keyword FROM normalized)"""
)
ATTENDANCE_TOTALS_SQL = (
    "WITH " + MATCH_CTES + r"""t AS (SELECT 1)
SELECT keyword, day, city, CAST(sum(attending_count) AS BIGINT) AS total_attendance, count(*) AS n_events
FROM normalized GROUP BY keyword, day, city"""
)
CITY_KEYWORD_EVENT_ATTENDANCE_SQL = (
    "WITH " + MATCH_CTES + r"""
pairs AS (SELECT DISTINCT city, unnest(keywords) AS keyword FROM enriched WHERE city IS NOT NULL),
folded AS (SELECT keyword, attending_count,
                  lower(regexp_replace(city, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS c
           FROM normalized)
SELECT p.city, p.keyword, count(f.keyword) AS n_events,
       CAST(coalesce(sum(f.attending_count), 0) AS BIGINT) AS total_attendance
FROM pairs p LEFT JOIN folded f ON f.keyword = p.keyword AND f.c = lower(p.city)
GROUP BY p.city, p.keyword"""
)
LOG_KEYWORD_EVENT_LAG_SQL = (
    "WITH " + MATCH_CTES + r"""
first_days AS (
  SELECT keyword, min(day) AS first_log_day
  FROM (SELECT unnest(keywords) AS keyword, day FROM enriched) GROUP BY keyword),
listed AS (
  SELECT m.keyword, CAST(min(e.fetched_at) AS DATE) AS first_listing_day
  FROM matches m JOIN entries e ON m.prow = e.prow AND m.pos = e.pos GROUP BY m.keyword)
SELECT keyword, first_log_day, first_listing_day,
       CAST(first_listing_day - first_log_day AS INTEGER) AS lag_days
FROM first_days LEFT JOIN listed USING (keyword)"""
)
