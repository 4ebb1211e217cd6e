"""Ranked listings: suggestions for a city and relevance search for a keyword.

Both go from the terms of the listings to the keywords that equal them, so no city or keyword is ever
compared with all listings, and rank with a partial top-k before rows are gathered per city or keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.dates import event_day, parse_event_start
from tagtrail.functions.events import all_search_terms, fold_city, search_terms
from tagtrail.operators.catalog import EVENT_CATALOG_CTE
from tagtrail.operators.events import MATCH_CTES
from tagtrail.operators.keywords import KEYWORD_ROWS_CTE, keyword_rows

#: Weight of repeated terms and of a listing's length in the relevance score (Okapi BM25).
REPEATS, LENGTH = 1.2, 0.75


def _best(scored: DataFrame, group: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc(score), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def city_event_suggestions(logs: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coming local listings that most log records of a city have a keyword for.

    ``logs`` are enriched records or ``log_facts`` counts. Listings count if their readable start lies on
    a later day than all records. Interest adds up, over the city's keywords that match the listing, the
    records that carry the keyword. Returns city, rank, id, name, day and interest; cities without such
    listings have no row.
    """
    last = logs.agg(F.max("day").alias("last_day"))
    start = event_day(parse_event_start(F.col("start_time")), default=None)
    coming = catalog.select(
        "id", "name", fold_city(F.col("city")).alias("_city"), start.alias("day"), "description"
    ).join(F.broadcast(last), F.col("day") > F.col("last_day"))
    terms = coming.select("id", "_city", F.explode(search_terms("name", "description")).alias("term"))
    wanted = (
        keyword_rows(logs.where("city is not null"))
        .groupBy("city", F.lower("keyword").alias("term"))
        .agg(F.sum("_w").alias("interest"))
        .withColumn("_city", fold_city(F.col("city")))
    )
    scored = wanted.join(terms, ["_city", "term"]).groupBy("city", "id").agg(F.sum("interest").alias("interest"))
    best = _best(scored, "city", "interest", k)
    return best.join(coming.select("id", "name", "day"), "id").select("city", "rank", "id", "name", "day", "interest")


def ranked_event_search(keywords: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listings most relevant to each keyword by BM25: keyword, rank, id and score.

    A keyword weighs more the fewer listings it matches, and counts less in longer listings. Keywords
    that differ only in case get the same listings; keywords without a match have no row.
    """
    listed = catalog.select("id", all_search_terms("name", "description").alias("terms"))
    size = F.size("terms")
    corpus = listed.agg(F.count(F.lit(1)).alias("n"), F.avg(size).alias("mean"))
    wanted = keywords.select(F.lower("keyword").alias("term")).distinct()
    postings = (
        listed.select("id", size.alias("len"), F.explode("terms").alias("term"))
        .join(wanted, "term", "left_semi")
        .groupBy("term", "id", "len")
        .agg(F.count(F.lit(1)).alias("f"))
    )
    found = postings.groupBy("term").agg(F.count(F.lit(1)).alias("m"))
    rarity = F.log(1 + (F.col("n") - F.col("m") + 0.5) / (F.col("m") + 0.5))
    damping = F.col("f") + REPEATS * (1 - LENGTH + LENGTH * F.col("len") / F.col("mean"))
    scored = (
        postings.join(found, "term")
        .crossJoin(F.broadcast(corpus))
        .select("term", "id", (rarity * (REPEATS + 1) * F.col("f") / damping).alias("score"))
    )
    best = _best(scored, "term", "score", k)
    return (
        keywords.select("keyword", F.lower("keyword").alias("term"))
        .join(best, "term")
        .select("keyword", "rank", "id", "score")
    )


# Expected-result SQL (DuckDB) for the rankings, used to test the Spark operators.
LISTING_TERMS_CTE = r"""
listings AS (
  SELECT *, CASE WHEN regexp_full_match(start_time,
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
                 THEN TRY_STRPTIME(start_time, '%Y-%m-%dT%H:%M:%S%z') END AS start,
         regexp_extract_all(lower(concat_ws(' ', name, description)),
                            '[\p{L}\p{N}](?:[^ \t\n\x0B\f\r]*[\p{L}\p{N}])?') AS all_terms
  FROM event_catalog),
"""
CITY_EVENT_SUGGESTIONS_SQL = (
    "WITH " + MATCH_CTES + EVENT_CATALOG_CTE + LISTING_TERMS_CTE + KEYWORD_ROWS_CTE + r"""
coming AS (
  SELECT id, name, lower(regexp_replace(city, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS c, all_terms,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(start) / 86400) AS INTEGER) AS DATE) AS day
  FROM listings WHERE start IS NOT NULL),
interests AS (
  SELECT city, keyword, count(*) AS n FROM keyword_rows WHERE city IS NOT NULL GROUP BY city, keyword),
scored AS (
  SELECT i.city, l.id, l.name, l.day, CAST(sum(n) AS BIGINT) AS interest
  FROM interests i JOIN coming l ON lower(i.city) = l.c AND list_contains(l.all_terms, lower(i.keyword))
  WHERE l.day > (SELECT max(day) FROM enriched) GROUP BY ALL)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY interest DESC, id) AS INTEGER) AS rank,
       id, name, day, interest
FROM scored QUALIFY rank <= 10"""
)
RANKED_EVENT_SEARCH_SQL = (
    "WITH " + MATCH_CTES + EVENT_CATALOG_CTE + LISTING_TERMS_CTE + r"""
corpus AS (SELECT count(*) AS n, avg(len(all_terms)) AS mean FROM listings),
postings AS (
  SELECT id, len, term, count(*) AS f
  FROM (SELECT id, len(all_terms) AS len, unnest(all_terms) AS term FROM listings) GROUP BY ALL),
weighted AS (SELECT *, count(*) OVER (PARTITION BY term) AS m FROM postings),
scored AS (
  SELECT keyword, id, ln(1 + (n - m + 0.5) / (m + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean)) AS score
  FROM log_keywords JOIN weighted ON term = lower(keyword), corpus)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY round(score, 12) DESC, id) AS INTEGER) AS rank,
       id, score
FROM scored QUALIFY rank <= 10"""
)
