"""City names that are nearly the same, found without comparing every name with every other.

If two names are at most two edits apart, deleting up to two characters from each can make them equal. So
names are joined on what is left of them, and only these pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.events import fold_city

MOST_EDITS = 2


def _one_shorter(name: Column) -> Column:
    """All strings that deleting one character of ``name`` leaves."""
    size = F.length(name)
    left = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)),
    )
    return F.when(size > 0, left).otherwise(F.array().cast("array<string>"))


def _remains(name: Column) -> Column:
    """``name`` and everything that deleting up to ``MOST_EDITS`` characters of it leaves."""
    kept, last = F.array(name), F.array(name)
    for _ in range(MOST_EDITS):
        last = F.array_distinct(F.flatten(F.transform(last, _one_shorter)))
        kept = F.array_union(kept, last)
    return kept


def city_name_matches(event_cities: DataFrame, cities: DataFrame) -> DataFrame:
    """Pairs of event city and dictionary city at most two edits apart: event_city, city, edits.

    Both tables have a column ``city``; names are compared without surrounding whitespace and in lower
    case, and empty names are left out. An edit inserts, deletes or replaces one character.
    """
    known = cities.select(fold_city(F.col("city")).alias("city")).where("city != ''").distinct()
    named = event_cities.select(fold_city(F.col("city")).alias("event_city")).where("event_city != ''").distinct()
    # much longer names cannot match, and their remains would be many
    longest = known.agg(F.max(F.length("city")).alias("longest"))
    close = named.join(F.broadcast(longest), F.length("event_city") <= F.col("longest") + MOST_EDITS)
    pairs = (
        close.select("event_city", F.explode(_remains(F.col("event_city"))).alias("left"))
        .join(known.select("city", F.explode(_remains(F.col("city"))).alias("left")), "left")
        .select("event_city", "city")
        .distinct()
    )
    return pairs.withColumn("edits", F.levenshtein("event_city", "city")).where(F.col("edits") <= MOST_EDITS)
