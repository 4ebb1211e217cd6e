"""Column functions over event listings: city, description words and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrail.functions.text import WHITESPACE

DEFAULT_EVENT_CITY = "undefined"
# A search term: a token without its leading and trailing non-alphanumeric characters.
SEARCH_TERM = r"[\p{L}\p{N}](?:[^ \t\n\x0B\f\r]*[\p{L}\p{N}])?"


def event_city(city: Column, default: str = DEFAULT_EVENT_CITY) -> Column:
    """The listing's nested city as stored, or ``default`` when any level is missing.

    ``city`` is ``place.location.city``; Spark yields null for it when place or location is
    null, so one ``coalesce`` covers all three levels. An empty string is kept.
    """
    return F.coalesce(city, F.lit(default))


def fold_city(city: Column) -> Column:
    """A city name without surrounding whitespace and in lower case, for comparing spellings."""
    return F.lower(F.regexp_replace(city, f"^{WHITESPACE}+|{WHITESPACE}+\\z", ""))


def tokenize_descriptions(text: Column) -> Column:
    """Split text into words on ASCII whitespace runs, keeping case, punctuation and repeats.

    Null, empty or blank text gives an empty list; non-ASCII characters never separate words.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE + "+"), "")


def all_search_terms(*texts: Column) -> Column:
    """Lower-cased search terms of the given texts in order, repeats included.

    A term is a whitespace-separated token, lower-cased, stripped of leading and trailing
    characters that are not Unicode letters or digits; a token with neither gives no term.
    """
    joined = F.lower(F.concat_ws(" ", *texts))
    return F.regexp_extract_all(joined, F.lit(SEARCH_TERM), 0)


def search_terms(*texts: Column) -> Column:
    """Distinct search terms; matching keywords against them keeps event search an equi-join."""
    return F.array_distinct(all_search_terms(*texts))
