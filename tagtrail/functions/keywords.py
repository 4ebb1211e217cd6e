"""Column functions over keyword lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_set(keywords: Column) -> Column:
    """Distinct keywords sorted by code point, case-sensitive; null stays null, [] stays []."""
    return F.array_sort(F.array_distinct(keywords))


def keyword_list(value: Column) -> Column:
    """A dictionary's comma-separated keyword field as a list, empty items removed.

    Order, repeats, case and non-ASCII characters are kept.
    """
    return F.array_remove(F.split(value, ","), "")
