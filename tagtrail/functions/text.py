"""Whitespace splitting and strict integer parsing for positional text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate fields: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# An optional sign followed by ASCII digits only.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def strip_trailing_whitespace(text: Column) -> Column:
    """Remove trailing ASCII whitespace, tabs included (``rtrim`` only removes spaces)."""
    return F.regexp_replace(text, WHITESPACE + r"+\z", "")


def split_fields(text: Column) -> Column:
    """Split a line into fields on whitespace runs, after stripping trailing whitespace.

    Leading whitespace yields an empty first field, so positions counted from the start stay
    faithful to the record; an empty (or all-whitespace) line yields no fields.
    """
    return F.split(strip_trailing_whitespace(text), WHITESPACE + "+")


def bigint_or_null(text: Column) -> Column:
    """Parse an optional sign plus ASCII digits as BIGINT; null when malformed or out of range."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` of a split record, 0-based from the start or negative from the end.

    Out-of-range positions give null rather than an error, so a malformed record can be
    classified instead of failing the job.
    """
    position = index + 1 if index >= 0 else index
    return F.try_element_at(fields, F.lit(position))


def with_fields(df, text_col: str = "line", sep: str | None = None, name: str = "_fields"):
    """``df`` plus the split fields of ``text_col`` as column ``name``, computed once per row.

    The split sits under a one-element generator, which filters on values derived from the
    fields cannot be pushed beneath; otherwise the optimizer would substitute the split into
    every predicate that uses a field and split each line many times over.
    """
    if sep is None:
        fields = split_fields(F.col(text_col))
    else:
        fields = F.split(strip_trailing_whitespace(F.col(text_col)), sep)
    return df.select("*", F.inline(F.array(F.struct(fields.alias(name)))))
