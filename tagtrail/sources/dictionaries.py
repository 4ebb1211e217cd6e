"""Tag and city dictionaries: header removal, line parsing, last-line-wins loading.

Dictionary files are text with a header line that may be repeated where chunks were
concatenated. Every line equal to the first line is dropped; the rest is split on whitespace.
Field 0 is the id, field 1 the value (a comma-separated keyword list for tags, a name for
cities). When an id occurs more than once, its last well-formed line wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.keywords import keyword_list
from tagtrail.functions.text import bigint_or_null, field, with_fields

LINE_ORDER = ("file", "line_no")


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove the first line (lowest ``file``, ``line_no``) and every line exactly equal to it.

    The header is a one-row global aggregate, so the anti-join's build side is bounded by
    construction. An empty input gives an empty output.
    """
    header = lines.agg(F.min_by("line", F.struct(*LINE_ORDER)).alias("line"))
    return lines.join(F.broadcast(header), on="line", how="left_anti")


def parse_dictionary_lines(lines: DataFrame, sep: str | None = None) -> DataFrame:
    """Split dictionary lines into id and value, with the reason a line cannot be loaded.

    ``sep`` is a regex separating fields; by default whitespace runs (after stripping trailing
    whitespace). ``reason`` is null for well-formed lines, else ``too_few_fields`` (fewer than
    two fields, empty lines included) or ``bad_id`` (field 0 not a signed BIGINT).
    """
    parsed = with_fields(lines, "line", sep)
    n = F.size("_fields")
    dict_id = bigint_or_null(field(F.col("_fields"), 0))
    return parsed.select(
        *[c for c in lines.columns],
        dict_id.alias("id"),
        field(F.col("_fields"), 1).alias("value"),
        F.when(n < 2, F.lit("too_few_fields"))
        .when(dict_id.isNull(), F.lit("bad_id"))
        .alias("reason"),
    )


def latest_per_key(
    df: DataFrame, key: str, values: list[str], order: Column, issue: str = "last"
) -> DataFrame:
    """One row per ``key`` holding the ``values`` of its greatest ``order``, plus ``entries``.

    With ``issue='first'`` the smallest ``order`` wins. An aggregate with map-side combine, so each
    task sends one row per key.
    """
    pick = {"last": F.max_by, "first": F.min_by}[issue]
    winner = pick(F.struct(*values), order).alias("_winner")
    return (
        df.groupBy(key)
        .agg(winner, F.count(F.lit(1)).alias("entries"))
        .select(key, "_winner.*", "entries")
    )


def well_formed_dictionary_lines(
    lines: DataFrame, sep: str | None = None, on_malformed: str = "drop"
) -> DataFrame:
    """Header-free, parsed, well-formed dictionary lines: file, line_no, id, value.

    ``on_malformed='drop'`` leaves the other lines out (``dictionary_quarantine`` lists them);
    ``'fail'`` raises an error on the first one instead.
    """
    parsed = parse_dictionary_lines(drop_header_lines(lines), sep)
    if on_malformed == "fail":
        message = F.concat(F.lit("malformed dictionary line: "), F.col("reason"))
        parsed = parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", "id", "value")


def load_tag_dictionary(
    tag_lines: DataFrame, on_malformed: str = "drop", issue: str = "last"
) -> DataFrame:
    """Tag dictionary as ``(tag_id BIGINT, keywords ARRAY<STRING>)``, one row per id.

    ``issue='first'`` gives the dictionary as it was before ids were issued again.
    """
    good = well_formed_dictionary_lines(tag_lines, on_malformed=on_malformed).select(
        F.col("id").alias("tag_id"), keyword_list(F.col("value")).alias("keywords"), *LINE_ORDER
    )
    return latest_per_key(good, "tag_id", ["keywords"], F.struct(*LINE_ORDER), issue).drop("entries")


def load_city_dictionary(
    city_lines: DataFrame, sep: str | None = None, on_malformed: str = "drop", issue: str = "last"
) -> DataFrame:
    """City dictionary as ``(city_id BIGINT, city STRING)``, one row per id; ``issue`` as for tags.

    With the default whitespace split, a two-word name keeps only its first word, since later
    fields cannot be told apart from the name; pass ``sep='\\t'`` for tab-separated files.
    """
    good = well_formed_dictionary_lines(city_lines, sep, on_malformed).select(
        F.col("id").alias("city_id"), F.col("value").alias("city"), *LINE_ORDER
    )
    return latest_per_key(good, "city_id", ["city"], F.struct(*LINE_ORDER), issue).drop("entries")


def dedupe_dictionary(lines: DataFrame, source: str, sep: str | None = None) -> DataFrame:
    """For each id with a well-formed line: the winning ``line_no`` and how many lines it has."""
    good = well_formed_dictionary_lines(lines, sep)
    return latest_per_key(good, "id", ["line_no"], F.struct(*LINE_ORDER)).select(
        F.lit(source).alias("source"), "id", "line_no", "entries"
    )


def dictionary_quarantine(lines: DataFrame, source: str, sep: str | None = None) -> DataFrame:
    """Dictionary lines that cannot be loaded: ``source, file, line_no, line, reason``."""
    parsed = parse_dictionary_lines(drop_header_lines(lines), sep)
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "file", "line_no", "line", "reason"
    )


def dictionary_conflicts(tag_lines: DataFrame) -> DataFrame:
    """Tag ids defined by at least two different keyword lists, with the winning list.

    Two aggregation levels: distinct (id, list) first, so an id's many identical lines
    collapse before the per-id count of distinct lists.
    """
    good = well_formed_dictionary_lines(tag_lines).select(
        F.col("id").alias("tag_id"), keyword_list(F.col("value")).alias("keywords"), *LINE_ORDER
    )
    per_list = good.groupBy("tag_id", "keywords").agg(
        F.count(F.lit(1)).alias("entries"), F.max(F.struct(*LINE_ORDER)).alias("_last")
    )
    return (
        per_list.groupBy("tag_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.count(F.lit(1)).alias("lists"),
            F.max_by("keywords", "_last").alias("winner"),
        )
        .where(F.col("lists") >= 2)
    )


# Expected-result SQL (DuckDB) for the dictionary rules above, used to test the Spark operators.
# Building blocks are CTE bodies over the tables tag_lines and city_lines.
_DICTIONARY_LINES_CTE = r"""
{name}_body AS (
  SELECT file, line_no, line FROM {table}
  WHERE line IS DISTINCT FROM (SELECT line FROM {table} ORDER BY file, line_no LIMIT 1)),
{name}_split AS (
  SELECT file, line_no, line,
         CASE WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                         '[ \t\n\x0B\f\r]+') END AS f
  FROM {name}_body),
{name}_parsed AS (
  SELECT file, line_no, line, f[2] AS value,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         CASE WHEN len(f) < 2 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
              THEN 'bad_id' END AS reason
  FROM {name}_split),
"""
DICTIONARY_CTES = (
    _DICTIONARY_LINES_CTE.format(name="tag", table="tag_lines")
    + _DICTIONARY_LINES_CTE.format(name="city", table="city_lines")
    + r"""
tags AS (
  SELECT id AS tag_id, list_filter(string_split(value, ','), lambda x: x <> '') AS keywords
  FROM tag_parsed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) = 1),
cities AS (
  SELECT id AS city_id, value AS city
  FROM city_parsed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) = 1),
"""
)

LOAD_TAG_DICTIONARY_SQL = "WITH " + DICTIONARY_CTES + "t AS (SELECT 1) SELECT tag_id, keywords FROM tags"
LOAD_CITY_DICTIONARY_SQL = "WITH " + DICTIONARY_CTES + "t AS (SELECT 1) SELECT city_id, city FROM cities"
DROP_HEADER_LINES_SQL = (
    "WITH " + DICTIONARY_CTES + r"""t AS (SELECT 1)
SELECT 'tag' AS source, line_no, line FROM tag_body
UNION ALL SELECT 'city', line_no, line FROM city_body"""
)
DEDUPE_DICTIONARY_SQL = (
    "WITH " + DICTIONARY_CTES + r"""t AS (SELECT 1)
SELECT source, id, max_by(line_no, (file, line_no)) AS line_no, count(*) AS entries FROM (
  SELECT 'tag' AS source, * FROM tag_parsed WHERE reason IS NULL
  UNION ALL SELECT 'city', * FROM city_parsed WHERE reason IS NULL)
GROUP BY source, id"""
)
DICTIONARY_QUARANTINE_SQL = (
    "WITH " + DICTIONARY_CTES + r"""t AS (SELECT 1)
SELECT 'tag' AS source, line_no, line, reason FROM tag_parsed WHERE reason IS NOT NULL
UNION ALL SELECT 'city', line_no, line, reason FROM city_parsed WHERE reason IS NOT NULL"""
)
DICTIONARY_CONFLICTS_SQL = (
    "WITH " + DICTIONARY_CTES + r"""
good AS (SELECT id AS tag_id, list_filter(string_split(value, ','), lambda x: x <> '') AS kw, file, line_no
         FROM tag_parsed WHERE reason IS NULL)
SELECT tag_id, count(*) AS entries, count(DISTINCT kw) AS lists,
       max_by(kw, (file, line_no)) AS winner
FROM good GROUP BY tag_id HAVING count(DISTINCT kw) >= 2"""
)
