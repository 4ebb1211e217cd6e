"""Text renderings of the two reports: one tab-separated line per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tagtrail.operators.keywords import KEYWORD_REPORT_CTE
from tagtrail.operators.logs import ENRICHED_CTES
from tagtrail.operators.words import WORD_COUNT_CTES
from tagtrail.plans.event_report import EVENT_REPORT_CTE


def _text(col) -> F.Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def render_keyword_report(report: DataFrame) -> DataFrame:
    """``city<TAB>yyyy-MM-dd<TAB>keywords joined by spaces``; a null city prints as null."""
    line = F.concat_ws(
        "\t",
        _text(F.col("city")),
        _text(F.date_format("day", "yyyy-MM-dd")),
        F.coalesce(F.array_join("keywords", " "), F.lit("null")),
    )
    return report.select(line.alias("line"))


def render_event_report(report: DataFrame) -> DataFrame:
    """``keyword, day, city, total_attendance, word(n) ...`` separated by tabs, rank order."""
    pairs = F.transform(
        "top_words", lambda w: F.concat(w["word"], F.lit("("), w["n"].cast("string"), F.lit(")"))
    )
    line = F.concat_ws(
        "\t",
        _text(F.col("keyword")),
        _text(F.date_format("day", "yyyy-MM-dd")),
        _text(F.col("city")),
        _text(F.col("total_attendance")),
        F.coalesce(F.array_join(pairs, " "), F.lit("null")),
    )
    return report.select(line.alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as text files under ``path`` (LF-terminated)."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


# Expected-result SQL (DuckDB) for the text renderings, used to test the Spark plans.
KEYWORD_LINE_SQL_EXPR = r"""concat_ws(chr(9), coalesce(city, 'null'), strftime(day, '%Y-%m-%d'),
                      array_to_string(keywords, ' '))"""
EVENT_LINE_SQL_EXPR = r"""concat_ws(chr(9), keyword, strftime(day, '%Y-%m-%d'), city,
                      CAST(total_attendance AS VARCHAR),
                      array_to_string(list_transform(top_words, lambda w: w.word || '(' || CAST(w.n AS VARCHAR) || ')'), ' '))"""
RENDER_KEYWORD_REPORT_SQL = (
    "WITH " + ENRICHED_CTES + KEYWORD_REPORT_CTE
    + "t AS (SELECT 1) SELECT " + KEYWORD_LINE_SQL_EXPR + " AS line FROM keyword_report"
)
RENDER_EVENT_REPORT_SQL = (
    "WITH " + WORD_COUNT_CTES + EVENT_REPORT_CTE
    + "t AS (SELECT 1) SELECT " + EVENT_LINE_SQL_EXPR + " AS line FROM event_report"
)
KEYWORD_BATCH_RUN_SQL = (
    "WITH " + WORD_COUNT_CTES + KEYWORD_REPORT_CTE + EVENT_REPORT_CTE + "t AS (SELECT 1) "
    + "SELECT 'keywords' AS report, " + KEYWORD_LINE_SQL_EXPR + " AS line FROM keyword_report "
    + "UNION ALL SELECT 'events', " + EVENT_LINE_SQL_EXPR + " FROM event_report"
)
