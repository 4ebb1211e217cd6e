"""Quality rules: measures of each text, and lines that a host repeats across its documents.

A document fails outright when it has too few words or when too many of its words stand in
five-word windows that the text itself repeats. The other documents are judged by their lines:
every line is normalised and hashed, and the distinct documents that hold it are counted per
host. Lines above the limit are boilerplate. A document of which almost nothing is left once
they are taken out is depleted and rejected.

Equal texts of one host count as one document, so a page that was merely copied often does not
turn its own lines into boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.tables import SPACES, WORD_GAP, keep, words

WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A line is boilerplate when at least ``line_documents`` distinct documents of its host hold it. In
    small hosts fewer suffice: ``few_line_documents``, if they are at least ``line_share`` of the
    host's distinct documents. A document is depleted when its other lines hold less than
    ``left_share`` of the characters of its distinct lines.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    line_documents: int = 20
    few_line_documents: int = 5
    line_share: float = 0.05
    left_share: float = 0.2


def _covered_words(hashes: Column) -> Column:
    """Words in windows whose hash occurs at least twice: sort by hash, then add up stretches."""
    ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(order: Column) -> Column:
        last = F.size(order) - 1
        repeated = F.filter(
            order,
            lambda x, j: ((j > 0) & (x["h"] == order[F.greatest(j - 1, F.lit(0))]["h"]))
            | ((j < last) & (x["h"] == order[F.least(j + 1, last)]["h"])),
        )
        return F.array_sort(F.transform(repeated, lambda x: x["i"]))

    return F.aggregate(
        _let(ranked, positions),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["words"] + WINDOW - F.greatest(acc["end"] - i, F.lit(0))).alias("words"),
            (i + WINDOW).alias("end"),
        ),
        lambda acc: acc["words"],
    )


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and pass it on, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(SPACES)) != "",
    )


def with_measures(rows: DataFrame) -> DataFrame:
    """Add ``_measures`` to ``rows``, computed from their column ``_text``.

    It is a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).
    The steps are separate projections so that each array is built once for a row and the plain
    array functions run as generated code.
    """
    others = [c for c in rows.columns if c != "_text"]
    tokens, hashes = F.col("_words"), F.col("_hashes")
    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[tokens[i + k] for k in range(WINDOW)]))
    long = "long"
    return (
        rows.select(*others, "_text", words(F.col("_text")).alias("_words"), _lines(F.col("_text")).alias("_lines"))
        .select("*", F.when(F.size(tokens) >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("_hashes"))
        .select(
            *others,
            "_text",
            F.struct(
                F.size(tokens).cast(long).alias("n_words"),
                F.length(F.array_join(tokens, "")).cast(long).alias("word_chars"),
                F.length(F.regexp_replace(F.coalesce("_text", F.lit("")), r"[^#*$%&|<>]+", ""))
                .cast(long)
                .alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast(long).alias("n_dup_lines"),
                F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(_covered_words(hashes))
                .cast(long)
                .alias("n_repeat_words"),
            ).alias("_measures"),
        )
    )


def _fails(measures: Column, rules: QualityRules) -> Column:
    return (measures["n_words"] < rules.min_words) | (
        100 * measures["n_repeat_words"] > rules.max_repeat_percent * measures["n_words"]
    )


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _line_texts(text: Column) -> Column:
    """Every line in lower case, with single spaces and one digit for every number."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\x0b\f\r]+", " ")
    return F.split(F.regexp_replace(spaced, "[0-9]+", "0"), " ?\n ?")


def _normal_lines(text: Column) -> Column:
    """The distinct lines that are not blank, normalised."""
    return F.array_distinct(F.filter(_line_texts(text), lambda line: (line != "") & (line != " ")))


def _host_lines(docs: DataFrame) -> DataFrame:
    """The distinct lines of every text: ``host``, ``text_key``, ``line`` (a hash) and ``line_chars``."""
    return keep(
        docs.select(
            F.col("source").alias("host"),
            _text_key(F.col("text")).alias("text_key"),
            F.explode(_normal_lines(F.col("text"))).alias("_line"),
        )
        .select(
            "host",
            "text_key",
            F.xxhash64("_line").alias("line"),
            F.length("_line").alias("line_chars"),
        )
        .distinct(),
        "host-lines",
    )


def _boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """The lines above the limits of ``rules``: ``host``, ``line`` and ``boilerplate`` (true)."""
    hosts = lines.groupBy("host").agg(F.count_distinct("text_key").alias("host_texts"))
    repeated = (
        lines.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") >= min(rules.line_documents, rules.few_line_documents))
    )
    same_host = F.col("r.host").eqNullSafe(F.col("h.host"))
    return keep(
        repeated.alias("r")
        .join(hosts.alias("h"), same_host)
        .where(
            (F.col("texts") >= rules.line_documents)
            | (F.col("texts") >= rules.line_share * F.col("host_texts"))
        )
        .select("r.host", "line", F.lit(True).alias("boilerplate")),
        "boilerplate-lines",
    )


def _same_line() -> Column:
    return F.col("l.host").eqNullSafe(F.col("b.host")) & (F.col("l.line") == F.col("b.line"))


def depleted_texts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Texts of which too little is left without boilerplate lines: ``host``, ``text_key``.

    ``docs`` has ``text`` and ``source``; the source is the host. A null source is a host of its
    own and null texts hold no lines.
    """
    lines = _host_lines(docs)
    judged = lines.alias("l").join(_boilerplate(lines, rules).alias("b"), _same_line(), "left")
    left = F.sum(F.when(F.col("boilerplate").isNull(), F.col("line_chars")).otherwise(0))
    return (
        judged.groupBy(F.col("l.host").alias("host"), "text_key")
        .agg(left.alias("left"), F.sum("line_chars").alias("total"))
        .where(F.col("left") < rules.left_share * F.col("total"))
        .select("host", "text_key")
    )


def remove_boilerplate(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """All rows of ``docs`` (``text``, ``source``) with the boilerplate lines of their host taken out.

    The other lines stay as they are and in order, and so do all other columns, null texts and texts
    without boilerplate. A text of boilerplate alone becomes empty. Repeated rows stay repeated and an
    empty table gives an empty result. Only texts that hold boilerplate are taken apart, each distinct one
    once.
    """
    lines = _host_lines(docs)
    boilerplate = _boilerplate(lines, rules)
    touched = keep(
        lines.alias("l")
        .join(boilerplate.alias("b"), _same_line(), "left_semi")
        .select("host", "text_key")
        .distinct(),
        "boilerplate-texts",
    )
    rows = docs.select(
        F.struct("*").alias("_row"),
        F.col("source").alias("_host"),
        _text_key(F.col("text")).alias("_key"),
    )
    same_text = F.col("_host").eqNullSafe(F.col("host")) & (F.col("_key") == F.col("text_key"))
    apart = (
        rows.join(touched, same_text, "left_semi")
        .groupBy("_host", "_key")
        .agg(F.first("_row.text").alias("_text"))
        .select(
            F.col("_host").alias("host"),
            F.col("_key").alias("text_key"),
            F.posexplode(
                F.arrays_zip(F.split("_text", "\n").alias("text"), _line_texts(F.col("_text")).alias("normal"))
            ).alias("place", "_line"),
        )
        .select("host", "text_key", "place", "_line.text", F.xxhash64("_line.normal").alias("line"))
    )
    left = (
        apart.alias("l")
        .join(boilerplate.alias("b"), _same_line(), "left_anti")
        .groupBy("host", "text_key")
        .agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("lines"))
        .select("host", "text_key", F.array_join("lines.text", "\n").alias("left"))
    )
    # texts of which no line is left are missing in ``left``
    same = F.col("t.host").eqNullSafe(F.col("k.host")) & (F.col("t.text_key") == F.col("k.text_key"))
    cleaned = touched.alias("t").join(left.alias("k"), same, "left").select(
        "t.host", "t.text_key", F.coalesce("left", F.lit("")).alias("cleaned")
    )
    return rows.join(cleaned, same_text, "left").select(
        *(
            F.coalesce("cleaned", F.col("_row")[c]).alias(c) if c == "text" else F.col("_row")[c].alias(c)
            for c in docs.columns
        )
    )


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed and kept (boolean), one row per input row. A null or blank text has no words and
    fails. Repeated rows get equal rows; an empty table gives an empty result; other columns of
    ``docs`` play no part.
    """
    depleted = keep(depleted_texts(docs, rules), "depleted-texts")
    rows = docs.select("doc_id", F.col("source").alias("_host"), F.col("text").alias("_text"))
    measured = with_measures(rows).withColumn("_key", _text_key(F.col("_text"))).drop("_text")
    failed = _fails(F.col("_measures"), rules)
    return measured.join(
        depleted,
        F.col("_host").eqNullSafe(F.col("host")) & (F.col("_key") == F.col("text_key")),
        "left",
    ).select(
        "doc_id",
        "_measures.*",
        failed.alias("base_failed"),
        (~failed & F.col("text_key").isNull()).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, whole and with all their columns."""
    depleted = keep(depleted_texts(docs, rules), "depleted-texts")
    rows = docs.select(
        F.struct("*").alias("_row"), F.col("source").alias("_host"), F.col("text").alias("_text")
    )
    # a filter cannot move below a generator, where it would repeat the measuring for each condition
    measured = with_measures(rows).withColumn("_judged", F.explode(F.array("_measures")))
    good = measured.where(~_fails(F.col("_judged"), rules))
    return good.join(
        depleted,
        F.col("_host").eqNullSafe(F.col("host")) & (_text_key(F.col("_text")) == F.col("text_key")),
        "left_anti",
    ).select("_row.*")
