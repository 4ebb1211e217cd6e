"""Mix the sources of a corpus to target weights by pivotal dependent rounding.

Every source gets a target size, so each of its documents should be taken ``target / size`` times,
a number between 0 and 2. The whole part is taken for sure. The fractions are rounded together:
two documents of a source meet, and one of them randomly hands its fraction to the other until one
of the two is settled at 0 or 1. The expected number of copies of each document stays exact, and
because the fractions always add up, a source misses its target by far less than with independent
draws.

The meetings form a reduction tree. Documents are dealt into small buckets of one source by a hash;
each bucket settles all its documents but one, and the leftovers of up to 32 buckets meet in the
next level. No bucket grows with a source, however large the source is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.llm.tables import WORD, keep

FAN_IN = 32
#: Fractions closer than this to 0 or 1 are settled; it absorbs rounding errors of the sums.
SETTLED = 1e-9


@dataclass(frozen=True)
class Mix:
    """What the mix should hold.

    Sources in code point order, null last, weigh ``weights`` in turn, over and over. Together
    they get ``share`` of the size of all documents, and none more than ``most`` times its own.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: int = 2
    seed: int = 42


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Targets of the sources: ``source``, ``source_size``, ``source_rows``, ``target``.

    ``sizes`` has ``source`` and ``size``. Raising one level for all sources together, each
    at its own weight, fills the sources that reach their ceiling first; the rest share what is
    left by weight. That is where resharing every excess ends. The level that fits is the highest of
    those that result from closing the first sources, one more each time. Only one row per source
    meets here.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")
    )
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(mix.weights)
    weight = F.element_at(F.array(*map(F.lit, mix.weights)), (turn + 1).cast("int"))
    fill = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ceiling = mix.most * F.col("source_size")
    level = (
        F.col("_all") - F.coalesce(F.sum(ceiling).over(before), F.lit(0))
    ) / F.sum("_weight").over(after)
    return (
        sources.withColumn("_weight", weight.cast("double"))
        .withColumn("_all", mix.share * F.sum("source_size").over(everything))
        .withColumn("_full_at", ceiling / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source",
            "source_size",
            "source_rows",
            F.when(F.col("_level") >= F.col("_full_at"), ceiling.cast("double"))
            .otherwise(F.col("_level") * F.col("_weight"))
            .alias("target"),
        )
    )


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone, so reruns draw the same."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def _settle(members: Column, level: int, seed: int) -> Column:
    """Let the fractions of a bucket meet one after the other.

    Returns an array of the members with their new fractions, all but the last one 0 or 1.
    """

    def meet(state: Column, item: Column) -> Column:
        a, b = state["open"]["part"], item["part"]
        both = a + b
        chance = _chance(state["open"]["draw"], item["draw"], F.lit(level), F.lit(seed))
        small = both < 1 - SETTLED
        # the share of cases in which the open member is settled and the new one stays open
        settle_open = F.when(small, b / both).otherwise((1 - b) / (2 - both))
        closed = F.when(small, F.lit(0.0)).otherwise(F.lit(1.0))
        rest = F.greatest(F.when(small, both).otherwise(both - 1), F.lit(0.0))
        rest = F.when(rest < SETTLED, F.lit(0.0)).otherwise(rest)
        first = chance < settle_open
        done = F.when(first, state["open"].withField("part", closed)).otherwise(
            item.withField("part", closed)
        )
        stays = F.when(first, item.withField("part", rest)).otherwise(
            state["open"].withField("part", rest)
        )
        return F.struct(
            F.concat(state["done"], F.array(done)).alias("done"), stays.alias("open")
        )

    start = F.struct(F.slice(members, 1, 0).alias("done"), members[0].alias("open"))
    return F.aggregate(
        F.slice(members, 2, F.size(members)),
        start,
        meet,
        lambda state: F.concat(state["done"], F.array(state["open"])),
    )


def draw_copies(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size``; the result has these, ``source_size``,
    ``target`` and ``copies`` (0 to ``mix.most``), with one row for each distinct (doc_id, source,
    size): rows equal in all three share one draw. Documents of size 0 are taken as their source's
    share says. A source whose documents are all empty has target 0 and is not taken.
    """
    units = docs.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    units = keep(units, "mix-units")
    totals = units.select("source", (F.col("size") * F.col("rows")).alias("size"))
    targets = keep(source_targets(totals, mix), "mix-targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(F.col("times") + SETTLED)
    part = F.greatest(F.col("times") - whole, F.lit(0.0))
    joined = (
        units.alias("u")
        .join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
        .select(
            "doc_id",
            "u.source",
            "size",
            "source_size",
            "source_rows",
            "target",
            times.alias("times"),
        )
        .select(
            "*",
            whole.alias("whole"),
            F.when(part < SETTLED, 0.0).otherwise(part).alias("part"),
            F.xxhash64("doc_id", "source", "size", F.lit(mix.seed)).alias("draw"),
        )
        .drop("times")
    )
    fields = joined.columns
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    finished = [joined.where(~is_open)]
    pending = joined.where(is_open)
    largest = targets.agg(F.max("source_rows")).first()[0] or 0
    level, reach = 0, FAN_IN
    while True:
        # a source of n documents has n / 32 buckets, then n / 32 / 32, down to one
        buckets = F.greatest(F.floor(F.col("source_rows") / reach), F.lit(1))
        # larger documents meet first, so what stays open at the end is small
        order = F.struct((-F.col("size")).alias("_order"), *fields)
        settled = keep(
            pending.groupBy("source", F.pmod("draw", buckets).alias("_bucket"))
            .agg(F.array_sort(F.collect_list(order)).alias("members"))
            .select(F.explode(_settle(F.col("members"), level, mix.seed)).alias("m"))
            .select(*[f"m.{name}" for name in fields]),
            f"mix-level-{level}",
        )
        finished.append(settled.where(~is_open))
        pending = settled.where(is_open)
        if largest < 2 * reach:
            break
        level, reach = level + 1, reach * FAN_IN
    last = (_chance(F.col("draw"), F.lit(-1)) < F.col("part")).cast("double")
    finished.append(pending.withColumn("part", last))
    copies = (F.col("whole") + F.col("part")).cast("int").alias("copies")
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target", copies)


def _same_unit(left: str, right: str) -> Column:
    conditions = [
        F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        for name in ("doc_id", "source", "size")
    ]
    return conditions[0] & conditions[1] & conditions[2]


def mix_report(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns doc_id, size (words), source_size, target (of its source), taken (words, repeats
    counted) and copies. Null and blank texts have size 0, a null source is a source of its own,
    repeated rows are all reported, and an empty table gives an empty result.
    """
    sized = keep(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes"
    )
    drawn = draw_copies(sized, mix)
    return (
        sized.alias("s")
        .join(drawn.alias("d"), _same_unit("s", "d"))
        .select(
            "s.doc_id",
            "s.size",
            "source_size",
            "target",
            (F.col("s.size") * F.col("copies")).cast("long").alias("taken"),
            "copies",
        )
    )


def mix_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as often as it is taken."""
    rows = docs.select(
        F.struct("*").alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    drawn = draw_copies(rows.select("doc_id", "source", "size"), mix).where("copies > 0")
    # the draws grow with the corpus: at every size they are dealt out with the texts, never broadcast
    return (
        rows.alias("s")
        .join(drawn.hint("shuffle_hash").alias("d"), _same_unit("s", "d"))
        .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy"))
        .select("_row.*")
    )
