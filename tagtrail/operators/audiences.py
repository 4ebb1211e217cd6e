"""Audiences of keywords: which keywords reach largely the same visitors over any range of days.

Visitors are stored as sketches per day and tag, never as lists. Sketches merge, so a range of days or a
keyword of many tags is answered from the stored rows alone, and a new day only adds rows. Adding records a
second time changes no audience.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Log2 of the hashes a sketch holds. With 8,192 an audience is estimated within 1.1% (standard error).
SKETCH_SIZE = 13
#: The smallest visitor hashes of an audience, by which similar audiences find each other.
SAMPLE = 64
#: Pairs are measured if this share of their samples agrees, and reported from ``MIN_OVERLAP`` on.
MIN_AGREEING, MIN_OVERLAP = 0.1, 0.2


def _smallest(rows: DataFrame, *keys: str) -> DataFrame:
    """The ``SAMPLE`` smallest values of ``visitor`` for each of ``keys``; Spark cuts before it shuffles."""
    order = Window.partitionBy(*keys).orderBy("visitor")
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= SAMPLE).drop("_place")


def add_audiences(bids: DataFrame, path: str) -> None:
    """Add the visitors of ``bids`` (day, tag_id, visitor_id) to the tables at ``path``.

    ``sketches`` holds one sketch and ``samples`` up to ``SAMPLE`` hashes per day and tag of this call.
    """
    seen = (
        bids.where("visitor_id is not null")
        .select("day", "tag_id", F.xxhash64("visitor_id").alias("visitor"))
        .distinct()
    )
    sketches = seen.groupBy("day", "tag_id").agg(F.theta_sketch_agg("visitor", SKETCH_SIZE).alias("visitors"))
    sketches.write.mode("append").partitionBy("day").parquet(f"{path}/sketches")
    _smallest(seen, "day", "tag_id").write.mode("append").partitionBy("day").parquet(f"{path}/samples")


def read_audiences(
    spark: SparkSession, path: str, first_day: date | None = None, last_day: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """The stored sketches and samples from ``first_day`` to ``last_day``, both included; null is no limit."""

    def days(table: str, columns: str) -> DataFrame:
        rows = spark.read.schema(f"{columns}, day date").parquet(f"{path}/{table}")
        if first_day:
            rows = rows.where(F.col("day") >= F.lit(first_day))
        return rows.where(F.col("day") <= F.lit(last_day)) if last_day else rows

    return days("sketches", "tag_id long, visitors binary"), days("samples", "tag_id long, visitor long")


def _keyword_audiences(sketches: DataFrame, tags: DataFrame) -> DataFrame:
    """``keyword`` and ``audience``: keywords that stand on the same seen tags have one audience."""
    pairs = tags.select("tag_id", F.explode(F.array_distinct("keywords")).alias("keyword"))
    seen = pairs.join(sketches.select("tag_id").distinct(), "tag_id", "left_semi")
    of_tags = F.struct(
        F.bit_xor(F.xxhash64("tag_id")).alias("x"), F.bit_xor(F.xxhash64("tag_id", F.lit(1))).alias("y")
    )
    return seen.where("keyword is not null").groupBy("keyword").agg(of_tags.alias("audience"))


def keyword_overlaps(sketches: DataFrame, samples: DataFrame, tags: DataFrame) -> DataFrame:
    """Pairs of keywords whose audiences overlap by about ``MIN_OVERLAP`` or more.

    Overlap is the visitors of both keywords divided by those of at least one. Returns keyword_a, keyword_b
    (in order), overlap and shared, the estimated number of visitors in both. Audiences of up to 8,192
    visitors are exact. Each distinct audience is compared once, however many keywords have it, and only with
    those whose samples agree.
    """
    members = _keyword_audiences(sketches, tags)
    chosen = members.groupBy("audience").agg(F.min("keyword").alias("keyword"))
    of_tag = (
        tags.select("tag_id", F.explode(F.array_distinct("keywords")).alias("keyword"))
        .join(chosen, "keyword")
        .select("tag_id", "audience")
    )
    merged = sketches.groupBy("tag_id").agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors"))
    whole = (
        of_tag.join(merged, "tag_id")
        .groupBy("audience")
        .agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors"))
    )

    of_tags = _smallest(samples.select("tag_id", "visitor").distinct(), "tag_id")
    sampled = _smallest(of_tag.join(of_tags, "tag_id").select("audience", "visitor").distinct(), "audience")
    sizes = sampled.groupBy("audience").agg(F.count(F.lit(1)).alias("size"))
    a, b = sampled.alias("a"), sampled.alias("b")
    agreeing = (
        a.join(b, (F.col("a.visitor") == F.col("b.visitor")) & (F.col("a.audience") < F.col("b.audience")))
        .groupBy(F.col("a.audience").alias("first"), F.col("b.audience").alias("second"))
        .agg(F.count(F.lit(1)).alias("agreeing"))
        .join(sizes.select(F.col("audience").alias("first"), F.col("size").alias("size_a")), "first")
        .join(sizes.select(F.col("audience").alias("second"), F.col("size").alias("size_b")), "second")
        .where(F.col("agreeing") >= MIN_AGREEING * F.greatest("size_a", "size_b"))
    )
    both = F.theta_sketch_estimate(F.theta_intersection("visitors_a", "visitors_b"))
    either = F.theta_sketch_estimate(F.theta_union("visitors_a", "visitors_b", SKETCH_SIZE))
    measured = (
        agreeing.join(whole.select(F.col("audience").alias("first"), F.col("visitors").alias("visitors_a")), "first")
        .join(whole.select(F.col("audience").alias("second"), F.col("visitors").alias("visitors_b")), "second")
        .select("first", "second", both.alias("shared"), either.alias("either"))
        .select("first", "second", F.least(F.col("shared") / F.col("either"), F.lit(1.0)).alias("overlap"), "shared")
        .where(F.col("overlap") >= MIN_OVERLAP)
    )
    same = whole.select(
        F.col("audience").alias("first"),
        F.col("audience").alias("second"),
        F.lit(1.0).alias("overlap"),
        F.theta_sketch_estimate("visitors").alias("shared"),
    )
    return (
        measured.unionByName(same)
        .join(members.select(F.col("audience").alias("first"), F.col("keyword").alias("_a")), "first")
        .join(members.select(F.col("audience").alias("second"), F.col("keyword").alias("_b")), "second")
        .where((F.col("first") != F.col("second")) | (F.col("_a") < F.col("_b")))
        .select(F.least("_a", "_b").alias("keyword_a"), F.greatest("_a", "_b").alias("keyword_b"), "overlap", "shared")
    )
