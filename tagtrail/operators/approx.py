"""Sketch-based estimates for large inputs: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.events import event_city, tokenize_descriptions


def approx_distinct_keywords_by_day_city(logs: DataFrame, lg_config: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct keywords per (day, city); every group is kept.

    The sketches are close to exact for small groups. ``explode_outer`` keeps groups without known
    keywords, whose estimate is 0.
    """
    return (
        logs.select("day", "city", F.explode_outer("keywords").alias("keyword"))
        .groupBy("day", "city")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("keyword", lg_config)), F.lit(0)).alias("est_keywords"))
    )


def approx_top_keywords(
    logs: DataFrame,
    report_share: float = 0.0075,
    max_items_tracked: int = 20000,
) -> DataFrame:
    """Heavy-hitter keywords with approximate record counts, in one aggregation pass.

    A frequent-items sketch (``approx_top_k``) tracks keyword counts, each record counting a
    keyword once; the same pass counts the records. Keywords whose estimate reaches
    ``report_share`` of all records are reported. The sketch's error is about
    ``3.5 / max_items_tracked`` of the records, far inside the 0.25% margin between the
    reporting threshold and the 0.5% / 1% bounds it sits between.
    """
    exploded = logs.select(
        F.posexplode_outer(F.array_distinct("keywords")).alias("_pos", "keyword"),
    )
    k = max_items_tracked // 4
    first_of_record = F.col("_pos").isNull() | (F.col("_pos") == 0)
    sketch = exploded.agg(
        F.count_if(first_of_record).alias("_records"),
        F.expr(f"approx_top_k(keyword, {k}, {max_items_tracked})").alias("_top"),
    )
    return (
        sketch.select("_records", F.explode("_top").alias("_item"))
        .select(
            F.col("_item.item").alias("keyword"),
            F.col("_item.count").alias("est_records"),
            "_records",
        )
        .where(
            F.col("keyword").isNotNull()
            & (F.col("est_records") >= F.col("_records") * F.lit(report_share))
        )
        .select("keyword", F.col("est_records").cast("bigint").alias("est_records"))
    )


def approx_description_length_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event city: exact entry count and approximate p50, p90, p99 description length."""
    length = F.size(tokenize_descriptions(F.col("description"))).cast("bigint")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (
        entries.groupBy(event_city(F.col("city")).alias("city"))
        .agg(F.count(F.lit(1)).alias("entries"), q.alias("_q"))
        .select(
            "city",
            "entries",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
