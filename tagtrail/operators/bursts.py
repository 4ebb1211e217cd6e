"""Bursts of keywords: hours in which a keyword took up far more of the log than usual.

Every keyword is either quiet or busy in an hour. Busy hours expect twice its usual share, and becoming
busy has a price, so chance peaks stay quiet. The cheapest labelling of all hours is found in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.dates import log_hour
from tagtrail.operators.logs import lookup_keywords

PRICE = 3.0
#: Cells (keyword and hour) that a task looks at together.
CELLS = 2_000_000


def busy_hours(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Which hours are busy: ``counts`` per keyword and hour, ``totals`` per hour, both in hour order.

    Of equally cheap labellings the one with fewest busy hours holds. Keywords with half of all records or
    more have no bursts.
    """
    share = counts.sum(1) / totals.sum()
    frequent = share >= 0.5
    usual = np.where(frequent, 0.25, share)[:, None]
    rest = totals - counts
    quiet_cost = -counts * np.log(usual) - rest * np.log1p(-usual)
    busy_cost = -counts * np.log(2 * usual) - rest * np.log1p(-2 * usual)

    # costs and numbers of busy hours of the best labellings that end quiet or busy
    quiet, busy = np.zeros(len(counts)), np.full(len(counts), np.inf)
    in_quiet, in_busy = np.zeros(len(counts), int), np.zeros(len(counts), int)
    was_busy = np.zeros((2, *counts.shape), bool)
    for hour in range(counts.shape[1]):
        calmed = (busy < quiet) | ((busy == quiet) & (in_busy < in_quiet))
        rising = quiet + PRICE
        stayed = (busy < rising) | ((busy == rising) & (in_busy <= in_quiet))
        was_busy[:, :, hour] = calmed, stayed
        quiet, busy = (
            np.where(calmed, busy, quiet) + quiet_cost[:, hour],
            np.where(stayed, busy, rising) + busy_cost[:, hour],
        )
        in_quiet, in_busy = np.where(calmed, in_busy, in_quiet), np.where(stayed, in_busy, in_quiet) + 1

    state = (busy < quiet) | ((busy == quiet) & (in_busy < in_quiet))
    labels, row = np.zeros(counts.shape, bool), np.arange(len(counts))
    for hour in range(counts.shape[1] - 1, -1, -1):
        labels[:, hour] = state
        state = was_busy[state.astype(int), row, hour]
    return labels & ~frequent[:, None]


def hourly_keyword_bursts(classified: DataFrame, tags: DataFrame) -> DataFrame:
    """Unbroken runs of busy hours: keyword, burst_start, burst_end (its last hour) and records.

    ``classified`` are log lines with ts, day, tag_id and reason. Hours without any record don't exist. The
    log is counted by hour and tag before keywords are attached; the driver holds one number per hour.
    """
    hour = log_hour(F.col("ts"))
    second = F.unix_date("day").cast("bigint") * 86400 + hour.cast("bigint") * 3600
    counts = (
        classified.where(F.col("reason").isNull() & hour.isNotNull())
        .groupBy(second.alias("hour"), "tag_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = {row.hour: row.n for row in counts.groupBy("hour").agg(F.sum("n").alias("n")).collect()}
    hours = np.array(sorted(total), np.int64)
    totals = np.array([total[h] for h in hours.tolist()], np.float64)
    series = (
        lookup_keywords(counts, tags)
        .select("hour", "n", F.explode(F.array_distinct("keywords")).alias("keyword"))
        .groupBy("keyword", "hour")
        .agg(F.sum("n").alias("n"))
        .groupBy("keyword")
        .agg(F.collect_list("hour").alias("hours"), F.collect_list("n").alias("n"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // max(1, len(hours)))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                row = np.repeat(np.arange(batch.num_rows), batch["hours"].value_lengths().to_numpy())
                column = np.searchsorted(hours, batch["hours"].flatten().to_numpy())
                counts = np.zeros((batch.num_rows, len(hours)))
                # both lists were collected from the same rows
                counts[row, column] = batch["n"].flatten().to_numpy()
                edges = np.diff(np.pad(busy_hours(counts, totals).astype(np.int8), ((0, 0), (1, 1))), axis=1)
                keyword, first = np.nonzero(edges == 1)
                end = np.nonzero(edges == -1)[1]
                so_far = np.pad(np.cumsum(counts, 1), ((0, 0), (1, 0)))
                records = (so_far[keyword, end] - so_far[keyword, first]).astype(np.int64)
                columns = [batch["keyword"].take(pa.array(keyword)), hours[first], hours[end - 1], records]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["keyword", "first", "last", "records"])

    found = series.mapInArrow(run, "keyword string, first long, last long, records long")
    return found.select(
        "keyword",
        F.timestamp_seconds("first").alias("burst_start"),
        F.timestamp_seconds("last").alias("burst_end"),
        "records",
    )
