"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

The codebooks are refined in rounds over all vectors. Finding the nearest entry follows LAESA: a few
fixed pivots stand in every part's space, and how far each part lies from them is computed once and
stored. In each round only the entries' distances to the pivots are new. By the triangle inequality the
difference of the two distances is a lower bound, so a part tries the entries in the order of their
bounds and stops as soon as no bound is below its best distance. All distances are whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.tables import keep

PIVOTS = 3


def choose_pivots(codebooks: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` entries of every codebook, each as far as possible from those before."""
    chosen = []
    for entries in codebooks:
        picks = [0]
        while len(picks) < min(PIVOTS, len(entries)):
            gaps = ((entries[:, None] - entries[picks]) ** 2).sum(2).min(1)
            picks.append(int(gaps.argmax()))
        chosen.append(entries[picks])
    return np.stack(chosen)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of points to the pivots of their part: (part, point, number) to (part, point, pivot)."""
    squares = [((parts[:, :, None] - pivots[:, None, [i]]) ** 2).sum(3) for i in range(pivots.shape[1])]
    return np.sqrt(np.concatenate(squares, 2)).astype(np.float32)


def nearest_entries(
    points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, lower numbers first in ties, and its squared distance."""
    bounds = np.abs(to_pivots[:, [0]] - entry_pivots[:, 0])
    for i in range(1, to_pivots.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, [i]] - entry_pivots[:, i]), out=bounds)
    # the distances are rounded, so a bound has to be clearly too high
    slack = 1e-6 * (to_pivots.max(initial=0) + entry_pivots.max(initial=0))
    nearest = np.full(len(points), len(entries))
    best = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    while len(active):
        pick = bounds.argmin(1)
        open_ = bounds[np.arange(len(active)), pick] <= np.sqrt(best[active]) + slack
        active, pick, bounds = active[open_], pick[open_], bounds[open_]
        distance = ((points[active] - entries[pick]) ** 2).sum(1)
        better = distance < best[active]
        better |= (distance == best[active]) & (pick < nearest[active])
        nearest[active[better]], best[active[better]] = pick[better], distance[better]
        bounds[np.arange(len(active)), pick] = np.inf
        left = ~np.isinf(bounds.min(1, initial=np.inf))
        active, bounds = active[left], bounds[left]
    return nearest, best


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """An Arrow list column as an array of (part, row, number)."""
    rows = len(column)
    return column.flatten().to_numpy().reshape(rows, parts, -1).transpose(1, 0, 2)


def _first_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    """The vectors with the smallest ids; the ids alone are compared first."""
    ids = vectors.where("vec_id is not null").select("vec_id").orderBy("vec_id").limit(count)
    last = ids.agg(F.max("vec_id")).first()[0]
    rows = vectors.where(F.col("vec_id") <= F.lit(last)).orderBy("vec_id", "vector").limit(count).collect()
    length = len(rows[0].vector) if rows else 0
    same = [r.vector for r in rows if len(r.vector) == length]
    return np.array(same, np.int64).reshape(len(same), length)


def _lists(values: np.ndarray) -> pa.ListArray:
    """(part, row, number) as one Arrow list per row."""
    flat = np.ascontiguousarray(values.transpose(1, 0, 2)).reshape(values.shape[1], -1)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all ``vectors`` (vec_id, label, vector) and the codebooks (part, entry, number).

    ``vector`` holds whole numbers between -2**27 and 2**27 and is cut into ``parts`` equal parts. Each
    codebook starts as that part of the ``entries`` vectors with the smallest ids. A round assigns every
    part to its nearest entry, lower numbers first in ties, and moves each entry to the mean of its
    parts, rounded down; unused entries stay. The codes are assigned once more after the last round.

    The table has vec_id, label, codes (one number from 0 per part), error (sum of the parts' squared
    distances) and label_error (sum over all vectors of the label; nulls are one label). Null vectors,
    and those of another length than the vector with the smallest id, take no part. Repeated rows count
    each time, fewer vectors than ``entries`` make smaller codebooks, and no vectors give no rows. Null
    ids get codes but start no codebook. Other columns play no part.
    """
    usable = vectors.where("vector is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("vector").cast("array<long>").alias("vector")
    )
    first = _first_vectors(usable, entries)
    length = first.shape[1]
    if length % parts:
        raise ValueError(f"vectors of {length} numbers cannot be cut into {parts} equal parts")
    codebooks = first.reshape(len(first), parts, length // parts).transpose(1, 0, 2).copy()
    if not len(first):
        columns = "cast(array() as array<int>) as codes", "0L as error", "0L as label_error"
        return usable.where("false").selectExpr("vec_id", "label", *columns), codebooks
    pivots = choose_pivots(codebooks)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _lists(pivot_distances(_parts(batch["vector"], parts), pivots))
            yield pa.RecordBatch.from_arrays([*batch.columns, distances], [*batch.schema.names, "to_pivots"])

    label = f"label {usable.schema['label'].dataType.simpleString()}"
    measured = keep(
        usable.where(F.size("vector") == length).mapInArrow(
            measure, f"vec_id long, {label}, vector array<long>, to_pivots array<float>"
        ),
        "measured-vectors",
    )
    for _ in range(rounds):
        codebooks = _moved(measured, codebooks, pivots)
    entry_pivots = pivot_distances(codebooks, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, near = _parts(batch["vector"], parts), _parts(batch["to_pivots"], parts)
            found = [nearest_entries(*x) for x in zip(points, near, codebooks, entry_pivots)]
            codes = np.stack([nearest for nearest, _ in found])[:, :, None].astype(np.int32)
            error = pa.array(np.sum([distance for _, distance in found], axis=0))
            columns = [batch["vec_id"], batch["label"], _lists(codes), error]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    coded = keep(measured.mapInArrow(assign, f"vec_id long, {label}, codes array<int>, error long"), "vector-codes")
    totals = keep(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same = F.col("c.label").eqNullSafe(F.col("t.label"))
    return coded.alias("c").join(totals.alias("t"), same).select("c.*", "label_error"), codebooks


def _moved(measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the mean of the parts nearest to it.

    Each task adds up its own vectors; what is summed over tasks has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape
    entry_pivots = pivot_distances(codebooks, pivots)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # for every entry the sums of its parts' numbers, then their count
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points, near = _parts(batch["vector"], parts), _parts(batch["to_pivots"], parts)
            for part in range(parts):
                nearest, _ = nearest_entries(points[part], near[part], codebooks[part], entry_pivots[part])
                np.add.at(sums[part, :, :width], nearest, points[part])
                sums[part, :, width] += np.bincount(nearest, minlength=entries)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    totals = measured.mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
    sums = np.zeros((parts, entries, width + 1), np.int64)
    for slot, total in totals:
        sums.flat[slot] = total
    count = sums[:, :, [width]]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)


def codebook_digest(codebooks: np.ndarray) -> str:
    """sha256 of all numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def hex_code(codes: Column) -> Column:
    """Codes below 256 as one text, two lower-case hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 2, "0")), ""))
