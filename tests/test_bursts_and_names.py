"""Bursts and name matches against plain versions."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from tagtrail import jobs
from tagtrail.operators.bursts import busy_hours


def plain_busy(counts, totals):
    """The cheapest labelling by dynamic programming over one keyword."""
    p = sum(counts) / sum(totals)
    if p >= 0.5:
        return [False] * len(counts)
    best = {False: (0.0, 0, [])}
    for r, d in zip(counts, totals):
        following = {}
        for state in (False, True):
            q = 2 * p if state else p
            cost = -r * math.log(q) - (d - r) * math.log1p(-q)
            following[state] = min(
                (c + cost + 3.0 * (state and not before), n + state, [*labels, state])
                for before, (c, n, labels) in best.items()
            )
        best = following
    return min(best.values())[2]


def test_bursts_equal_a_plain_dynamic_programme(spark, small_folder):
    hours, carried = Counter(), defaultdict(Counter)
    lines = spark.read.parquet(f"{small_folder}/log_lines.parquet").collect()
    stamps = {(r.file, r.line_no): r.line.split() for r in lines}
    for r in jobs.enrich_logs(spark, small_folder).collect():
        stamp = stamps[r.file, r.line_no][1][:10]
        if "00" <= stamp[8:] <= "23":
            hour = datetime.strptime(stamp, "%Y%m%d%H").replace(tzinfo=timezone.utc)
            hours[hour] += 1
            for k in set(r.keywords or []):
                carried[k][hour] += 1
    order, want = sorted(hours), set()
    for k, seen in carried.items():
        labels = plain_busy([seen[h] for h in order], [hours[h] for h in order])
        for i, busy in enumerate(labels):
            if busy and not (i and labels[i - 1]):
                end = next((j for j in range(i, len(labels)) if not labels[j]), len(labels)) - 1
                records = sum(seen[h] for h in order[i : end + 1])
                want.add((k, int(order[i].timestamp()), int(order[end].timestamp()), records))
    rows = jobs.hourly_keyword_bursts(spark, small_folder)
    got = rows.selectExpr("keyword", "unix_seconds(burst_start)", "unix_seconds(burst_end)", "records").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_frequent_keywords_have_no_bursts():
    assert not busy_hours(np.array([[9.0, 0.0, 9.0]]), np.array([10.0, 10.0, 10.0])).any()
    assert busy_hours(np.array([[0.0, 60.0, 0.0]]), np.array([100.0] * 3)).tolist() == [[False, True, False]]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("name", ["small", "odd"])
def test_names_match_within_two_edits(spark, small_folder, odd_folder, name):
    folder = small_folder if name == "small" else odd_folder
    spaces = " \t\n\x0b\f\r"

    def folded(rows):
        return {r.city.strip(spaces).lower() for r in rows if r.city} - {""}

    events = folded(jobs.load_event_pages(spark, folder).select("city").distinct().collect())
    cities = folded(jobs.load_city_dictionary(spark, folder).collect())
    want = {(a, b, edits(a, b)) for a in events for b in cities if abs(len(a) - len(b)) < 3 and edits(a, b) < 3}
    got = [tuple(r) for r in jobs.city_name_matches(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)
