"""Overlaps of keyword audiences against exact sets of visitors."""

from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from tagtrail import jobs
from tagtrail.operators.audiences import add_audiences, keyword_overlaps, read_audiences


def check(found, bids, tags):
    """Hold the reported pairs against the exact overlaps of (tag_id, visitor_id) rows."""
    audience = defaultdict(set)
    for tag, visitor in bids:
        for keyword in tags.get(tag, ()):
            if visitor is not None:
                audience[keyword].add(visitor)
    reported = found.collect()
    rows = {(r.keyword_a, r.keyword_b): r for r in reported}
    assert len(rows) == len(reported) and all(a < b for a, b in rows)
    wanted = missed = 0
    for a, b in combinations(sorted(k for k in audience if audience[k]), 2):
        both, either = len(audience[a] & audience[b]), len(audience[a] | audience[b])
        row = rows.pop((a, b), None)
        wanted += both >= 0.3 * either
        missed += both >= 0.3 * either and row is None
        if row:
            assert both >= 0.1 * either and abs(row.overlap - both / either) <= 0.05
            assert abs(row.shared - both) <= max(1, 0.05 * either)
    assert not rows and missed <= 0.05 * wanted
    return wanted


@pytest.mark.parametrize("name", ["small", "odd"])
def test_overlaps_of_the_log(spark, small_folder, odd_folder, name):
    folder = small_folder if name == "small" else odd_folder
    bids = jobs.bid_log_archive(spark, folder).select("tag_id", "visitor_id").collect()
    tags = {r.tag_id: r.keywords for r in jobs.load_tag_dictionary(spark, folder).collect()}
    assert check(jobs.keyword_audience_overlap(spark, folder), bids, tags) > 0


def test_large_audiences_days_and_repeated_records(spark, tmp_path):
    # made-up visitors: tag t reaches those from 6,000 t on, 30,000 in all, dealt over three days
    tags = {t: [f"k{t}", f"also k{t}"] for t in range(6)} | {6: ["k0", "wide"], 7: []}
    dictionary = spark.createDataFrame(list(tags.items()), "tag_id long, keywords array<string>")
    bids = spark.range(6 * 30_000).selectExpr(
        "id div 30000 as tag_id",
        "concat('v', id % 30000 + 6000 * (id div 30000)) as visitor_id",
        "date_add(date'2020-01-01', int(id % 3)) as day",
    )
    more = spark.createDataFrame(
        [(6, "v1", date(2020, 1, 2)), (6, None, date(2020, 1, 2)), (7, "v2", date(2020, 1, 2)), (9, "v3", date(2020, 1, 2))],
        bids.schema,
    )
    path = str(tmp_path / "audiences")
    for day in range(1, 4):
        add_audiences(bids.where(f"day = date'2020-01-0{day}'"), path)
    add_audiences(more.unionByName(bids.where("tag_id = 3")), path)
    everything = [(r.tag_id, r.visitor_id, r.day) for r in bids.unionByName(more).collect()]
    for first, last in ((None, None), (date(2020, 1, 2), None), (date(2020, 1, 2), date(2020, 1, 2))):
        rows = [(t, v) for t, v, d in everything if (not first or d >= first) and (not last or d <= last)]
        assert check(keyword_overlaps(*read_audiences(spark, path, first, last), dictionary), rows, tags) > 0
    nothing = read_audiences(spark, path, date(2021, 1, 1))
    assert keyword_overlaps(*nothing, dictionary).count() == 0
