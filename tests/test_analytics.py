"""Sketches, components, near-duplicates, sampling and the attendance model, each checked
against an exact brute-force computation or held-out data."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from tagtrail import jobs
from tagtrail.operators import model
from tagtrail.operators.graph import keyword_components
from tagtrail.operators.similarity import near_duplicate_listings
from tagtrail.sources.tables import PAST_EVENTS_SCHEMA, Inputs


def _enriched(spark, folder):
    return jobs.enrich_logs(spark, folder).collect()


def test_approx_distinct_keywords_within_ten_percent(spark, odd_folder):
    exact = {(r.day, r.city): len(r.keywords) for r in jobs.keywords_by_day_city(spark, odd_folder).collect()}
    est = {(r.day, r.city): r.est_keywords for r in jobs.approx_distinct_keywords_by_day_city(spark, odd_folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert (est[key] == 0) if n == 0 else abs(est[key] - n) <= 0.1 * n


def test_approx_top_keywords_bounds(spark, odd_folder):
    rows = _enriched(spark, odd_folder)
    n = len(rows)
    counts = Counter(k for r in rows if r.keywords for k in set(r.keywords))
    got = {r.keyword: r.est_records for r in jobs.approx_top_keywords(spark, odd_folder).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_description_length_quantiles_rank_error(spark, odd_folder):
    entries = jobs.load_event_pages(spark, odd_folder).select(
        F.coalesce("city", F.lit("undefined")).alias("city"),
        F.size(F.array_remove(F.split(F.coalesce("description", F.lit("")), r"[ \t\n\x0B\f\r]+"), "")).alias("n"),
    ).collect()
    by_city = {}
    for r in entries:
        by_city.setdefault(r.city, []).append(r.n)
    for r in jobs.approx_description_length_quantiles(spark, odd_folder).collect():
        lengths = sorted(by_city[r.city])
        assert r.entries == len(lengths)
        slack = max(1, 0.01 * len(lengths))
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and min(abs(rank - q * len(lengths)) for rank in ranks) <= slack + 1


def test_sample_is_seeded_and_near_one_percent(spark, odd_folder):
    n = len(_enriched(spark, odd_folder))
    first = sorted(map(tuple, jobs.sample_log_records(spark, odd_folder).collect()), key=str)
    again = sorted(map(tuple, jobs.sample_log_records(spark, odd_folder).collect()), key=str)
    assert first == again
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def _union_find_components(lists):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for kws in lists:
        for k in kws:
            find(k)
        for a, b in zip(kws, kws[1:]):
            parent[find(a)] = find(b)
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_keyword_components_match_union_find(spark, small_folder):
    tags = jobs.load_tag_dictionary(spark, small_folder)
    want = _union_find_components([r.keywords for r in tags.collect()])
    got = {r.keyword: (r.component, r.size) for r in keyword_components(tags).collect()}
    assert got == want


def test_keyword_components_follow_long_chains(spark):
    chain = [[f"k{i:03d}", f"k{i + 1:03d}"] for i in range(60)] + [["solo"], ["b", "a"], []]
    tags = spark.createDataFrame([(i, kws) for i, kws in enumerate(chain)], "tag_id bigint, keywords array<string>")
    got = {r.keyword: (r.component, r.size) for r in keyword_components(tags).collect()}
    assert got == _union_find_components(chain)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_brute_force(spark):
    # Made-up descriptions: a base text, a near copy with one extra word, an exact copy,
    # an unrelated text and a short one that is ignored.
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    rows = [("a", base), ("b", base + " extra"), ("c", base), ("d", "one two three four five six seven"),
            ("e", "tiny text"), ("f", base.upper())]
    listings = spark.createDataFrame(rows, "id string, description string")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_listings(listings).collect()}
    sets = {i: set(d.lower().split()) for i, d in rows if len(set(d.lower().split())) >= 5}
    ids = sorted(sets)
    want = {(x, y): _jaccard(sets[x], sets[y]) for i, x in enumerate(ids) for y in ids[i + 1:]
            if _jaccard(sets[x], sets[y]) >= 0.8}
    assert got.keys() == want.keys()
    for pair, sim in got.items():
        assert abs(sim - want[pair]) < 1e-12


def test_near_duplicates_recall_on_catalog(spark, small_folder):
    catalog = jobs.event_catalog_upsert(spark, small_folder).collect()
    sets = {}
    for r in catalog:
        words = set((r.description or "").lower().split())
        if len(words) >= 5:
            sets[r.id] = words
    ids = sorted(sets)
    high = {(x, y) for i, x in enumerate(ids) for y in ids[i + 1:] if _jaccard(sets[x], sets[y]) >= 0.9}
    got = {(r.id_a, r.id_b): r.similarity for r in jobs.near_duplicate_listings(spark, small_folder).collect()}
    assert len(high & got.keys()) >= 0.9 * len(high)
    assert all(abs(_jaccard(sets[a], sets[b]) - s) < 1e-12 and s >= 0.7 for (a, b), s in got.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attendance_is_predicted_better_than_by_the_median(spark, folder):
    rows = Inputs(spark, f"{DATA_ROOT}/{folder}").past_events.where("attendance >= 0").collect()
    predicted = {r.event_id: r.predicted for r in jobs.attendance_model(spark, f"{DATA_ROOT}/{folder}").collect()}
    assert predicted.keys() == {r.event_id for r in rows}
    assert all(0 <= p < math.inf for p in predicted.values())
    middle = statistics.median(r.attendance for r in rows)

    def error(guess):
        return statistics.mean(abs(math.log1p(guess(r)) - math.log1p(r.attendance)) for r in rows)

    assert error(lambda r: predicted[r.event_id]) <= 0.8 * error(lambda r: middle)


def test_keywords_draw_what_their_listings_promise(spark):
    # made-up past events: festivals draw ten times as many people
    words = ["festival", "meeting"]
    past = [(i, f"A {words[i % 2]}", None, " York" if i % 3 else None, None, 10 ** (2 - i % 2)) for i in range(60)]
    past += [(100, "festival", None, None, None, None), (101, "festival", None, None, None, -5)]
    events = model.training_events(spark.createDataFrame(past, PAST_EVENTS_SCHEMA))
    listings = spark.createDataFrame(
        [("a", "Festival!", None, "york", None), ("b", None, "one meeting", None, None)],
        "id string, name string, description string, city string, day date",
    )
    keywords = spark.createDataFrame([("Festival",), ("meeting",), ("boat",)], "keyword string")
    draw = {r.keyword: (r.listings, r.draw) for r in model.keyword_draw(keywords, model.predict_listings(events, listings)).collect()}
    assert draw["boat"] == (0, None)
    assert draw["Festival"][1] > 3 * draw["meeting"][1] > 0
    nothing = model.training_events(spark.createDataFrame([], PAST_EVENTS_SCHEMA))
    assert model.predict_past_events(nothing).count() == 0
