"""Vector codes against a plain search of all entries. All vectors here are made up for the tests."""

from collections import defaultdict

import numpy as np
import pytest

from tagtrail.llm import vector_codes

SCHEMA = "vec_id long, vector array<long>, label string, codes string"


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] is not None), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    cut = [[r[1][p * width : (p + 1) * width] for p in range(parts)] for r in rows]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for c in cut:
                groups[nearest(c[p], book)[1]].append(c[p])
            for i, group in groups.items():
                book[i] = [sum(x) // len(group) for x in zip(*group)]
    found = [[nearest(part, book) for part, book in zip(c, books)] for c in cut]
    return books, [(r[0], r[2], [i for _, i in f], sum(d for d, _ in f)) for r, f in zip(rows, found)]


@pytest.mark.parametrize("spread", [3, 90, 40_000_000])
def test_codes_equal_a_plain_search(spark, spread):
    rnd = np.random.default_rng(spread)
    rows = [
        (int(i), rnd.integers(-spread, spread + 1, 12).tolist(), rnd.choice(["a", "b", None]), "clash")
        for i in rnd.permutation(400)
    ]
    rows += [rows[0], rows[1], (1000, None, "a", None), (None, rows[5][1], "a", None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, books = vector_codes.compress_vectors(table, parts=4, entries=20, rounds=2)
    want_books, want = plain_codes(rows, 4, 20, 2)
    assert books.tolist() == want_books
    labels = defaultdict(int)
    for _, label, _, error in want:
        labels[label] += error
    got = [(r.vec_id, r.label, r.codes, r.error, r.label_error) for r in coded.collect()]
    assert sorted(got, key=str) == sorted(((*w, labels[w[1]]) for w in want), key=str)


def test_few_equal_and_odd_vectors(spark):
    rows = [(3, [1, -2], "x", None), (5, [1, -2], None, None), (9, [1, 2, 3], None, None), (4, None, None, None)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert books.tolist() == [[[1], [1]], [[-2], [-2]]]
    assert sorted((r.vec_id, r.codes, r.label_error) for r in coded.collect()) == [(3, [0, 0], 0), (5, [0, 0], 0)]
    empty, books = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame(rows[:1], SCHEMA), parts=3)


def test_hex_codes(spark):
    assert spark.range(1).select(vector_codes.hex_code(vector_codes.F.expr("array(0, 10, 63)"))).first()[0] == "000a3f"
