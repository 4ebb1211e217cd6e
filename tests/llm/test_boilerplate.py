"""Lines that a host repeats, against a plain count. All texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tagtrail.llm import quality

SCHEMA = "doc_id long, text string, source string, host string, cleaned string"


def normal(line):
    line = re.sub("[0-9]+", "0", re.sub(r"[ \t\x0b\f\r]+", " ", line.lower()))
    return line


def plain(rows, rules=quality.QualityRules()):
    """What the rules do to each row: whether its text is depleted, and the text that is left."""

    def lines(text):
        parts = [normal(x) for x in (text or "").split("\n")]
        # a space beside a line break belongs to the break
        return [x[(i > 0 and x[:1] == " ") :].removesuffix(" " if i < len(parts) - 1 else "") for i, x in enumerate(parts)]

    texts, holders = defaultdict(set), defaultdict(set)
    for _, text, host, *_ in rows:
        for line in set(lines(text)) - {"", " "}:
            texts[host].add(text)
            holders[host, line].add(text)

    def common(host, line):
        n = len(holders.get((host, line), ()))
        few = n >= rules.few_line_documents and n >= rules.line_share * len(texts[host])
        return n >= rules.line_documents or few

    for row in rows:
        text, host = row[1:3]
        distinct = set(lines(text)) - {"", " "}
        left = sum(len(x) for x in distinct if not common(host, x))
        depleted = left < rules.left_share * sum(map(len, distinct))
        kept = [a for a, b in zip((text or "").split("\n"), lines(text)) if not common(host, b)]
        yield row, depleted, None if text is None else "\n".join(kept)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)

    def prose(n):
        return " ".join("".join(rnd.choices("aeioubcdÄß", k=rnd.randint(3, 9))) for _ in range(n))

    shared = [prose(rnd.randint(1, 12)) for _ in range(12)] + ["Page 7 of 20", "All  rights\treserved", " "]
    rows = []
    for i in range(400):
        parts = rnd.choices(shared, k=rnd.randint(0, 6)) + [prose(rnd.randint(1, 25)) for _ in range(rnd.randint(0, 2))]
        rnd.shuffle(parts)
        text = rnd.choice(["\n", "\n", " \n", "\n\n ", "\r\n"]).join(parts).replace("7", str(i))
        rows.append((i, text.upper() if i % 9 == 0 else text, rnd.choice(["large"] * 9 + ["small", None]), "x", None))
    return rows + rows[:5] + [(900, None, "large", None, None), (901, "", None, None, "y"), (None, rows[7][1], "other", None, None)]


def test_verdict_equals_a_plain_count(spark, rows):
    report = quality.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()
    failed = {r.doc_id: r.base_failed for r in report}
    want = Counter((row[0], not failed[row[0]] and not depleted) for row, depleted, _ in plain(rows))
    assert Counter((r.doc_id, r.kept) for r in report) == want
    assert sum(not r.kept and not r.base_failed for r in report) > 5 and any(r.kept for r in report)


def test_boilerplate_lines_are_taken_out(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = quality.remove_boilerplate(docs)
    assert cleaned.columns == docs.columns
    want = [(row[0], left, *row[2:]) for row, _, left in plain(rows)]
    assert Counter(map(tuple, cleaned.collect())) == Counter(want)
    assert sum(a[1] != b[1] for a, b in zip(rows, want)) > 50
    assert quality.remove_boilerplate(docs.where("false")).count() == 0
