"""Corpus operators against plain Python versions. All texts here are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tagtrail.llm import (
    byte_bpe,
    html_text,
    language_model,
    licenses,
    mixing,
    personal_data,
    quality,
    repeated_passages,
    simhash,
    topk,
)

WORD = r"[^\x20\x09-\x0D]+"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_rows():
    """Copies, near copies, shared passages, repeated lines, blanks, nulls and one long text."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("aeorstnéß", k=rnd.randint(1, 8))) for _ in range(400)]

    def text(n):
        return " ".join(rnd.choices(vocabulary, k=n))

    passage, base = text(60), text(200)
    texts = [
        None, "", " \t\n", "one", "Two words", base, base, base.upper(), base + " end", text(9000)
    ]
    texts += [
        text(
            rnd.randint(5, 80)
        ) + "\n" + passage + "\n" + text(rnd.randint(0, 80)) for _ in range(30)
    ]
    texts += ["\n".join([text(6)] * 5) for _ in range(5)] + ["aaaa" * 300, "a b " * 200]
    rows = [(i * 3, t, f"s{i % 4}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[12], (None, base, "s1", None), (None, "no id", None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    schema = "doc_id long, text string, source string, size string"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(out, *columns):
    return Counter((r.doc_id, *(r[c] for c in columns)) for r in out.collect())


def test_quality_measures_match_plain_counts(docs, rows, nothing):
    def measures(text):
        tokens = re.findall(WORD, text or "")
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        windows = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 5)) if counts[w] > 1 else set()
        failed = len(tokens) < 10 or 100 * len(covered) > 20 * len(tokens)
        return len(tokens), sum(
            map(len, tokens)
        ), len(lines) - len(set(lines)), len(covered), failed

    out = quality.quality_report(docs)
    got = by_id(out, "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == Counter((r[0], *measures(r[1])) for r in rows)
    assert quality.quality_report(nothing).count() == 0


def test_lines_of_many_documents_of_a_host_deplete_them(spark):
    menu = "Home News Sports Weather Contact Imprint and many more pages here"
    rnd = random.Random(7)
    own = [" ".join("".join(rnd.choices("aeioubcd", k=8)) for _ in range(40)) for _ in range(60)]
    rows = [(i, f"{menu}\n{own[i]}", "host") for i in range(60)]
    rows += [(100 + i, f"{menu}\n{own[i][:8]}", "host") for i in range(3)]
    rows += [(200, menu, "other"), (201, menu, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good_documents(table).collect()}
    assert kept == {*range(60), 200, 201}
    assert {r.doc_id for r in quality.quality_report(table).where("kept").collect()} == kept


def test_template_pages_go_from_small_and_large_hosts(spark):
    # made-up hosts: documents of template lines only, beside documents with text of their own
    rnd = random.Random(8)
    template = [f"{x} line of the template that stands on many pages" for x in "abcdefgh"]

    def own():
        return " ".join("".join(rnd.choices("aeioubcd", k=8)) for _ in range(40))

    def only(i):
        return "\n".join(line for k, line in enumerate(template) if k != i)

    rows = [(i, only(i), "small") for i in range(8)] + [(10 + i, own(), "small") for i in range(4)]
    rows += [(100 + i, only(i % 8) + "\n" + "!" * (i // 8), "large") for i in range(40)]
    rows += [(1000 + i, own(), "large") for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good_documents(table).collect()}
    assert kept == {*range(10, 14), *range(1000, 2200)}


def test_copies_of_one_text_are_no_boilerplate(spark):
    text = " ".join(f"word{j}" for j in range(50))
    table = spark.createDataFrame(
        [(i, text, "host") for i in range(90)], "doc_id long, text string, source string"
    )
    assert quality.keep_good_documents(table).count() == 90


def test_mix_meets_targets_and_keeps_documents_whole(docs, rows, nothing):
    out = mixing.mix_report(docs).collect()
    assert Counter((r.doc_id, r.size) for r in out) == Counter(
        (r[0], len(re.findall(WORD, r[1] or ""))) for r in rows
    )
    assert all(r.copies in (0, 1, 2) and r.taken == r.copies * r.size for r in out)
    assert out == mixing.mix_report(docs).collect() or Counter(out) == Counter(
        mixing.mix_report(docs).collect()
    )
    assert mixing.mix_report(nothing).count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in out)


def test_targets_reshare_what_exceeds_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 70, None: 0}

    def reshared():
        weight = dict(zip(sizes, (3, 1, 2, 3, 1)))
        target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
        while left > 1e-9:
            free = [s for s in sizes if target[s] < 2 * sizes[s] - 1e-9]
            total, extra = sum(weight[s] for s in free), 0.0
            for s in free:
                target[s] += left * weight[s] / total
                extra += max(0.0, target[s] - 2 * sizes[s])
                target[s] = min(target[s], 2 * sizes[s])
            left = extra
        return target

    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(reshared())


def test_mix_of_equal_documents_is_close_and_unbiased(spark):
    table = spark.range(3000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'a', 'b') as source", "10L as size"
    )
    drawn = mixing.draw_copies(table)
    for r in drawn.groupBy("source", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken")
    ).collect():
        assert abs(r.taken - r.target) <= 20


def test_repeated_passages_match_a_search_of_every_string(docs, rows, nothing):
    texts = [((r[0] if r[0] is not None else 2**63 - 1), (r[1] or "").encode()) for r in rows]
    first = {}
    for i, t in sorted(texts):
        for k in range(len(t) - 49):
            first.setdefault(t[k : k + 50], i)

    def expected(i, t):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        return len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)

    out = repeated_passages.remove_repeated_passages(docs)
    got = Counter(
        (r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect()
    )
    assert got == Counter((r[0], *expected(*t)) for r, t in zip(rows, texts))
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_windows_around_a_common_phrase_are_dealt_out(docs):
    phrase, rnd = "as is, without warranty", random.Random(11)  # made-up texts around one phrase
    noise = ["".join(rnd.choices("abcdefgh", k=120)) for _ in range(400)]
    table = pa.table({"order": range(200), "text": [a + phrase + b for a, b in zip(noise[::2], noise[1::2])]})
    pieces = repeated_passages.Pieces(table)
    names, several, _ = pieces.distinct_names()
    assert several.any()
    pieces.settle(np.where(several, repeated_passages.FULL, repeated_passages.SINGLE))
    _, counts = np.unique(pieces.name, return_counts=True)
    assert len(pieces.name) >= 200 and counts.max() == 1

    def left(**how):
        out = repeated_passages.remove_repeated_passages(docs, **how)
        return by_id(out.withColumn("kept", F.sha2("kept", 256)), "n_removed", "n_spans", "kept")

    assert left(full_name=0) == left(full_name=500) == left()


def test_tokens_equal_those_of_the_published_encoder(docs, rows, nothing):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    theirs = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.encode_texts(docs, RANKS, decode=True)
    expected = Counter()
    for r in rows:
        ids = theirs.encode_ordinary(r[1] or "")
        expected[r[0], len(ids), struct.pack(f"<{len(ids)}I", *ids), (r[1] or "").encode()] += 1
    assert Counter(
        (r.doc_id, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in out.collect()
    ) == expected
    assert byte_bpe.encode_texts(nothing, RANKS).count() == 0

    coder, rnd = byte_bpe.ByteBpe(byte_bpe.read_ranks(RANKS)), random.Random(1)
    for _ in range(500):
        text = "".join(
            rnd.choices("ab '\t\n\x1c\x85\u00a0éſ٣½😀<|endoftext|>", k=rnd.randint(0, 40))
        )
        ids = theirs.encode_ordinary(text)
        assert coder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def certain_spans(text):
    def luhn(digits):
        return sum(
            sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        ) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(int(p) < 256 for p in m.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    found = [(m.start(), n, m.end(), kind) for n, (kind, (p, ok)) in enumerate(checks.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_certain_personal_data_equals_a_plain_search():
    rnd = random.Random(2)
    for _ in range(20_000):
        text = "".join(rnd.choices("aB1._%+-@@..  ()125", k=rnd.randint(0, 50)))
        assert [
            s[:3] for s in personal_data.find_spans(text) if s.kind in personal_data.CERTAIN
        ] == certain_spans(text)


def test_checksums_and_context_decide_on_likely_personal_data(spark):
    texts = {
        "pay to DE89 3704 0044 0532 0130 00 NOW": ["iban"],  # the usual example number
        "pay to DE88 3704 0044 0532 0130 00 NOW": [],
        "call me: (555) 123-4567": ["local_phone"],
        "part 555-123-4567 in the list": [],
        "my SSN is 123-45-6789": ["ssn"],
        "code 123-45-6789": [],
        "a@b.example, 4111 1111 1111 1111, 10.0.0.1": ["email", "card", "ip"],
    }
    for text, kinds in texts.items():
        assert [s.kind for s in personal_data.find_spans(text)] == kinds, text
    rows = spark.createDataFrame(
        [(1, "mail a@b.example now", 20), (2, None, None)], "doc_id long, text string, n_chars long"
    )
    redacted = personal_data.redact_documents(rows)
    assert redacted.columns == rows.columns
    assert sorted(map(tuple, redacted.collect())) == [(1, "mail <EMAIL> now", 16), (2, None, None)]


def test_neighbouring_account_numbers_are_all_found():
    # the usual example numbers, and made-up codes before them
    german, british = "DE89370400440532013000", "GB82WEST12345698765432"
    for text, numbers in {
        f"{german} {british}": [german, british],
        f"{british} {german} {british}": [british, german, british],
        f"AB12 {german}": [german],
        f"DE88370400440532013000 {british}": [british],
        f"XY99 AB12 {british} NOW": [british],
    }.items():
        spans = personal_data.find_spans(text)
        assert [text[s.start : s.end] for s in spans if s.kind == "iban"] == numbers, text


def test_personal_data_digest(docs, rows, nothing):
    out = personal_data.personal_data_digest(docs).collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    assert {r.base_sha256 for r in out} == {hashlib.sha256(b"").hexdigest()}
    assert personal_data.personal_data_digest(nothing).count() == 0


def test_simhash_components_match_all_pairs(docs, rows, nothing):
    def fingerprint(text):
        tokens = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [
            " ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))
        ] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    least = {
        g: min(
            (r[0] for r, x in zip(rows, group) if x == g and r[0] is not None), default=None
        ) for g in group
    }
    expected = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == expected
    assert simhash.near_duplicates(nothing).count() == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({i for i in least.values()})


@pytest.mark.parametrize("cut", [False, True])
def test_trie_join_finds_all_links(cut):
    rng = np.random.default_rng(3)
    near = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in rng.integers(0, 2**63, 40) for i, j in rng.integers(0, 63, (20, 2))]
    values = np.array(sorted(set(near)), np.uint64)
    side = (
        values >> np.uint64(62)
    ).astype(np.int64) + 1 if cut else np.zeros(len(values), np.int64)
    label = simhash.linked(values, np.zeros(len(values), np.int64), side, 3)
    group = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values) <= 3
    close &= (side[:, None] != side) | (not cut) | np.eye(len(values), dtype=bool)
    while True:
        lower = np.array([group[row].min() for row in close])
        if (lower == group).all():
            break
        group = lower
    assert (label == group).all()


def test_large_subtrees_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE", 3)
    rng = np.random.default_rng(4)
    values = sorted(
        {
            int(b) ^ (1 << int(i)) for b in rng.integers(
                0, 2**40, 30
            ) for i in rng.integers(0, 44, 12)
        }
    )
    links = simhash.near_links(
        spark.createDataFrame([(v,) for v in values], "print long")
    ).collect()
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for r in links:
        group[max(root(r.a), root(r.b))] = min(root(r.a), root(r.b))
    for a in values:
        assert all(root(a) == root(b) for b in values if (a ^ b).bit_count() <= 3)


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [
        (700, vectors[3]), (701, None), (702, [0.0] * 6), (703, [1.0, 2.0]), (704, [])
    ]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").select(
        F.col("id").alias("vec_id"), topk.whole_vector(F.col("embedding"), scale=1).alias("vector")
    )
    out = topk.top_k(table.where("vec_id % 50 = 0 or vec_id >= 700"), table, 10)
    usable = [(i, v) for i, v in rows if v]
    expected = set()
    for q, a in usable:
        if q % 50 == 0 or q >= 700:
            scores = sorted(
                (-int(np.dot(a, b)), i) for i, b in usable if i != q and len(a) == len(b)
            )
            expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in out.collect()} == expected
    assert topk.top_k(table.where("false"), table, 10).count() == 0


def test_vectors_with_gaps_take_no_part(spark):
    rows = [
        (1, [1.0, None]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [0.0009, -0.0001])
    ]
    table = spark.createDataFrame(rows, "id int, v array<float>").select(
        "id", topk.whole_vector(F.col("v")).alias("w")
    )
    assert {r.id: r.w for r in table.collect()} == {1: None, 2: None, 3: None, 4: [0, -1]}


def test_language_model_equals_a_plain_one(docs, rows, nothing):
    def tokens(text):
        return [
            "<s>", *re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"
        ]

    def held(i):
        return zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1

    counts = Counter()
    for i, text, *_ in rows:
        if not held(i):
            t = tokens(text)
            counts.update((*zip(t), *zip(t, t[1:]), *zip(t, t[1:], t[2:])))
    singles = {k: v for k, v in counts.items() if len(k) == 1 and k != ("<s>",)}
    total, known = sum(singles.values()), len(singles)

    def chance(*gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (known + 1))
        weight = (1000, 20)[len(gram) - 2]
        return (counts[gram] + weight * chance(*gram[1:])) / (counts[gram[:-1]] + weight)

    expected = Counter()
    for i, text, *_ in rows:
        t = tokens(text)
        base = sum(math.log10(chance(w)) for w in t[1:])
        score = sum(math.log10(chance(*t[max(0, n - 2) : n + 1])) for n in range(1, len(t)))
        seen = sum(counts[(w,)] > 0 for w in t[1:])
        expected[i, held(i), len(t) - 1, seen, total, round(base, 4), round(score, 4)] += 1
    out = language_model.score_documents(docs).collect()
    assert Counter((*r[:5], round(r.base_score, 4), round(r.score, 4)) for r in out) == expected
    assert language_model.score_documents(nothing).count() == 0


def test_page_text_leaves_furniture_out(spark):
    def page(n, body):
        return f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><header>Logo</header>
        <nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies</div><div class="wrap">
        <div class="post-{n} text">{
            body
        }<div class="ads">Buy!</div></div><ul class="comments"><li>I disagree at length with it all</ul>
        <aside>More</aside></div><form>Name</form><script>var a = "</p>";</script><footer>&copy; us</footer>"""

    body = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n  word.<p>Second<br>line<ul><li>a<li>b</ul>"
    rows = [(n, f"https://Host.example:80/{n}", page(n, body)) for n in range(3)]
    rows += [
        (3, "https://host.example/3", page(3, "<p>x")),
        (4, None, None),
        (5, "bad", ""),
        (6, "x://y", "<p>only text</b></div>"),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_pages(table).collect()}
    text = "Title & more First bold word. Second line a b"
    assert got == {n: (text, len(text)) for n in range(3)} | {
        3: ("x", 1), 4: ("", 0), 5: ("", 0), 6: ("only text", 9)
    }
    assert html_text.extract_pages(table.where("false")).count() == 0


def test_page_text_hides_no_part_of_an_article():
    # made-up pages
    long, lead = "Running text of the article. " * 40, "A lead of some length. " * 5
    bare = long.strip()

    def text(html):
        return html_text.main_text(html, html_text.page_vote(html))

    menu = "<nav><a href=/>Home</a></nav>"
    for html, expected in {
        f"{menu}<div class='content has-sidebar'><p>{long}</div><div class=sidebar>More</div>": bare,
        f"{menu}<form><div><p>{long}</div></form>": bare,
        f"<article><p>{long}<section id=related><h2 id=social>Work</h2><p>Others</section></article>": f"{bare} Work Others",
        f"<article><p>{long}<figure><figcaption>A cat</figcaption></figure></article>": f"{bare} A cat",
        f"<article><p>{long}<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</article>": f"{bare} So x=1.",
    }.items():
        assert text(html) == expected, html


def test_page_text_takes_in_what_stands_around_the_best_container():
    # made-up pages
    long, lead = "Running text of the article. " * 40, "A lead of some length. " * 5
    bare = long.strip()
    for html, expected in {
        f"<div class=post><div class=lead>{lead}</div><div class=text>{long}</div></div><p>End": f"{lead}{bare}",
        f"<article><h1>Title</h1><div><div class=text>{long}</div></div></article>": f"Title {bare}",
        f"<main><article><p>{long}</article><ul><li><a href=/a>{lead}</a></ul></main>": bare,
    }.items():
        assert html_text.main_text(html, html_text.page_vote(html)) == expected, html


def test_licenses_are_matched_and_inherited(spark):
    mit, gpl = "Released under the MIT License.", "licensed under the GNU General Public License, version 3"
    rows = [
        ("LICENSE", f"{mit}\nmore text"),
        ("a/main.py", "no notice"),
        ("a/b/COPYING.txt", f"This work is {gpl}."),
        ("a/b/c/x.py", None),
        ("a/b/c/y.py", f"code\n  # This file is {gpl}.  \ncode"),
        ("a/b/z.py", "All rights reserved."),
        ("licensed/q.py", "a licence to do nothing at all whatever it may be called"),
        (None, mit),
        (None, ""),
    ]
    out = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert Counter((r.path, r.license, r.found_in) for r in out) == Counter(
        [
            ("LICENSE", "MIT", "LICENSE"),
            ("a/main.py", "MIT", ""),
            ("a/b/COPYING.txt", "GPL-3.0", "a/b/COPYING.txt"),
            ("a/b/c/x.py", "GPL-3.0", "a/b"),
            ("a/b/c/y.py", "GPL-3.0", "a/b/c/y.py"),
            ("a/b/z.py", "proprietary", "a/b/z.py"),
            ("licensed/q.py", "MIT", ""),
            (None, "MIT", None),
            (None, None, None),
        ]
    )


def test_wrapped_license_notices_are_found(spark):
    # made-up files around the usual wording of the licences
    mit = """Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files, to deal
in the Software without restriction."""
    mpl = """/* This Source Code Form is subject to the terms of the
 * Mozilla Public
 * License, v. 2.0. If a copy of it was not distributed with this file, get one. */"""
    bsd = """# Copyright 2020 Some One. All rights reserved.
#
# Redistribution and use in source and
# binary forms, with or without modification,
# are permitted provided that the conditions are met"""
    gpl = """dnl it under the terms of the GNU General Public
dnl License as published by the Free Software
dnl Foundation, either version 3 of the License, or any later one"""
    long = "word " * 300 + "licensed under the Apache License, Version 2.0 " + "more " * 300
    rows = [
        ("a/LICENSE", mit, "MIT"),
        ("a/x.py", "code", "MIT"),
        ("b/x.js", mpl, "MPL-2.0"),
        ("c/x.sh", bsd, "BSD-3-Clause"),
        ("d/x.m4", gpl, "GPL-3.0"),
        ("e/x.txt", long, "Apache-2.0"),
        ("f/x.txt", "he held all rights to the city and some of its licences", None),
    ]
    table = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    got = {r.path: r.license for r in licenses.scan_licenses(table).collect()}
    assert got == {path: license for path, _, license in rows}
