"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts scores.

E-mail addresses, IP addresses, payment cards and international phone numbers are certain once
their form and checksum hold. Account numbers, social security numbers and phone numbers without a
country prefix are reported when their score is high enough: a pattern gives a first score, a valid
checksum or a telling word nearby raises it. Cards and phone numbers next to other digits, such as an
expiry date, have kinds of their own (``card_number``, ``phone_number``).
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone", "card_number", "phone_number")
CERTAIN = KINDS[:4]
REPORTED_FROM = 0.6
#: Characters before and after a span in which context words count.
NEARBY = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looks ahead only, so that a number is also found behind a code or number that seems to run into it.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
DIGIT = re.compile("[0-9]")
DIGITS = re.compile("[0-9]+")
#: How the digits of payment cards are grouped in print; a single group may also have 13 to 19 digits.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 4, 5), (6, 13)}
#: A date right after a phone number is no part of it.
DATE = re.compile(r"(?<![0-9])(?:[0-9]{4}([-.])[0-9]{2}\1[0-9]{2}|[0-9]{1,2}([-.])[0-9]{1,2}\2[0-9]{4})(?![0-9])")

CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security|taxpayer)\b", re.I),
    "local_phone": re.compile(
        r"\b(?:phone|call|tel|telephone|mobile|cell|fax|telefon|teléfono)\b", re.I
    ),
}

#: Length of an account number by country, from the public IBAN registry.
IBAN_LENGTHS = dict(
    AD=24, AE=23, AL=28, AT=20, AZ=28, BA=20, BE=16, BG=22, BH=22, BR=29, BY=28, CH=21, CR=22,
    CY=28, CZ=24, DE=22, DK=18, DO=28, EE=20, EG=29, ES=24, FI=18, FO=18, FR=27, GB=22, GE=22,
    GI=23, GL=18, GR=27, GT=28, HR=21, HU=28, IE=22, IL=23, IQ=23, IS=26, IT=27, JO=30, KW=30,
    KZ=20, LB=28, LC=32, LI=21, LT=20, LU=20, LV=21, LY=25, MC=27, MD=24, ME=22, MK=19, MR=27,
    MT=31, MU=30, NL=18, NO=15, PK=24, PL=28, PS=29, PT=25, QA=29, RO=24, RS=22, SA=24, SC=31,
    SE=24, SI=19, SK=24, SM=27, ST=25, SV=28, TL=23, TN=24, TR=26, UA=29, VA=22, VG=24, XK=20,
)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    doubled = [d * 2 - 9 * (d > 4) for d in values[1::2]]
    return (sum(values[::2]) + sum(doubled)) % 10 == 0


def iban_length(text: str) -> int:
    """How many characters of ``text`` are a valid account number (0: none)."""
    wanted, seen = IBAN_LENGTHS.get(text[:2], 0), 0
    for end, c in enumerate(text, 1):
        seen += c != " "
        if seen == wanted:
            number = text[:end].replace(" ", "")
            value = int("".join(str(int(c, 36)) for c in number[4:] + number[:4]))
            return end if value % 97 == 1 else 0
    return 0


def _emails(text: str) -> Iterator[Span]:
    """Look left from every @; unlike a search from the left, this is linear in long words."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield Span("email", start, found.end(), 1.0)
            free = found.end()
        else:
            free = max(free, start if start == at else free)
        at = text.find("@", max(free, at + 1))


def _certain(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(
            len(part.lstrip("0")) < 4 and int(
                part.lstrip("0") or 0
            ) < 256 for part in m[0].split(".")
        ):
            yield Span("ip", *m.span(), 1.0)
    for m in CARD.finditer(text):
        if _is_card(m[0]):
            yield Span("card", *m.span(), 1.0)
    for m in PHONE.finditer(text):
        if _is_phone(m[0]):
            yield Span("phone", *m.span(), 1.0)


def _is_card(run: str) -> bool:
    digits = run.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits)


def _is_phone(run: str) -> bool:
    return 9 <= len(DIGIT.findall(run)) <= 15


def _cards_in(run: str) -> Iterator[tuple[int, int]]:
    """Cards among the groups of digits in ``run``, leftmost first."""
    groups = [m.span() for m in DIGITS.finditer(run)]
    free = 0
    for i, (start, _) in enumerate(groups):
        sizes, digits = (), ""
        for a, b in groups[i:] if start >= free and run[start] in "3456" else ():
            sizes, digits = (*sizes, b - a), digits + run[a:b]
            if len(digits) > 19:
                break
            printed = sizes in CARD_GROUPS or len(sizes) == 1
            if len(digits) >= 13 and printed and luhn(digits):
                yield start, b
                free = b
                break


def _phone_in(run: str) -> int:
    """Where the phone number at the start of ``run`` ends (0: there is none)."""
    date = DATE.search(run)
    best = digits = 0
    for m in DIGITS.finditer(run, 0, date.start() if date else len(run)):
        digits += len(m[0])
        if digits > 15:
            break
        best = m.end() if digits >= 9 else best
    return best


def _likely(text: str) -> Iterator[Span]:
    def score(kind: str, start: int, end: int, first: float) -> float:
        around = text[max(0, start - NEARBY) : start] + " " + text[end : end + NEARBY]
        return first + 0.3 * bool(CONTEXT[kind].search(around))

    end = 0
    for m in IBAN.finditer(text):
        if m.start() >= end and (length := iban_length(m[1])):
            end = m.start() + length
            yield Span("iban", m.start(), end, score("iban", m.start(), end, 0.7))
    for m in CARD.finditer(text):
        if not _is_card(m[0]):
            for a, b in _cards_in(m[0]):
                yield Span("card_number", m.start() + a, m.start() + b, 0.8)
    for m in PHONE.finditer(text):
        if not _is_phone(m[0]) and (length := _phone_in(m[0])):
            yield Span("phone_number", m.start(), m.start() + length, 0.7)
    for kind, pattern, first in (("ssn", SSN, 0.4), ("local_phone", LOCAL_PHONE, 0.4)):
        for m in pattern.finditer(text):
            yield Span(kind, *m.span(), score(kind, *m.span(), first))


def find_spans(text: str) -> list[Span]:
    """Personal data in ``text`` by position; likely spans never overlap certain ones."""
    found = list(_emails(text)) if "@" in text else []
    if DIGIT.search(text):
        found += _certain(text)
        taken = sorted((s.start, s.end) for s in found)
        reach, ends = 0, []
        for _, end in taken:
            ends.append(reach := max(reach, end))
        starts = [start for start, _ in taken]
        for span in _likely(text):
            before = bisect_right(starts, span.end - 1)
            if span.score >= REPORTED_FROM and not (before and ends[before - 1] > span.start):
                found.append(span)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
SPANS_ARROW = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
    )
)


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id and spans (kind, start, end, score), in code points with the end left out, by
    start and then by kind. Null and empty texts have none. Repeated rows are all returned, an
    empty table gives an empty result, and other columns of ``docs`` play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [s._asdict() for s in find_spans(t.as_py() or "")] for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, SPANS_ARROW)], ["doc_id", "spans"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, f"doc_id long, spans {SPANS}")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts of the certain kinds, a digest of their spans, and all spans as text, per row."""

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    found = personal_data(docs)
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))

    def count(kind):
        found_here = F.filter("spans", lambda s: s["kind"] == kind)
        return F.size(found_here).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, CERTAIN), F.sha2(
            listed(certain), 256
        ).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def redact(text: str) -> str:
    """``text`` with every span replaced by its kind, such as ``<EMAIL>``."""
    out, at = [], 0
    for span in find_spans(text):
        if span.end > at:
            if span.start >= at:
                out += [text[at : span.start], f"<{span.kind.upper()}>"]
            at = span.end
    return "".join(out) + text[at:] if out else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with personal data in ``text`` replaced by its kind.

    ``n_chars`` follows the new text if there is such a column. Null texts stay null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if (text := t.as_py()) is None else redact(text) for t in batch.column("text")
            ]
            column = batch.schema.get_field_index("text")
            yield batch.set_column(
                column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type)
            )

    redacted = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        length = F.coalesce(
            F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", length)
    return redacted
