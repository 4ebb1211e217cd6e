"""Passages that repeat across documents, removed everywhere but in the first document.

A byte goes when it lies in a 50-byte string that also starts in a document with a smaller id. Such
strings are found with suffix arrays: in suffix order equal strings stand together, and each group of
equal ones is compared with its smallest document id. How far two suffixes agree beyond 50 bytes does
not matter, so they are compared no further.

One suffix array over a whole corpus would not fit anywhere, and most strings occur once. So every
50-byte window is named by the smallest hash of the 16-byte strings in it. Equal windows have equal
names. Neighbouring windows mostly share their name and form one piece of text. Names that occur in a
single document are settled by counting; the pieces of the others are gathered by name, and each shard
builds the suffix array of its pieces.

Within a block of documents equal pieces are compared at once and only the first is sent on, so a
passage found in a third of all documents reaches its shard once per block. A common phrase has different
neighbours in every document, so its name may gather more text than a shard can sort. The windows of such
a name are dealt out by all their 50 bytes instead: equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.blocks import expand, pack, shard_count, shard_edges, squeeze, text_bytes, unpack
from tagtrail.llm.tables import keep

WINDOW = 50
GRAM = 16
NAME_BITS = 56
#: Shards that sort suffixes, for each shard that counts names; sorting is fastest below 2**21 bytes.
SORTING_SHARDS = 4
LAST_ID = 2**63 - 1
#: Bytes of text from which on the windows of one name are dealt out one by one.
FULL_NAME = 2 << 20
#: What is known of a name: it stands in one document, in several, or in several with too much text.
SINGLE, SEVERAL, FULL = range(3)


def window_names(data: np.ndarray) -> np.ndarray:
    """For each 50-byte window of ``data`` the smallest hash of the 16-byte strings in it."""
    hashed, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, size, 2**64))
        hashed = hashed[:-size] * factor + hashed[size:]
        size *= 2
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    wanted, size = WINDOW - GRAM + 1, 1
    while size < wanted:
        step = min(size, wanted - size)
        hashed = np.minimum(hashed[:-step], hashed[step:])
        size += step
    return hashed


def window_keys(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of all 50 bytes of the windows of ``data`` at ``start``."""
    hashed = np.zeros(len(start), np.uint64)
    for i in range(WINDOW):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + data[start + i] + np.uint64(1)
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed >> np.uint64(64 - NAME_BITS)


class Pieces:
    """The texts of a block as bytes, cut into pieces whose windows have one name."""

    def __init__(self, table: pa.Table):
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in table["text"].to_pylist()]
        self.data = b"".join(texts)
        self.ids = table["order"].to_numpy()
        self.lengths = np.array([len(t) for t in texts], np.int64)
        doc = np.repeat(np.arange(len(texts), dtype=np.int32), self.lengths)
        self.start = self.windows = self.doc = np.zeros(0, np.int64)
        self.name = np.zeros(0, np.uint64)
        if len(self.data) < WINDOW:
            return
        names = window_names(np.frombuffer(self.data, np.uint8))
        inside = doc[: len(names)] == doc[WINDOW - 1 :]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (names[1:] != names[:-1])
        self.start = np.flatnonzero(first)
        self.windows = np.bincount(np.cumsum(first)[inside] - 1, minlength=len(self.start))
        self.doc = doc[self.start]
        # the smallest of many hashes is small; multiplying spreads the names evenly again
        spread = names[self.start] * np.uint64(0xBF58476D1CE4E5B9)
        self.name = spread >> np.uint64(64 - NAME_BITS)

    def distinct_names(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The names in order, which of them stand in several documents of the block, and their bytes."""
        names, inverse = np.unique(self.name, return_inverse=True)
        ids = self.ids[self.doc]
        low, high = np.full(len(names), LAST_ID), np.full(len(names), -LAST_ID)
        np.minimum.at(low, inverse, ids)
        np.maximum.at(high, inverse, ids)
        sizes = np.bincount(inverse, self.windows + WINDOW - 1, len(names))
        return names, low < high, sizes.astype("<i8")

    def settle(self, known: np.ndarray) -> None:
        """Leave out names of one document, and make each window of a full name a piece of its own.

        ``known`` says for each distinct name what it is.
        """
        _, inverse = np.unique(self.name, return_inverse=True)
        state = known[inverse] if len(known) else np.zeros(len(self.name), np.int64)
        whole, full = np.flatnonzero(state == SEVERAL), np.flatnonzero(state == FULL)
        counts = self.windows[full]
        shift = self.start[full] - (np.cumsum(counts) - counts)
        start = np.arange(counts.sum()) + np.repeat(shift, counts)
        keys = window_keys(np.frombuffer(self.data, np.uint8), start)
        self.name = np.concatenate([self.name[whole], keys])
        self.start = np.concatenate([self.start[whole], start])
        self.windows = np.concatenate([self.windows[whole], np.ones(len(start), np.int64)])
        self.doc = np.concatenate([self.doc[whole], np.repeat(self.doc[full], counts)])

    def shared(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The settled pieces in order of name.

        Returns the pieces, for each the number of its text among the distinct texts, and for each of
        these the piece in the first document that has it.
        """
        chosen = np.lexsort((self.ids[self.doc], self.name))
        numbers: dict[bytes, int] = {}
        data, ends = self.data, self.start + self.windows + WINDOW - 1
        texts = [data[a:b] for a, b in zip(self.start[chosen].tolist(), ends[chosen].tolist())]
        number = np.array([numbers.setdefault(t, len(numbers)) for t in texts], np.int64)
        _, firsts = np.unique(number, return_index=True)
        return chosen, number, chosen[firsts]


def _ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``keys`` (of up to ``bits`` bits), equal ones by position, and the rank of each.

    Key and position are sorted as one number, which is several times faster, while they fit in one.
    """
    width = len(keys).bit_length()
    if bits + width <= 64:
        packed = np.sort(keys << np.uint64(width) | np.arange(len(keys), dtype=np.uint64))
        order = (packed & np.uint64((1 << width) - 1)).astype(np.int64)
        packed >>= np.uint64(width)
    else:
        order = np.argsort(keys, kind="stable")
        packed = keys[order]
    rank = np.zeros(len(keys), np.uint64)
    rank[order[1:]] = np.cumsum(packed[1:] != packed[:-1])
    return order, rank


def _suffix_groups(data: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the windows of ``data`` at ``position``, and the rank of each window.

    Ranks of short strings make those of strings twice as long, up to the 50 bytes that count.
    """
    words = data.astype(np.uint64)
    pairs = words[:-1] << np.uint64(8) | words[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    _, rank = _ranked(fours[:-1] << np.uint64(8) | words[4:], 40)
    size = 5
    while 2 * size < WINDOW:
        width = len(rank).bit_length()
        _, rank = _ranked(rank[:-size] << np.uint64(width) | rank[size:], 2 * width)
        size *= 2
    width = len(rank).bit_length()
    return _ranked(rank[position] << np.uint64(width) | rank[position + WINDOW - size], 2 * width)


def _window_positions(lengths: np.ndarray) -> np.ndarray:
    """Where the windows of texts of these lengths start, if the texts stand in one row."""
    windows = lengths - WINDOW + 1
    shift = np.cumsum(lengths) - lengths - (np.cumsum(windows) - windows)
    return np.arange(windows.sum()) + np.repeat(shift, windows)


def earlier_matches(texts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each 50-byte window of ``texts``, in order: does a text of a smaller owner have it too?"""
    by_owner = np.argsort(owners, kind="stable")
    numbers: dict[bytes, int] = {}
    number = np.empty(len(texts), np.int64)
    number[by_owner] = [numbers.setdefault(texts[i], len(numbers)) for i in by_owner.tolist()]
    _, first = np.unique(number[by_owner], return_index=True)
    # distinct texts stand in order of their smallest owner, and so do equal windows in suffix order
    owner = owners[by_owner[first]]
    lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
    windows = lengths - WINDOW + 1
    order, rank = _suffix_groups(
        np.frombuffer(b"".join(numbers), np.uint8), _window_positions(lengths)
    )
    of_window = np.repeat(owner, windows)
    group_start = np.flatnonzero(np.diff(rank[order].astype(np.int64), prepend=-1))
    earliest = of_window[order[group_start]]
    matched = earliest[rank.astype(np.int64)] < of_window
    counts = windows[number]
    shift = (np.cumsum(windows) - windows)[number] - (np.cumsum(counts) - counts)
    return np.repeat(owner[number] < owners, counts) | matched[
        np.arange(counts.sum()) + np.repeat(shift, counts)
    ]


def _name_answers(asked: pa.Table, full_name: int) -> pa.Table:
    """What the names of each block are in the whole corpus."""
    names = [np.cumsum(expand(x.as_py(), "<u8"), dtype=np.uint64) for x in asked["names"]]
    distinct, inverse = np.unique(np.concatenate(names), return_inverse=True)
    flags = np.concatenate([expand(x.as_py(), "u1") for x in asked["several"]])
    several = np.bincount(inverse, 1 + flags, len(distinct)) > 1
    sizes = np.concatenate([expand(x.as_py(), "<i8") for x in asked["sizes"]])
    full = np.bincount(inverse, sizes, len(distinct)) > full_name
    known = np.where(several, np.where(full, FULL, SEVERAL), SINGLE).astype("u1")
    ends = np.cumsum([len(x) for x in names])[:-1]
    answers = [squeeze(part) for part in np.split(known[inverse], ends)]
    return pa.table(
        {
            "block": asked["block"],
            "kind": pa.array([0] * len(answers), pa.int32()),
            "shard": asked["shard"],
            "data": answers,
        }
    )


def _match_answers(sent: pa.Table) -> pa.Table:
    """Which windows of the pieces of each block match a document with a smaller id."""
    texts, owners, windows = [], [], []
    for lengths, ids, data in zip(sent["lengths"], sent["ids"], sent["data"]):
        sizes = expand(lengths.as_py(), "<i8")
        ends = np.cumsum(sizes)
        whole = zstandard.decompress(data.as_py())
        texts += [whole[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        owners.append(expand(ids.as_py(), "<i8"))
        windows.append(int((sizes - WINDOW + 1).sum()))
    matched = earlier_matches(texts, np.concatenate(owners))
    answers = [squeeze(np.packbits(part)) for part in np.split(matched, np.cumsum(windows)[:-1])]
    return pa.table(
        {
            "block": sent["block"],
            "kind": pa.array([1] * len(answers), pa.int32()),
            "shard": sent["shard"],
            "data": answers,
        }
    )


def _told(answers: pa.Table, kind: int) -> list[bytes]:
    rows = answers.select(["kind", "shard", "data"]).to_pylist()
    return [r["data"] for r in sorted(rows, key=lambda r: r["shard"]) if r["kind"] == kind]


def _known(answers: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, "u1"), *(expand(x, "u1") for x in _told(answers, 0))])


ANSWER = "block long, kind int, shard int, data binary"


def remove_repeated_passages(docs: DataFrame, full_name: int = FULL_NAME) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``), as UTF-8 bytes.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (binary: a cut may fall
    into a character). Null and short texts stay as they are. Strings are judged on the input, never
    on what is left of it. Rows with the same doc_id do not count as earlier than each other, and a row
    without doc_id comes after all others. An empty table gives an empty result; other columns play
    no part. ``full_name`` only decides how the work is dealt out.
    """
    ids = F.col("doc_id").cast("long")
    blocks = pack(
        docs.select(
            ids.alias("doc_id"), F.coalesce(ids, F.lit(LAST_ID)).alias("order"), "text"
        ), "passage-blocks"
    )
    shards = shard_count(text_bytes(blocks))
    sorting = shards * SORTING_SHARDS

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                names, several, sizes = Pieces(unpack(data.as_py())).distinct_names()
                edges = shard_edges(names, shards, NAME_BITS)
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([i for i, _, _ in parts], pa.int32()),
                        "block": pa.array([block] * len(parts), pa.int64()),
                        "names": pa.array([squeeze(np.diff(names[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                        "several": pa.array(
                            [squeeze(several[a:b].astype("u1")) for _, a, b in parts], pa.binary()
                        ),
                        "sizes": pa.array([squeeze(sizes[a:b]) for _, a, b in parts], pa.binary()),
                    }
                )

    def send(block: pa.Table, answers: pa.Table) -> pa.Table:
        pieces = Pieces(unpack(block["data"][0].as_py()))
        pieces.settle(_known(answers))
        _, _, firsts = pieces.shared()
        edges = shard_edges(pieces.name[firsts], sorting, NAME_BITS)
        sizes = pieces.windows[firsts] + WINDOW - 1
        begin, owner = pieces.start[firsts], pieces.ids[pieces.doc[firsts]]
        rows = []
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                texts = [
                    pieces.data[s : s + n] for s, n in zip(begin[a:b].tolist(), sizes[a:b].tolist())
                ]
                rows.append(
                    {
                        "shard": i,
                        "block": block["block"][0].as_py(),
                        "lengths": squeeze(sizes[a:b].astype("<i8")),
                        "ids": squeeze(owner[a:b].astype("<i8")),
                        "data": zstandard.compress(b"".join(texts), 3),
                    }
                )
        kinds = [
            ("shard", pa.int32()),
            ("block", pa.int64()),
            *((c, pa.binary()) for c in ("lengths", "ids", "data")),
        ]
        return pa.Table.from_pylist(rows, pa.schema(kinds))

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        table = unpack(block["data"][0].as_py())
        pieces = Pieces(table)
        pieces.settle(_known(answers))
        chosen, number, firsts = pieces.shared()
        edge = np.zeros(len(pieces.data) + 1, np.int32)
        if len(chosen):
            owner = pieces.ids[pieces.doc]
            later = owner[chosen] > owner[firsts][number]
            begin = pieces.start[chosen[later]]
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + pieces.windows[chosen[later]] + WINDOW - 1, -1)
            counts = pieces.windows[firsts]
            edges = shard_edges(pieces.name[firsts], sorting, NAME_BITS)
            sums = [int(counts[a:b].sum()) for a, b in zip(edges, edges[1:]) if b > a]
            bits = [
                np.unpackbits(expand(x, "u1"), count=n) for x, n in zip(_told(answers, 1), sums)
            ]
            matched = np.concatenate(bits) > 0
            # every copy of a piece in its first document gets that piece's answer
            own = chosen[~later]
            at = (np.cumsum(counts) - counts)[number[~later]]
            sizes = pieces.windows[own]
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            begin = (
                np.repeat(pieces.start[own], sizes) + offset
            )[matched[np.repeat(at, sizes) + offset]]
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + WINDOW, -1)
        gone = np.cumsum(edge[:-1]) > 0
        data, ends = np.frombuffer(pieces.data, np.uint8), np.cumsum(pieces.lengths)
        removed, spans, kept = [], [], []
        for a, b in zip((ends - pieces.lengths).tolist(), ends.tolist()):
            part = gone[a:b]
            removed.append(int(part.sum()))
            spans.append(int(np.count_nonzero(part[1:] > part[:-1]) + (b > a and part[0])))
            kept.append(data[a:b][~part].tobytes() if removed[-1] else pieces.data[a:b])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pieces.lengths,
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    texts = blocks.select("block", "data").groupBy("block")
    asked = blocks.select("block", "data").mapInArrow(
        ask, "shard int, block long, names binary, several binary, sizes binary"
    )

    def answer(asked: pa.Table) -> pa.Table:
        return _name_answers(asked, full_name)

    named = keep(asked.groupBy("shard").applyInArrow(answer, ANSWER), "passage-names")
    sent = texts.cogroup(named.groupBy("block")).applyInArrow(
        send, "shard int, block long, lengths binary, ids binary, data binary"
    )
    matched = keep(sent.groupBy("shard").applyInArrow(_match_answers, ANSWER), "passage-matches")
    answers = named.unionByName(matched).groupBy("block")
    return texts.cogroup(answers).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
