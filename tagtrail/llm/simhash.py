"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared in binary tries. A pair of trie nodes is traversed together: their
children are paired, each pair that goes apart costs one differing bit, and a pair whose bits
exceed the budget is dropped with everything below it.

The work is spread by cutting the tries. Of ``k + 1`` equal blocks of a fingerprint at least one is
the same in two fingerprints that differ in ``k`` bits. So there is one trie for every block, with
that block's bits on top, and below the top only the pair (node, node) can hold a match that the
block must find. Each such subtree is searched on its own. A subtree that holds very many
fingerprints is cut again: pairs of its lower nodes become separate pieces of work.

Each piece returns links that connect what it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.components import components
from tagtrail.llm.tables import keep

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one subtree that a task searches alone; larger ones are cut again.
SUBTREE = 2000
#: Bits by which a large subtree is cut.
CUT_BITS = 5
#: Node pairs that are expanded at once.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: bit by bit, what more than half of its shingles' hashes have."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    size = min(shingle, len(tokens))
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends + 1 - lengths)[: len(tokens) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            values = pa.array(np.array(prints, dtype="<u8").view("<i8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), values], ["doc_id", "text_key", "print"]
            )

    return run


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash) and ``print`` (the fingerprint, signed) of every row."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInArrow(_fingerprints(shingle), "doc_id long, text_key long, print long")


def _forest(pairs: tuple[np.ndarray, np.ndarray], label: np.ndarray) -> None:
    """Merge the groups of ``label`` that the pairs connect; the smallest member names a group."""
    a, b = pairs
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(shorter := label[label], label):
            label[:] = shorter
        if np.array_equal(before, label):
            return


def linked(values: np.ndarray, pieces: np.ndarray, across: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of ``values`` the position of the first value it is connected to in its piece.

    ``values`` (unsigned 64-bit) are distinct and sorted within each piece of work and ``pieces``
    numbers the pieces in rising order. Where ``across`` holds 0 a piece is one subtree, joined with
    itself. Elsewhere it consists of two subtrees and ``across`` tells them apart by 1 and 2; only
    pairs between the two are searched. The tries of all pieces are traversed together.
    """
    label = np.arange(len(values))
    edges = np.flatnonzero(np.diff(pieces, prepend=-1, append=-1))
    start, stop = edges[:-1], edges[1:]
    alone = across[start] == 0
    lo, hi = start[alone & (stop - start > 1)], stop[alone & (stop - start > 1)]
    stack = [(0, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    if not alone.all():
        lo, hi = start[~alone], stop[~alone]
        firsts = np.concatenate([[0], np.cumsum(across == 1)])
        mid = lo + firsts[hi] - firsts[lo]
        both = (mid > lo) & (mid < hi)
        lo, mid, hi = lo[both], mid[both], hi[both]
        stack.append((0, lo, mid, mid, hi, np.zeros(len(lo), np.int8)))
    zeros: dict[int, np.ndarray] = {}
    while stack:
        level, lo, hi, lo2, hi2, bits = stack.pop()
        if len(lo) > FRONTIER:
            half = len(lo) // 2
            parts = (lo, hi, lo2, hi2, bits)
            stack += [(level, *(x[:half] for x in parts)), (level, *(x[half:] for x in parts))]
            continue
        leaf = (hi - lo == 1) & (hi2 - lo2 == 1)
        apart = leaf & (lo != lo2)
        if apart.any():
            a, b = lo[apart], lo2[apart]
            near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
            if near.any():
                _forest((a[near], b[near]), label)
        lo, hi, lo2, hi2, bits = (x[~leaf] for x in (lo, hi, lo2, hi2, bits))
        if level == 64 or not len(lo):
            continue
        if level not in zeros:
            zero = (values >> np.uint64(63 - level)) & np.uint64(1) == 0
            zeros[level] = np.concatenate([[0], np.cumsum(zero)])
        z = zeros[level]
        mid, mid2 = lo + z[hi] - z[lo], lo2 + z[hi2] - z[lo2]
        same = lo == lo2
        other = ~same
        parts = [
            (lo, mid, lo2, mid2, bits),
            (mid, hi, mid2, hi2, bits),
            (lo, mid, mid2, hi2, bits + 1),
            (mid[other], hi[other], lo2[other], mid2[other], bits[other] + 1),
        ]
        nodes = [np.concatenate(x) for x in zip(*parts)]
        lo, hi, lo2, hi2, bits = nodes
        live = (hi > lo) & (hi2 > lo2) & (bits <= max_bits) & ~((lo == lo2) & (hi - lo == 1))
        stack.append((level + 1, *(x[live] for x in nodes)))
    return label


PIECE = ("block", "top", "pair")


def _links(max_bits: int):
    """Search sorted pieces of work as they stream in; a piece never lies in two searches."""

    def keys(rows: pa.Table) -> np.ndarray:
        return np.stack([rows.column(c).to_numpy().astype(np.int64) for c in PIECE])

    def search(rows: pa.Table) -> pa.RecordBatch:
        prints = rows.column("print").to_numpy()
        turned = np.ascontiguousarray(rows.column("turned").to_numpy()).view(np.uint64)
        key = keys(rows)
        pieces = np.cumsum((np.diff(key, axis=1, prepend=key[:, :1]) != 0).any(axis=0))
        label = linked(turned, pieces, rows.column("side").to_numpy(), max_bits)
        found = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[found]), pa.array(prints[label[found]])], ["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < FRONTIER // 8:
                continue
            rows = pa.Table.from_batches(held)
            key = keys(rows)
            last_piece = int(np.argmax((key == key[:, -1:]).all(axis=0)))
            if last_piece:
                yield search(rows.slice(0, last_piece))
                held = rows.slice(last_piece).to_batches()
        if sum(b.num_rows for b in held):
            yield search(pa.Table.from_batches(held))

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (``print``) near each other."""
    blocks = max_bits + 1
    width = 64 // blocks
    turned = F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                (
                    F.shiftleft("print", i * width).bitwiseOR(F.shiftrightunsigned("print", 64 - i * width))
                    if i
                    else F.col("print")
                ).alias("turned"),
            )
            for i in range(blocks)
        ]
    )
    nodes = prints.select("print", F.explode(turned).alias("t")).select(
        "print", "t.*", F.shiftrightunsigned("t.turned", 64 - width).alias("top")
    )
    nodes = keep(nodes, "trie-nodes")
    large = keep(
        nodes.groupBy("block", "top").count().where(F.col("count") > SUBTREE).select("block", "top", F.lit(True).alias("large")),
        "large-subtrees",
    )
    cuts = 1 << CUT_BITS
    cut = F.shiftrightunsigned("turned", 64 - width - CUT_BITS).bitwiseAND(F.lit(cuts - 1))
    # the pairs of lower nodes that a fingerprint of lower node n takes part in, and on which side
    partners = F.array(
        *[
            F.array(
                *[
                    F.struct(
                        F.lit(min(n, m) * cuts + max(n, m)).alias("pair"),
                        F.lit(0 if n == m else 1 if n < m else 2).alias("side"),
                    )
                    for m in range(cuts)
                    if (n ^ m).bit_count() <= max_bits
                ]
            )
            for n in range(cuts)
        ]
    )
    whole = F.array(F.struct(F.lit(-1).alias("pair"), F.lit(0).alias("side")))
    part = F.when(F.col("large"), partners[cut.cast("int")]).otherwise(whole)
    return (
        nodes.join(large, ["block", "top"], "left")
        .select("print", "block", "top", "turned", F.explode(part).alias("part"))
        .select("print", "block", "top", "turned", "part.*")
        .repartition(*PIECE)
        .sortWithinPartitions(*PIECE, F.col("turned").bitwiseXOR(F.lit(-(2**63))))
        .mapInArrow(_links(max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that can be
    reached over fingerprints that differ in at most ``max_bits`` bits. Null and blank texts have
    the fingerprint 0 and link like any other; a text with fewer words than a shingle is one
    shingle. Repeated rows are all returned; a row without doc_id gets the component of its
    fingerprint, null if nothing there has an id. An empty table gives an empty result.
    """
    prints = keep(fingerprints(docs, shingle), "fingerprints")
    return _with_components(prints, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _with_components(prints: DataFrame, max_bits: int) -> DataFrame:
    distinct = keep(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    rooted = keep(rooted, "rooted-prints")
    least = keep(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    named = keep(rooted.join(least, "root").select("print", "component_id"), "print-components")
    return prints.join(named, "print")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their component, with all their columns.

    Rows that share that doc_id are copies as well: one of them stays. Rows without doc_id stay
    where no document of their component has one.
    """
    prints = keep(fingerprints(docs, shingle), "fingerprints")
    found = _with_components(prints, max_bits)
    chosen = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    several = F.col("doc_id").isNotNull() & (F.count(F.lit(1)) > 1)
    # rows without doc_id are told apart by their text
    text_key = F.when(F.col("doc_id").isNull(), F.col("text_key")).alias("text_key")
    chosen = keep(chosen.groupBy("doc_id", text_key).agg(several.alias("several")), "chosen-documents")
    ident = F.col("doc_id").cast("long")
    rows = docs.select(
        F.struct("*").alias("_row"), ident.alias("_id"), F.when(ident.isNull(), F.xxhash64("text")).alias("_key")
    )
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & F.col("_key").eqNullSafe(F.col("text_key"))
    # the choices grow with the corpus: at every size they are dealt out with the texts, which are
    # shuffled once for both joins and never sorted
    choices = chosen.hint("shuffle_hash")
    single = rows.join(choices.where("not several"), same, "left_semi")
    repeated = rows.join(choices.where("several"), same, "left_semi").dropDuplicates(["_id"])
    return single.unionByName(repeated).select("_row.*")
