"""Language-model scores from a weighted backoff automaton.

The model is an n-gram model. Every n-gram seen in the training documents is an arc from the state of
its context; its probability mixes the n-gram's own count with the probability that the next shorter
context gives: ``(c(hw) + weight * p(w | shorter)) / (c(h) + weight)``. A word without an arc follows the
state's failure arc to the shorter context, at the price of ``weight / (c(h) + weight)``. These values
add up to 1 over the vocabulary and one class of unknown words.

A text is scored in one pass from left to right that carries the state and adds up logarithms.

The counts cover all training documents, however many n-grams there are: no task holds the whole model.
Each block of documents asks for the counts of its own n-grams, which are summed over all blocks in
shards, and builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.blocks import expand, pack, shard_count, shard_edges, squeeze, text_bytes, unpack
from tagtrail.llm.tables import keep

#: Weight of the shorter context for n-grams of two words, three words and so on.
WEIGHTS = (1000.0, 20.0)
HELD_OUT = (5, 1)
#: Single words are told apart by 61 bits of their hash, from this key on; longer n-grams, of which
#: there are many more, by the number of bits that counts the bytes of the corpus and a few to spare.
#: Whatever the size, only about one longer n-gram in 260,000 shares its count with another.
WORDS_FROM = np.uint64(7 << 61)
SPARE_BITS = 18
SEED = 42
START, END = b" start", b" end"


class Grams:
    """Words of a block in one row, with the distinct n-grams that end at each of them.

    N-grams of two words and more are hashed to ``bits`` bits.
    """

    def __init__(self, texts: list[str | None], order: int, bits: int):
        number: dict[bytes, int] = {START: 0, END: 1}
        words: list[int] = []
        lengths = []
        for text in texts:
            tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
            words.append(0)
            words += [number.setdefault(w, len(number)) for w in tokens]
            words.append(1)
            lengths.append(len(tokens) + 2)
        words = np.array(words, np.int64)
        self.docs = np.repeat(np.arange(len(texts)), lengths)
        starts = np.cumsum([0, *lengths[:-1]]) if lengths else np.zeros(0, np.int64)
        self.offset = np.arange(len(words)) - np.repeat(starts, lengths)
        hashed = np.array([xxhash.xxh64_intdigest(w, SEED) for w in number], np.uint64)
        single = hashed[words]
        eighth, mask = np.uint64(3), ~np.uint64((1 << (64 - bits)) - 1)
        keys, whole = [np.where(words == 0, SEED, WORDS_FROM | (single >> eighth))], single
        for _ in range(1, order):
            before = np.concatenate([[np.uint64(0)], whole[:-1]])
            whole = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + single
            whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
            whole ^= whole >> np.uint64(29)
            keys.append((whole - (whole >> eighth)) & mask)
        valid = [self.offset >= n for n in range(order)]
        flat = np.concatenate([k[v] for k, v in zip(keys, valid)])
        self.distinct, inverse = np.unique(flat, return_inverse=True)
        # the distinct n-gram of each length at each position, -1 before the text has that many words
        self.at, done = [], 0
        for v in valid:
            gram = np.full(len(words), -1)
            gram[v] = inverse[done : done + v.sum()]
            self.at.append(gram)
            done += v.sum()

    def counts(self, docs: np.ndarray) -> np.ndarray:
        """How often each distinct n-gram occurs in the documents marked in ``docs``."""
        chosen = docs[self.docs]
        out = np.zeros(len(self.distinct), np.int64)
        for gram in self.at:
            out += np.bincount(gram[chosen & (gram >= 0)], minlength=len(out))
        return out


def automaton_scores(
    grams: Grams, counts: np.ndarray, total: int, known: int, weights
) -> np.ndarray:
    """Log10 probability of each document of the block.

    A state is a context of up to ``len(weights)`` words. ``arcs[n]`` has, for each word of the block,
    the arc that reads it in the state of the n words before it, NaN if the model has none;
    ``failures[n]`` has the price of leaving that state for the context that is one word shorter.
    Every word can be read in the empty context.
    """
    chance = (counts[grams.at[0]] + 0.5) / (total + 0.5 * (known + 1))
    arcs, failures = [np.log10(chance).tolist()], [[]]
    for n, weight in enumerate(weights, 1):
        gram, context = grams.at[n], np.concatenate([[-1], grams.at[n - 1][:-1]])
        own = np.where(gram >= 0, counts[gram], 0)
        seen = np.where(gram >= 0, counts[context], 0)
        chance = np.where(gram >= 0, (own + weight * chance) / (seen + weight), chance)
        arcs.append(np.where(own > 0, np.log10(chance), np.nan).tolist())
        failures.append(np.log10(weight / (seen + weight)).tolist())
    longest, scores = len(weights), []
    state, score = 0, 0.0
    for i, offset in enumerate(grams.offset.tolist()):
        if not offset:
            scores.append(score)
            state, score = 1, 0.0
            continue
        while (arc := arcs[state][i]) != arc:
            score += failures[state][i]
            state -= 1
        score += arc
        state = state + 1 if state < longest else longest
    return np.array([*scores[1:], score])


def score_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, held_out: tuple[int, int] = HELD_OUT
) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id``, ``text``).

    The model learns from the rows whose CRC-32 of the doc_id, written as text, leaves another
    remainder than ``held_out[1]`` when divided by ``held_out[0]`` (a null id counts as ''). Returns
    doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (single words only) and score. Null and blank texts consist of the end alone. Repeated
    rows are counted and returned each, an empty table gives an empty result, and other columns play
    no part.
    """
    order = len(weights) + 1
    bucket = F.crc32(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    ) % held_out[0]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        (bucket == held_out[1]).alias("held_out"),
    )
    blocks = pack(rows, "language-model-blocks")
    size = text_bytes(blocks)
    shards, bits = shard_count(size), min(64, size.bit_length() + SPARE_BITS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                table = unpack(data.as_py())
                grams = Grams(table["text"].to_pylist(), order, bits)
                counts = grams.counts(~table["held_out"].to_numpy())
                edges = shard_edges(grams.distinct, shards, 64)
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([i for i, _, _ in parts], pa.int32()),
                        "block": pa.array([block] * len(parts), pa.int64()),
                        "keys": [squeeze(np.diff(grams.distinct[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                        "counts": [squeeze(counts[a:b].astype("<u4")) for _, a, b in parts],
                    }
                )

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(expand(k.as_py(), "<u8"), dtype=np.uint64) for k in asked["keys"]]
        distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([expand(c.as_py(), "<u4") for c in asked["counts"]])
        sums = np.bincount(inverse, counts, len(distinct)).astype("<i8")
        words = sums[distinct >= WORDS_FROM]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        answers = [squeeze(sums[part]) for part in np.split(inverse, ends)]
        size = len(answers)
        return pa.table(
            {
                "shard": asked["shard"],
                "block": asked["block"],
                "counts": pa.array(answers, pa.binary()),
                "tokens": pa.array([int(words.sum())] + [0] * (size - 1), pa.int64()),
                "known": pa.array([int((words > 0).sum())] + [0] * (size - 1), pa.int64()),
            }
        )

    asked = blocks.select("block", "data").mapInArrow(
        ask, "shard int, block long, keys binary, counts binary"
    )
    answers = keep(
        asked.groupBy("shard").applyInArrow(
            answer, "shard int, block long, counts binary, tokens long, known long"
        ),
        "language-model-counts",
    )
    total, known = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("known")).first())

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        names = ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")
        table = unpack(block["data"][0].as_py())
        grams = Grams(table["text"].to_pylist(), order, bits)
        told = told.sort_by("shard")
        counts = np.concatenate([expand(c.as_py(), "<i8") for c in told["counts"]])
        token = grams.offset > 0
        seen = counts[grams.at[0]][token]
        n, docs = table.num_rows, grams.docs[token]
        single = np.log10((seen + 0.5) / (total + 0.5 * (known + 1)))
        values = (
            table["doc_id"],
            table["held_out"],
            np.bincount(docs, minlength=n),
            np.bincount(docs, seen > 0, n).astype(np.int64),
            np.bincount(docs, single, n),
            automaton_scores(grams, counts, total, known, weights),
        )
        return pa.table(dict(zip(names, values)))

    scored = (
        blocks.select("block", "data")
        .groupBy("block")
        .cogroup(answers.select("block", "shard", "counts").groupBy("block"))
        .applyInArrow(
            score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
        )
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
