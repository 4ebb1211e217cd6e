"""Byte-level BPE encoding and decoding with a published vocabulary of byte ranks.

The vocabulary is turned into a sentencepiece BPE model without any training: every token becomes a
piece whose characters stand for its bytes, and its score is its negative rank, so the merge of the
lowest rank always comes first. The model's normalisation is the identity. A text is cut into
pre-tokens by the vocabulary's split pattern and each pre-token is encoded alone; decoding maps the
ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

#: How the texts are cut for the 50k vocabulary of byte ranks. White space is the Unicode property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pre-tokens whose ids a worker remembers, and how long they may be.
REMEMBERED, REMEMBERED_CHARS = 200_000, 40
ROWS_AT_ONCE = 500

# Field numbers and values of sentencepiece's published model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TYPE_NORMAL, TYPE_UNKNOWN = 1, 2
MODEL_TYPE, MODEL_BPE = 3, 2
NAME, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 1, 3, 4, 5


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), at their ranks."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _as_text(data: bytes) -> str:
    """One character for each byte, from a range that holds letters only."""
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


BYTE_CHARACTERS = {byte: 0x100 + byte for byte in range(256)}


def model_bytes(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""

    def piece(text: str, score: float, kind: int) -> bytes:
        score_field = _varint(PIECE_SCORE << 3 | 5) + struct.pack("<f", score)
        return _block(
            PIECES, _block(PIECE_TEXT, text.encode()) + score_field + _number(PIECE_TYPE, kind)
        )

    normal = [piece(_as_text(t), -float(rank), TYPE_NORMAL) for rank, t in enumerate(tokens)]
    unknown = piece("<unk>", 0.0, TYPE_UNKNOWN)
    identity = _block(NAME, b"identity") + b"".join(
        _number(field, 0) for field in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES)
    )
    return (
        b"".join(normal)
        + unknown
        + _block(TRAINER, _number(MODEL_TYPE, MODEL_BPE))
        + _block(NORMALIZER, identity)
    )


class ByteBpe:
    """Encoder and decoder for one vocabulary; ids are packed as little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.known: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.whole.get(data)
        ids = [rank] if rank is not None else self.model.encode(_as_text(data))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        pieces = self.split(text)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            pass
        out = []
        for p in pieces:
            ids = known.get(p)
            if ids is None:
                ids = self._ids(p)
                if len(p) <= REMEMBERED_CHARS:
                    known[p] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def encode_texts(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, n_tokens (long) and ids (binary, little-endian unsigned 32-bit integers), and
    with ``decode`` also decoded (binary, the bytes that the ids stand for). Null and empty texts
    have no tokens. Repeated rows are all encoded, an empty table gives an empty result, and other
    columns of ``docs`` play no part. Text that looks like a special token is ordinary text.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(vocabulary.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [coder.encode(t.as_py() or "") for t in batch.column("text")]
                columns = {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
                if decode:
                    columns["decoded"] = pa.array(map(coder.decode, ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids binary" + ", decoded binary" * decode
    return rows.mapInArrow(run, schema)
