"""Token ids as binary files: one zstandard frame per document, with a shared dictionary.

Short documents compress badly on their own, and a document inside a large compressed block cannot be
read alone. Here every document is a frame of its own, and all frames share one dictionary, trained on
the serialized ids of short documents of the same corpus.

A folder written by ``write_token_files`` holds ``dictionary/`` (one file) and ``documents/``. The files
in ``documents/`` follow each other in ascending order of doc_id. Each consists of parts that end with
one newline byte, which does not count as a part's content:

* a frame for each document: its ids as little-endian integers, two bytes wide if all ids fit, else four;
* the index, JSON with one entry per frame: doc_id, start (ids before it in this file), n_tokens, and
  where the frame lies (offset, size);
* the trailer, ``TRAILER_BYTES`` of JSON: sha256 of the dictionary, width, shard, tokens, index size.

``TokenFile`` opens such a file from its bytes or a memory map and reads single documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.byte_bpe import SPLIT_PATTERN
from tagtrail.llm.tables import keep

TRAILER_BYTES = 256
TRAILER = "dictionary string, width int, shard long, tokens long, index long"
ENTRY = ("doc_id", "start", "n_tokens", "offset", "size")
INDEX = f"array<struct<{','.join(f'{name}:long' for name in ENTRY)}>>"
#: Bytes of ids in a file before compression.
FILE_BYTES = 32 << 20
#: The dictionary's size, and the sample it is trained on: so many documents of at most so many ids.
DICTIONARY_BYTES, SAMPLE_DOCUMENTS, SAMPLE_TOKENS = 32 << 10, 4_000, 1_024
LEVEL = 3
#: Parts of texts whose ids a worker remembers, and how long they may be.
REMEMBERED, REMEMBERED_CHARS = 150_000, 40
ROWS_AT_ONCE, PIECES_AT_ONCE = 200, 100


def byte_letters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, and those from U+0100 on for the other bytes.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkEncoder:
    """A byte-level BPE tokenizer of the tokenizers library that encodes frequent chunks only once.

    Texts are cut before every space that a visible character follows. The split pattern never joins
    characters across such a place, so the ids of the chunks are the ids of the text. Strings that look
    like special tokens are ordinary text.
    """

    # the characters 1C to 1F and 85 are white space for some libraries only
    cut = re.compile(r"(?= (?![\s\x1c-\x1f\x85]|\Z))").split

    def __init__(self, path: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        # the vocabulary and its merges alone: the pieces arrive cut, and as letters for bytes
        self.merges = Tokenizer(Tokenizer.from_file(path).model)
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.letters = byte_letters()
        self.dtype = dtype
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _missing(self, parts: set[str]) -> list[str]:
        """Those of ``parts`` whose ids have to be found; what was known before is taken over."""
        missing = parts - self.known.keys()
        old = missing & self.before.keys()
        self.known.update((part, self.before[part]) for part in old)
        return list(missing - old)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces of the split pattern, many in one call."""
        size = np.dtype(self.dtype).itemsize
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[at : at + PIECES_AT_ONCE]
            letters = [p.encode().decode("latin-1").translate(self.letters) for p in part]
            found = self.merges.encode(letters, is_pretokenized=True, add_special_tokens=False)
            packed = np.array(found.ids, self.dtype).tobytes()
            starts = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part) + 1)) * size
            ends = starts.tolist()
            self.known.update((p, packed[a:b]) for p, a, b in zip(part, ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        if len(self.known) > REMEMBERED:
            # what is not used again until the next time is forgotten
            self.known, self.before = {}, self.known
        cut = [self.cut(text) for text in texts]
        new = self._missing(set().union(*cut))
        words = {c for c in new if c[1:].isalpha() and c[0] == " "}
        mixed = {c: self.pieces(c) for c in new if c not in words}
        pieces = self._missing(words.union(*mixed.values()))
        self._learn(pieces)
        known = self.known
        known.update((c, b"".join([known[p] for p in parts])) for c, parts in mixed.items())
        ids = [b"".join([known[c] for c in chunks]) for chunks in cut]
        for part in (*mixed, *pieces):
            if len(part) > REMEMBERED_CHARS:
                known.pop(part, None)
        return ids


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of every row of ``docs`` (``doc_id``, ``text``), each followed by ``end_id``.

    Returns doc_id, n_tokens and ids (packed in ``id_width`` bytes). Null and empty texts have the end
    id alone.
    """
    dtype = f"<u{id_width(tokenizer_path, end_id)}"
    end = np.array([end_id], dtype).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkEncoder(tokenizer_path, dtype)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [x + end for x in coder.encode([t or "" for t in batch["text"].to_pylist()])]
                counts = pa.array([len(x) // len(end) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"]
                )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def id_width(tokenizer_path: str, end_id: int) -> int:
    """Bytes per id: two if the vocabulary and the end id fit, else four."""
    from tokenizers import Tokenizer

    size = Tokenizer.from_file(tokenizer_path).get_vocab_size(with_added_tokens=True)
    return 2 if max(size - 1, end_id) < 1 << 16 else 4


def train_dictionary(encoded: DataFrame) -> bytes:
    """A zstandard dictionary for short documents, empty if there are none.

    It is trained on about ``SAMPLE_DOCUMENTS`` documents of at most ``SAMPLE_TOKENS`` ids, drawn by a
    hash of their ids. Where these are too few or too alike to train on, their ids themselves serve as
    the dictionary.
    """
    short = encoded.where(F.col("n_tokens") <= SAMPLE_TOKENS)
    draw = F.pmod(F.xxhash64("doc_id", F.xxhash64("ids")), F.lit(max(short.count(), 1)))
    samples = sorted(bytes(row.ids) for row in short.where(draw < SAMPLE_DOCUMENTS).select("ids").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, path: str, file_bytes: int = FILE_BYTES
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids as files in the new folder ``path``.

    Documents are written in ascending order of doc_id, nulls first and repeated ids by content; every
    row is written, other columns play no part, and an empty table gives a folder without documents.
    A file holds about ``file_bytes`` of ids; a longer document is one frame in one file. A document's
    text and ids must fit into the memory of a task.
    """
    encoded = keep(encode_documents(docs, tokenizer_path, end_id), "token-ids")
    width = id_width(tokenizer_path, end_id)
    data = train_dictionary(encoded)
    spark = docs.sparkSession
    _write_raw(spark.createDataFrame([(bytearray(data),)], "part binary").coalesce(1), f"{path}/dictionary")

    tokens = encoded.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    files = max(1, -(-tokens * width // file_bytes))
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("ids")]
    ordered = encoded.repartitionByRange(files, *order).sortWithinPartitions(*order, "ids")
    digest = hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True, **_dictionary(data)).compress
        ids, counts, sizes = [], [], []
        for batch in batches:
            frames = [pack(x.as_buffer()) for x in batch["ids"]]
            ids += batch["doc_id"].to_pylist()
            counts += batch["n_tokens"].to_pylist()
            sizes += map(len, frames)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["part"])
        if not sizes:
            return
        # every frame is followed by a newline byte
        offsets = np.cumsum([0, *sizes[:-1]]) + np.arange(len(sizes))
        starts = np.cumsum([0, *counts])
        entries = zip(ids, starts.tolist(), counts, offsets.tolist(), sizes)
        index = json.dumps([dict(zip(ENTRY, entry)) for entry in entries]).encode()
        trailer = {
            "dictionary": digest,
            "width": width,
            "shard": TaskContext.get().partitionId(),
            "tokens": int(starts[-1]),
            "index": len(index),
        }
        last = json.dumps(trailer).encode().ljust(TRAILER_BYTES)
        yield pa.RecordBatch.from_arrays([pa.array([index, last], pa.binary())], ["part"])

    _write_raw(ordered.mapInArrow(run, "part binary"), f"{path}/documents")


def _write_raw(parts: DataFrame, path: str) -> None:
    """Write binary rows as they are, each followed by a newline byte, one file per partition."""
    parts.select(F.col("part").cast("string")).write.option("lineSep", "\n").option(
        "compression", "none"
    ).text(path)


class TokenFile:
    """One file of ``documents/``, opened from its bytes (or a memory map) and the dictionary's bytes."""

    def __init__(self, content, dictionary: bytes):
        self.content = memoryview(content)
        self.trailer = json.loads(bytes(self.content[-TRAILER_BYTES - 1 : -1]))
        if hashlib.sha256(dictionary).hexdigest() != self.trailer["dictionary"]:
            raise ValueError("the file was written with another dictionary")
        end = len(self.content) - TRAILER_BYTES - 2
        self.index = json.loads(bytes(self.content[end - self.trailer["index"] : end]))
        self.dtype = f"<u{self.trailer['width']}"
        self._unpack = zstandard.ZstdDecompressor(**_dictionary(dictionary)).decompress

    def __len__(self) -> int:
        return len(self.index)

    def read(self, row: int) -> np.ndarray:
        """The ids of the document in ``row`` of the index; only its own frame is read."""
        at, size = self.index[row]["offset"], self.index[row]["size"]
        return np.frombuffer(self._unpack(self.content[at : at + size]), self.dtype)


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder of token files: doc_id, start, n_tokens and ids.

    ``start`` is the number of ids in all documents before; ids are little-endian unsigned 32-bit
    integers. The driver gathers the number of ids of every file (not of every document).
    """
    saved = _read_raw(spark, f"{path}/dictionary").collect()
    dictionary = bytes(saved[0].content)[:-1] if saved else b""
    files = _read_raw(spark, f"{path}/documents")
    trailer = F.substring("content", -TRAILER_BYTES - 1, TRAILER_BYTES).cast("string")
    files = files.withColumn("t", F.from_json(trailer, TRAILER))
    before, starts = 0, {}
    for shard, tokens in sorted(files.select("t.shard", "t.tokens").collect()):
        starts[shard] = before
        before += tokens
    starts = spark.sparkContext.broadcast(starts)

    # frames are cut out before the rows leave the JVM, so no task sends whole files to Python
    index = F.substring(F.col("content"), -F.col("t.index") - (TRAILER_BYTES + 2), F.col("t.index"))

    def frames_of(content: Column) -> Column:
        return F.transform(
            F.from_json(index.cast("string"), INDEX),
            lambda e: F.struct(
                *(e[c].alias(c) for c in ENTRY[:3]), F.substring(content, e["offset"] + 1, e["size"]).alias("frame")
            ),
        )

    # a column of a row is copied whenever it is read, the element of an array is not
    frames = F.flatten(F.transform(F.array("content"), frames_of))
    # one row per file with nothing but its frames, or every frame would carry the whole file along
    cut = F.struct(F.col("t.shard").alias("shard"), F.col("t.width").alias("width"), frames.alias("frames"))
    documents = files.select(F.inline(F.array(cut))).select("shard", "width", F.inline("frames"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(**_dictionary(dictionary)).decompress
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                first = [starts.value[shard] for shard in batch["shard"].to_pylist()] + batch["start"].to_numpy()
                ids = [
                    np.frombuffer(unpack(frame.as_buffer()), f"<u{width}").astype("<u4").tobytes()
                    for frame, width in zip(batch["frame"], batch["width"].to_pylist())
                ]
                columns = [batch["doc_id"], pa.array(first), batch["n_tokens"], pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return documents.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
