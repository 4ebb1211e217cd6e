"""Documents packed into blocks, for jobs that look up what blocks have in common.

Such a job sends each distinct key of a block to the shard that owns it, once for the whole block, and
joins the shard's answers back to the block. A key that a third of all documents share reaches its
shard once per block, never once per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.tables import keep

#: UTF-8 bytes of text in a block (a longer text is a block of its own) and of all blocks per shard.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20


def pack(docs: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` (with a column ``text``) as blocks: ``block``, ``size``, ``data``.

    The blocks are written as a table, so their random ids stay the same in every later read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(
                pc.binary_length(batch.column("text")), 0
            ).to_numpy(zero_copy_only=False)
            start = 0
            while start < len(sizes):
                reach = np.cumsum(sizes[start:])
                rows = max(1, int(np.searchsorted(reach, BLOCK_BYTES, side="right")))
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(start, rows))
                ident = int.from_bytes(os.urandom(8), "little", signed=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([ident], pa.int64()),
                        "size": pa.array([int(reach[rows - 1])], pa.int64()),
                        "data": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                    }
                )
                start += rows

    return keep(docs.mapInArrow(run, "block long, size long, data binary"), name)


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def text_bytes(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def shard_count(size: int) -> int:
    """Shards for ``size`` bytes of text; their number grows with the text, their size does not."""
    return size // SHARD_BYTES + 1


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; those of equal weight stand together, where they repeat."""
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def expand(data: bytes, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def shard_edges(keys: np.ndarray, shards: int, bits: int) -> np.ndarray:
    """Where the sorted ``keys`` of ``bits`` bits go over to the next of ``shards`` equal ranges."""
    bounds = np.array([(i << bits) // shards for i in range(shards)], np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))
