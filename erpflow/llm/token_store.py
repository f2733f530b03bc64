"""Storing token ids as compressed bit or byte planes.

Ids are cut into blocks of fixed size. A block is transposed: first the lowest byte (or
bit) of all its ids, then the next, and so on, and each plane is compressed by itself.
High planes are nearly constant and shrink to almost nothing. A chunk holds whole
documents and an index of its blocks, so it can be read without its neighbours.

The chunks are rows of a Parquet table, whose files Spark can write to any storage.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.llm.pieces import slices
from erpflow.llm.repeated_text import PIECE
from erpflow.llm.words import encoder_of

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
END_ID = 0
CHUNKS = "shard int, chunk int, first long, n_ids long, doc_ids array<long>, lengths array<long>, data binary"


def pack(ids: np.ndarray, bits: bool = False, block_ids: int = BLOCK_IDS) -> bytes:
    """A chunk's bytes: the number of ids, the plane kind, the compressed planes' sizes, the planes."""
    compressor, planes = zstandard.ZstdCompressor(level=3), []
    for start in range(0, len(ids), block_ids):
        table = np.ascontiguousarray(ids[start : start + block_ids], "<u4").view(np.uint8).reshape(-1, 4)
        if bits:
            rows = np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1)
        else:
            rows = np.ascontiguousarray(table.T)
        planes += [compressor.compress(row.tobytes()) for row in rows]
    return struct.pack("<QII", len(ids), bits, block_ids) + np.array([len(p) for p in planes], "<u4").tobytes() + b"".join(planes)


def unpack(data: bytes) -> np.ndarray:
    """The ids that `pack` was given."""
    total, bits, block_ids = struct.unpack_from("<QII", data)
    width, blocks = 32 if bits else 4, -(-total // block_ids)
    sizes = np.frombuffer(data, "<u4", blocks * width, 16)
    ends = 16 + sizes.nbytes + np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    expand, ids = zstandard.ZstdDecompressor(), np.empty(total, "<u4")
    for b in range(blocks):
        n = min(block_ids, total - b * block_ids)
        planes = [np.frombuffer(expand.decompress(data[ends[i] : ends[i + 1]]), np.uint8) for i in range(b * width, (b + 1) * width)]
        if bits:
            table = np.packbits(np.unpackbits(np.stack(planes), axis=1, count=n).T, axis=1, bitorder="little")
        else:
            table = np.stack(planes, axis=1)
        ids[b * block_ids : b * block_ids + n] = np.ascontiguousarray(table).view("<u4").ravel()
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, bits: bool = False) -> None:
    """Encode every document and store the ids in ascending doc_id order.

    An end id (0) follows each document. Null text counts as empty. Rows that share a
    doc_id are stored next to each other, ordered by text; null ids come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = encoder_of(shared.value), TaskContext.get().partitionId()
        chunk = first = held = 0
        docs_held: list[int | None] = []
        ids_held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            row = (shard, chunk, first, held, docs_held, [len(i) for i in ids_held], pack(np.concatenate(ids_held), bits))
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names=names)

        for batch in batches:
            for part, texts in slices(batch, batch.column(1).to_pylist(), PIECE):
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids = np.append(ids, np.array([END_ID], "<u4"))
                    docs_held.append(doc_id)
                    ids_held.append(ids)
                    held += len(ids)
                    if held >= CHUNK_IDS:
                        yield close()
                        chunk, first, held, docs_held, ids_held = chunk + 1, first + held, 0, [], []
        if docs_held:
            yield close()

    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, CHUNKS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: (doc_id, start, ids), `ids` as little-endian unsigned 32-bit integers.

    `start` counts the ids of all documents stored before.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))  # one row per written file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["data"])
                ends = np.cumsum(row["lengths"])
                begins = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["first"] + row["shard_start"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return chunks.join(F.broadcast(starts), "shard").select(
        "first", "shard_start", "doc_ids", "lengths", "data"
    ).mapInArrow(run, "doc_id long, start long, ids binary")
