"""Packing documents into training sequences of fixed size by hierarchical best fit.

Each task packs its share of the items by itself: longest first, each into the sequence that it
leaves least room in. Sequences that come out nearly full are done. The others are merged in a
tree: whole sequences become the items of the next round, which has fewer tasks, so what did not
fit together in one task can meet what was left over in another. The rounds end when one task
has seen all that is left, or when a round joins hardly anything. In that case the sequences left
are more than half full, and no two of them fit together.

The number of tasks follows from the number of items, so a task's memory does not grow with the
corpus. Items are dealt out in turn, whatever they hold, so that every task gets the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.llm.pieces import slices
from erpflow.llm.repeated_text import PIECE
from erpflow.llm.storage import stored
from erpflow.llm.words import encoder_of

ITEMS_PER_TASK = 100_000
NEARLY_FULL = 1 / 256
"""A sequence is done once it has at most this share of its room left."""
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Encode every document, add `end_id`, and cut what is longer than `capacity` into pieces of that size.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids, as
    little-endian unsigned 32-bit integers. Null text counts as empty and gives one piece with the
    end id alone. Null and repeated doc_ids are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for part, texts in slices(batch, batch.column(1).to_pylist(), PIECE):
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids = np.append(ids, np.array([end_id], "<u4"))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        cut = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(cut), cut.tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack(items: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place every item in a sequence: the items' columns with sequence_id and offset.

    `items` has a column `length`. Lengths in a sequence add up to `capacity` at most, and the offset
    is the length of the items before it in its sequence. An item of `capacity` or more gets a
    sequence of its own. Null and negative lengths count as 0. Columns of `items` that are named
    sequence_id or offset are replaced. The items themselves are carried along, so give only columns
    that the result needs.
    """
    items = items.drop("sequence_id", "offset")
    length = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))
    member = F.struct(F.lit(0).cast("long").alias("offset"), F.struct(*(F.col(f"`{c}`") for c in items.columns)).alias("item"))
    left = stored(items.select(length.alias("filled"), F.array(member).alias("members")), "items")
    enough = capacity - int(capacity * NEARLY_FULL)
    done = [left.where(F.col("filled") >= capacity)]
    left, before = left.where(F.col("filled") < capacity), None
    while True:
        n, held = left.agg(F.count("filled"), F.coalesce(F.sum(F.size("members")), F.lit(0))).first()
        if not n or before and n > 0.99 * before:
            break
        tasks, before = -(-held // ITEMS_PER_TASK), n
        packed = stored(left.repartition(tasks).mapInArrow(_best_fit(capacity), left.schema), "sequences")
        if tasks == 1:
            left = packed
            break
        done.append(packed.where(F.col("filled") >= enough))
        left = packed.where(F.col("filled") < enough)
    sequences = reduce(DataFrame.unionAll, [*done, left]).withColumn("sequence_id", F.monotonically_increasing_id())
    placed = sequences.select("sequence_id", F.explode("members").alias("member"))
    return placed.select("member.item.*", "sequence_id", "member.offset")


def _best_fit(capacity: int):
    """Pack all items (filled, members) of a task, each into the open sequence with the least room for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield _joined(pa.Table.from_batches(held).combine_chunks().to_batches()[0], capacity)

    return run


def _joined(items: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    lengths = items.column(0).to_numpy()
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    sequence = np.array(best_fit(lengths.tolist(), capacity))
    by_sequence = np.argsort(sequence, kind="stable")
    order, lengths, sequence = order[by_sequence], lengths[by_sequence], sequence[by_sequence]
    first = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    starts -= np.repeat(starts[first], np.diff(np.r_[first, len(lengths)]))
    members = items.column(1).take(pa.array(order))
    sizes = members.value_lengths().to_numpy()
    flat = members.flatten()
    offsets = flat.field("offset").to_numpy() + np.repeat(starts, sizes)
    moved = pa.StructArray.from_arrays([pa.array(offsets), flat.field("item")], names=["offset", "item"])
    bounds = np.r_[0, np.cumsum(np.add.reduceat(sizes, first))].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.add.reduceat(lengths, first)), pa.ListArray.from_arrays(pa.array(bounds), moved)], names=["filled", "members"]
    )


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """The sequence of each item, taken in the order given. No length may exceed `capacity`."""
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if an open sequence has room for r more
    sequences, placed = 0, []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, sequences = capacity, sequences, sequences + 1
        placed.append(sequence)
        open_by_room[room - length].append(sequence)
        rooms |= 1 << room - length
    return placed
