"""Removing long strings that already occurred earlier in a corpus, to the byte.

A suffix array of all texts would put equal strings next to each other, but sorting every
suffix moves each byte of text many times over. As only strings of a fixed length count,
a sample of suffixes is enough if every such string holds a sampled suffix at the same
place wherever it occurs. The sample is the suffix with the smallest digest in each window
of that length. It is about one in forty, and it is chosen by the text alone.

1. Sampled suffixes are named by the digest of their first bytes and of the whole stretch
   of windows that they stand for. Equal names are sorted next to each other; all but the
   first stretch are repeats.
2. Where stretches share a suffix but differ around it, at the edges of a repeated
   passage, their windows are named and compared one by one in the same way. Two stretches
   can only have a window in common if they also agree on its longer side of the suffix, so
   short digests of both sides rule out suffixes that are equal by chance.

Names that repeat within a task are settled there, so a passage that fills a third of the
corpus sends few rows to the task that compares it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.llm.storage import stored

PREFIX = 24
PIECE = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15 | 5
NO_ID = -(1 << 63)
NAMED = "name long, stretch long, sides int, doc long, start long, size int, settled boolean"


def _powers(base: int, n: int = 2 * PIECE + 1) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_tables: list[np.ndarray] = []


def _tabled() -> list[np.ndarray]:
    if not _tables:
        _tables.extend([_powers(BASE), _powers(pow(BASE, -1, 1 << 64))])
    return _tables


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def stretch_digests(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digests of the stretches [start, end) of at most 2 * PIECE numbers."""
    powers, inverse = _tabled()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


class Slice:
    """Pieces of texts laid end to end, with digests of any stretch from running sums."""

    def __init__(self, pieces: list[tuple[int, int, bytes]]):
        self.docs = np.array([d for d, _, _ in pieces], np.int64)
        self.starts = np.array([s for _, s, _ in pieces], np.int64)
        self.offsets = np.cumsum([0, *(len(t) for _, _, t in pieces)])
        self.data = np.frombuffer(b"".join(t for _, _, t in pieces), np.uint8)
        powers, self.inverse = _tabled()
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=self.sums[1:])

    def digest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def place(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document and position in it of places in the slice."""
        piece = np.searchsorted(self.offsets, at, "right") - 1
        return self.docs[piece], at - self.offsets[piece] + self.starts[piece]

    def stretches(self, length: int) -> tuple[np.ndarray, ...]:
        """The sampled suffixes: name, digests of the stretch of windows each stands for and of its sides, doc, start, size."""
        n, prefix = len(self.data), min(PREFIX, length)
        if n < length:
            return tuple(np.zeros(0, np.int64) for _ in range(6))
        names = _mixed((self.sums[prefix:] - self.sums[:-prefix]) * self.inverse[: n - prefix + 1])
        lowest, span = (names & ~PLACE) | np.arange(len(names), dtype=np.uint64), 1
        width = length - prefix + 1
        while span < width:
            step = min(span, width - span)
            lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
        sizes = np.diff(self.offsets)
        whole = np.arange(n - length + 1) + length <= np.repeat(self.offsets[1:], sizes)[: n - length + 1]
        at = np.flatnonzero(whole)
        if not len(at):
            return tuple(np.zeros(0, np.int64) for _ in range(6))
        chosen = (lowest[at] & PLACE).astype(np.int64)
        turn = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        first, last, chosen = at[turn], at[np.r_[turn[1:], len(at)] - 1], chosen[turn]
        end = last + length
        digest = _mixed(self.digest(first, end) + (chosen - first).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        half = (length - prefix) // 2
        before = self._side(chosen - half, chosen + prefix, chosen - first >= half)
        after = self._side(chosen, chosen + length - half, chosen - last < half)
        return names[chosen].view(np.int64), digest.view(np.int64), before << 16 | after, *self.place(first), end - first

    def _side(self, start: np.ndarray, end: np.ndarray, present: np.ndarray) -> np.ndarray:
        """A digest of 15 bits, or 0 where no window reaches that far."""
        return np.where(present, self.digest(np.where(present, start, 0), np.where(present, end, 0)) >> np.uint64(49) | np.uint64(1), 0).astype(np.int32)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Slices of at most PIECE bytes and one piece; long texts are cut where windows overlap the cut."""
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode()
            for start in range(0, max(len(data) - length + 1, 0), PIECE - length):
                piece = data[start : start + PIECE - 1]
                if size + len(piece) >= PIECE and held:
                    yield held
                    held, size = [], 0
                held.append((doc, start, piece))
                size += len(piece)
    if held:
        yield held


def _settle(name, stretch, sides, doc, start, size) -> pa.RecordBatch:
    """Rows of one slice, repeats of a stretch within it marked as settled and joined to runs."""
    order = np.lexsort((start, doc, stretch, name))
    same = np.r_[False, (name[order][1:] == name[order][:-1]) & (stretch[order][1:] == stretch[order][:-1])]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    repeat = np.zeros(len(order), bool)
    repeat[order] = same & ((doc[order] != doc[order][first]) | (start[order] != start[order][first]))
    end = start + size
    joined = np.r_[False, repeat[1:] & repeat[:-1] & (doc[1:] == doc[:-1]) & (start[1:] <= end[:-1]) & (start[1:] >= start[:-1])]
    heads = np.flatnonzero(~joined)
    tails = np.r_[heads[1:], len(joined)] - 1
    name = np.where(repeat, _mixed(doc.view(np.uint64)).view(np.int64), name)[heads]
    columns = [name, np.where(repeat, 0, stretch)[heads], np.where(repeat, 0, sides)[heads], doc[heads], start[heads], (end[tails] - start[heads]).astype(np.int32), repeat[heads]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in NAMED.split(", ")])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in rows sorted by name, stretch and place.

    Yields stretches that repeat an earlier one (`repeat` true) and first stretches whose
    suffix also stands in other surroundings (`repeat` false).
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        name = table.column(0).to_numpy()
        cut = int(np.searchsorted(name, name[-1]))
        if cut:
            yield _compared(table.slice(0, cut))
        held = table.slice(cut).combine_chunks().to_batches()[0]
    if held is not None:
        yield _compared(pa.Table.from_batches([held]))


def _compared(table: pa.Table) -> pa.RecordBatch:
    name, stretch, sides, doc, start, size, settled = (c.to_numpy() for c in table.columns)
    near = name[1:] == name[:-1]
    near &= ~settled[1:] & ~settled[:-1]
    same = np.r_[False, near & (stretch[1:] == stretch[:-1])]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(name))))
    repeat = same & ((doc != doc[first]) | (start != start[first]))
    edge = np.zeros(len(name), bool)
    single = np.flatnonzero(~same & ~settled)
    for side in (sides[single] >> 16, sides[single] & 0xFFFF):
        order = np.lexsort((side, name[single]))
        here, value = name[single][order], side[order]
        shared = (here[1:] == here[:-1]) & (value[1:] == value[:-1]) & (value[1:] > 0)
        edge[single[order]] |= np.r_[shared, False] | np.r_[False, shared]
    keep = settled | repeat | edge
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[keep]), pa.array(start[keep]), pa.array(size[keep]), pa.array((settled | repeat)[keep])],
        names=["doc", "start", "size", "repeat"],
    )


def _neighbours(named: DataFrame) -> DataFrame:
    order = ["name", "stretch", "doc", "start"]
    return named.repartition("name").sortWithinPartitions(*order).mapInArrow(_compare, "doc long, start long, size int, repeat boolean")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc, start, size): stretches of UTF-8 bytes covered by strings of `length` bytes that occur earlier.

    Earlier means in a document with a smaller id or further ahead in the same one. Null ids
    count as the smallest. Stretches of a document may overlap.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches, length):
            rows = Slice(pieces).stretches(length)
            if len(rows[0]):
                yield _settle(*rows)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc, packed, places in zip(*(c.to_pylist() for c in batch.columns)):
                data, pieces = expand.decompress(packed), []
                for place in places:
                    pieces.append((doc, place["start"], data[place["start"] : place["start"] + place["size"]]))
                for i in range(0, len(pieces), 4096):
                    part = Slice(pieces[i : i + 4096])
                    at = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(part.offsets, part.offsets[1:])])
                    if len(at):
                        name = part.digest(at, at + length)
                        yield _settle(name.view(np.int64), np.zeros(len(at), np.int64), np.zeros(len(at), np.int32), *part.place(at), np.full(len(at), length))

    found = stored(_neighbours(texts.mapInArrow(sample, NAMED)), "repeated-stretches")
    edges = found.where(~F.col("repeat")).groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("places"))
    edge_windows = packed_texts(docs).join(edges, "doc").select("doc", "packed", "places").mapInArrow(windows, NAMED)
    repeats = _neighbours(edge_windows).unionAll(found).where("repeat")
    return repeats.select("doc", "start", "size")


def packed_texts(docs: DataFrame) -> DataFrame:
    """(doc, packed): texts compressed, as they are shuffled next."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [compressor.compress((text.as_py() or "").encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc", "packed"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text").mapInArrow(pack, "doc long, packed binary")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes that strings of `length` bytes repeat from earlier text.

    Returns (doc_id, n_bytes, removed, kept): the text's UTF-8 length, the removed runs as
    (start, end), and the remaining bytes, which may begin or end inside a character. All
    strings are judged on the input. Null text counts as empty. Rows that share a doc_id
    share the removed runs of all of them, cut to their length.
    """
    runs = stored(
        repeated_spans(docs, length).groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans")),
        "repeated-runs",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc, packed, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data, removed, kept, at = expand.decompress(packed), [], [], 0
                for span in spans or []:
                    start, end = span["start"], min(span["start"] + span["size"], len(data))
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], end)
                    elif start < end:
                        removed.append([start, end])
                for start, end in removed:
                    kept.append(data[at:start])
                    at = end
                kept.append(data[at:])
                rows.append((None if doc == NO_ID else doc, len(data), [{"start": a, "end": b} for a, b in removed], b"".join(kept)))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), span, pa.binary()])],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    shape = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return packed_texts(docs).join(runs, "doc", "left").select("doc", "packed", "spans").mapInArrow(cut, shape)
