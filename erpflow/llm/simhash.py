"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles' 64-bit
hashes have it set, so texts that share most shingles differ in few bits. Fingerprints
are compared exactly: tiles of codes ordered by their number of set bits are combined by
exclusive-or and bit counts, and tile pairs whose counts differ beyond the radius are
skipped. Two codes within the radius agree in at least one of radius + 1 bit ranges, so
only codes that share a range meet in a tile, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.llm.components import connected_components
from erpflow.llm.storage import stored

HASH_SEED = 42
TILE = 1024
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    ASCII letters are lower-cased and words are runs of non-blank characters. A text of
    fewer words than a shingle counts as one shingle; without words it gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, code): each document's fingerprint as a signed long; null text counts as empty."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))

    return docs.select("doc_id", code("text").alias("code"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Each document with its fingerprint and the smallest doc_id of its group.

    Returns (doc_id, code, component_id). Documents are linked when their fingerprints
    differ in at most `max_distance` bits, and a group holds all that links reach.
    Copies share one fingerprint and are compared once. Rows that repeat a doc_id stay
    rows of their own; an empty table gives an empty result.
    """
    coded = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    nodes = stored(connected_components(near_codes(first.select("code"), max_distance)), "code-roots")
    roots = first.join(nodes.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(roots.join(smallest, "root").select("code", "component_id"), "code-groups")
    return coded.join(groups, "code").select("doc_id", "code", "component_id")


def near_codes(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (code, other) that connect all codes within `max_distance` bits of each other.

    `codes` has one long column without repeats. Codes that meet in a tile group get one
    link each to the first code of their local group instead of all pairs, which keeps
    the output in proportion to the input and connects the same codes.
    """
    name, parts = codes.columns[0], max_distance + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    ranges = F.array(*(
        F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(F.shiftleft(name, 64 - high), 64 - high + low).alias("bits"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ))
    placed = codes.select(F.col(name).alias("code"), F.inline(ranges)).select(
        F.xxhash64("part", "bits").alias("block"), F.expr("bit_count(code)").alias("ones"), "code"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            near = local_groups(block.view(np.uint64), max_distance)
            linked = near != np.arange(len(block))
            if linked.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[linked]), pa.array(block[near[linked]])], names=["code", "other"]
                )

    return placed.repartition("block").sortWithinPartitions("block", "ones").mapInArrow(link, "code long, other long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Codes of each block with at least two, from batches sorted by block."""
    keys = codes = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        codes = np.concatenate([codes, batch.column(2).to_numpy()])
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(starts)
        for i in np.flatnonzero(sizes > 1):
            yield codes[starts[i] : starts[i + 1]]
        keys, codes = keys[starts[-1] :], codes[starts[-1] :]
    if len(codes) > 1:
        yield codes


def local_groups(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """For each code the position of the first code that links reach, by tiled comparison.

    `codes` are unsigned and sorted by their number of set bits.
    """
    group, ones = np.arange(len(codes)), np.bitwise_count(codes).astype(int)
    for i in range(0, len(codes), TILE):
        rows = codes[i : i + TILE, None]
        for j in range(i, len(codes), TILE):
            if ones[j] - ones[min(i + TILE, len(codes)) - 1] > max_distance:
                break
            a, b = np.nonzero(np.bitwise_count(rows ^ codes[None, j : j + TILE]) <= max_distance)
            _join_groups(group, a + i, b + j)
    return group


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked positions; each group is named by its smallest position."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group != group[group]).any():
            group[:] = group[group]
