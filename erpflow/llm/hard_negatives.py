"""Mining hard negatives: rows of other labels that score close below an anchor's positives.

The anchors are a given share of the rows, and they meet all rows in blocks of bounded size.
Two passes over the rows keep what reaches the shuffle small without losing a result. The
first finds each anchor's positives from every task's best few. The second knows them, so a
task sends only its first few rows of each positive's window.

What is left is sorted in the shuffle by anchor, descending score and id. A task then reads an
anchor's rows once, in order: a positive opens its window, and a negative goes to all open
windows that it falls in. No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.llm.storage import stored

ANCHOR_BLOCK = 4096
ROWS_AT_ONCE = 1024
LEVELS = 256
"""Vector components are rounded down to this many levels a unit, so that scores are exact integers."""
PAIRS = "anchor_id long, descending long, negative boolean, vec_id long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its `positives` best rows of the same label, the first `negatives`
    rows of other labels whose score lies within `window` per cent of the positive's score.

    `vectors` has vec_id, embedding and label; `is_anchor` tells the anchors among its rows. The
    score is the inner product of components rounded down to 1/256. Higher scores come first, ties
    by the smaller id. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows with a null id, label, vector or component take no part, nor do those with a non-finite
    component or another length than most anchors have. A row that repeats another's id and score
    counts once, and of anchors with one id the one with the smallest label and vector stays. A
    positive with a score below zero has an empty window. Components are cut where scores would no
    longer be exact (near 46,000 for 64 components).
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    anchors = vectors.where(is_anchor).select(*(F.col(c).cast(t) for c, t in rows.dtypes)).where(usable)
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = stored(anchors.select("vec_id", "row.*"), "anchors")
    common = anchors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None or not common["n"]:
        return spark.createDataFrame([], RESULT)
    blocks, found = -(-anchors.count() // ANCHOR_BLOCK), []
    for b in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        asked = [_integers(part, common["n"]) for part in block.to_batches()]
        if any(len(ids) for ids, _, _ in asked):
            found.append(_candidates(rows.where(usable), asked[0], positives, negatives, window))
    if not found:
        return spark.createDataFrame([], RESULT)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    keyed = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", "descending", "negative", "vec_id")
    return keyed.mapInArrow(_open_windows(negatives, window), RESULT)


def _integers(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and integer vectors of the rows (vec_id, label, embedding) that have a sound vector."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch.column(2)), size))
    vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    sound = np.isfinite(vectors).all(axis=1)
    most = np.floor(np.sqrt(2.0**53 / size))
    ids, labels = (batch.column(i).to_numpy(zero_copy_only=False)[sound] for i in (0, 1))
    return ids, labels, np.clip(np.floor(LEVELS * vectors[sound]), -most, most)


def _candidates(rows: DataFrame, anchors: tuple, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The positives of one block of anchors, with all rows that can be among their negatives."""
    context = rows.sparkSession.sparkContext
    # A window from the lowest to the highest score: every row of the anchor's label is in it.
    everything = np.full((len(anchors[0]), 1), -(2.0**62)), np.full((len(anchors[0]), 1), 2.0**62)
    best = rows.mapInArrow(_first_in_windows(context.broadcast((anchors, *everything)), positives, same_label=True), PAIRS)
    order = Window.partitionBy("anchor_id").orderBy("descending", "vec_id")
    best = best.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    best = stored(best, "positives")
    known = best.select("anchor_id", "place", "descending").toArrow()  # a few for each anchor of the block
    at = {anchor: i for i, anchor in enumerate(anchors[0].tolist())}
    low, high = np.full((len(at), positives), 1.0), np.full((len(at), positives), 0.0)
    for anchor, place, descending in zip(*(c.to_pylist() for c in known.columns)):
        low[at[anchor], place - 1], high[at[anchor], place - 1] = _bounds(-descending, window)
    near = rows.mapInArrow(_first_in_windows(context.broadcast((anchors, low, high)), negatives, same_label=False), PAIRS)
    return near.unionAll(best.drop("place"))


def _bounds(score: int, window: tuple[int, int]) -> tuple[int, int]:
    """The lowest and highest whole score within the window of a positive's score."""
    return -(-window[0] * score // 100), window[1] * score // 100


def _first_in_windows(shared, most: int, same_label: bool):
    """From each task, the first `most` rows of every window of every anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (anchor_ids, anchor_labels, points), low, high = shared.value
        windows = low.shape[1]
        reach = low.copy()  # the score that a row must reach to be among the first
        best = np.zeros((3, 0))  # window, score and id, each window's first rows
        best_ids = np.zeros(0, np.int64)
        for batch in batches:
            all_ids, all_labels, all_vectors = _integers(batch, points.shape[1])
            for start in range(0, len(all_ids), ROWS_AT_ONCE):
                ids, labels = (c[start : start + ROWS_AT_ONCE] for c in (all_ids, all_labels))
                scores = points @ all_vectors[start : start + ROWS_AT_ONCE].T
                fits = (anchor_labels[:, None] == labels) == same_label
                fits &= anchor_ids[:, None] != ids
                found = [best]
                found_ids = [best_ids]
                for w in range(windows):
                    a, r = np.nonzero(fits & (scores >= reach[:, w, None]) & (scores <= high[:, w, None]))
                    found.append(np.stack([a * windows + w, scores[a, r], np.zeros(len(a))]))
                    found_ids.append(ids[r])
                best, best_ids = _first(np.concatenate(found, axis=1), np.concatenate(found_ids), most)
                full = np.flatnonzero(best[2] == most - 1)
                reach.reshape(-1)[best[0, full].astype(np.int64)] = best[1, full]
        if len(best_ids):
            anchor = anchor_ids[best[0].astype(np.int64) // windows]
            pairs = np.unique(np.stack([anchor, -best[1].astype(np.int64), best_ids]), axis=1)
            flags = pa.array(np.full(pairs.shape[1], not same_label))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), flags, pa.array(pairs[2])], names=PAIR_NAMES)

    return run


PAIR_NAMES = [c.split()[0] for c in PAIRS.split(", ")]


def _first(found: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `most` rows of each window by descending score and id, their places in row 2."""
    order = np.lexsort((ids, -found[1], found[0]))
    found, ids = found[:, order], ids[order]
    if len(ids):
        fresh = np.r_[True, (np.diff(found[:2]) != 0).any(axis=0) | (np.diff(ids) != 0)]
        found, ids = found[:, fresh], ids[fresh]
    found[2] = np.arange(len(ids)) - np.searchsorted(found[0], found[0])
    keep = found[2] < most
    return found[:, keep], ids[keep]


def _open_windows(most: int, window: tuple[int, int]):
    """Read rows sorted by anchor and descending score; yield each positive's first `most` negatives."""

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        anchor, last, opened = None, None, []
        for row in chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches):
            if row == last:
                continue
            last = row
            if row[0] != anchor:
                anchor, opened = row[0], []
            score = -row[1]
            if not row[2]:
                opened.append([row[3], score, *_bounds(score, window), 0])
                continue
            opened = [w for w in opened if w[2] <= score and w[4] < most]
            for w in opened:
                if score <= w[3]:
                    w[4] += 1
                    yield anchor, w[0], w[4], row[3], w[1], score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in negatives(batches):
            held.append(row)
            if len(held) == 10_000:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[c.split()[0] for c in RESULT.split(", ")]
    )
