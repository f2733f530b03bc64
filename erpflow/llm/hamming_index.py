"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates lose little, and the signs form
a binary code. Codes are cut into substrings and each substring is indexed. Two codes
within a Hamming radius agree, in at least one substring, up to the radius divided by the
number of substrings; probing each index within that distance finds every such code. The
vectors behind the codes found are then ranked by their exact inner products.

The queries are a stated set. They are taken in blocks that fit in memory and each block
is broadcast against all rows, so the rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.llm.storage import bounded_sample, stored

SUBSTRING_BITS = 16
QUERY_BLOCK = 20_000
QUERIES_AT_ONCE = 32


@dataclass
class CodeModel:
    """Rotations whose signs give the code, and the radius within which neighbours are searched."""

    rotation: np.ndarray
    norm: float
    radius: int

    def codes(self, vectors: np.ndarray, rows: bool = True) -> np.ndarray:
        """Codes as 16-bit substrings. Rows get a coordinate that brings all to one norm, so
        that a smaller angle always means a larger inner product."""
        extra = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0)) if rows else np.zeros(len(vectors))
        signs = np.c_[vectors, extra] @ self.rotation > 0
        return np.packbits(signs, axis=1).view("<u2")


def fit_codes(sample: np.ndarray, norm: float, bits: int = 128, k: int = 20, recall: float = 0.98, seed: int = 5) -> CodeModel:
    """Learn the rotations and the radius on a sample of vectors.

    Each rotation alternates between taking signs and the rotation that best maps the
    vectors to them. The radius is the distance that holds `recall` of the true neighbours
    of a tenth of the sample.
    """
    rng = np.random.default_rng(seed)
    model = CodeModel(np.zeros((sample.shape[1] + 1, 0)), norm, bits)
    full = np.c_[sample, np.sqrt(np.maximum(norm**2 - (sample**2).sum(axis=1), 0))]
    while model.rotation.shape[1] < bits:
        turn = np.linalg.qr(rng.normal(size=(full.shape[1], full.shape[1])))[0]
        for _ in range(20):
            u, _, v = np.linalg.svd(full.T @ np.sign(full @ turn))
            turn = u @ v
        model.rotation = np.c_[model.rotation, turn][:, :bits]
    asked = rng.permutation(len(sample))[: max(1, len(sample) // 10)]
    queries = sample[asked]
    scores = queries @ sample.T
    scores[np.arange(len(queries)), asked] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : max(1, min(k, len(sample) - 1))]
    apart = np.bitwise_count(model.codes(queries, rows=False)[:, None] ^ model.codes(sample)[near]).sum(axis=2)
    model.radius = int(np.quantile(apart, recall)) if len(sample) > k else bits
    return model


def _probe(model: CodeModel, queries: np.ndarray, codes: np.ndarray, index: list) -> np.ndarray:
    """Which rows (columns of the result) are within the radius of each query."""
    near = np.zeros((len(queries), len(codes)), bool)
    within = model.radius // codes.shape[1]
    for j, (values, place) in enumerate(index):
        near |= (np.bitwise_count(queries[:, j, None] ^ values[None]) <= within)[:, place]
    found, row = np.nonzero(near)
    far = np.bitwise_count(queries[found] ^ codes[row]).sum(axis=1) > model.radius
    near[found[far], row[far]] = False
    return near


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, sample_rows: int = 10_000) -> DataFrame:
    """The `k` nearest other rows of each query by inner product: (query_id, rank, vec_id, score).

    `vectors` has vec_id and embedding. Rows with a null, zero or non-finite vector, or one
    whose length is not the most common, take no part. The codes are learned on some
    `sample_rows` rows drawn evenly; all rows are indexed. Queries for which the radius holds fewer than
    `k` rows are searched again without it, so they get all there are. Ties go to the
    smaller vec_id; rows that repeat a vec_id count as one.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    clean = vectors.select("vec_id", values.alias("vector"), is_query.alias("query")).where(
        F.col("vec_id").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    clean = stored(clean, "vectors")
    lengths = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = clean.where(F.size("vector") == lengths["n"])
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    norm = rows.agg(F.sqrt(F.max(squares))).first()[0]
    sample = np.array([r[0] for r in bounded_sample(rows.select("vector"), sample_rows).collect()])
    model = fit_codes(sample, norm, k=k)
    asked = rows.where("query")
    found = stored(_top(_search(rows, asked, model, k), k), "neighbours")
    short = asked.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    short = stored(short, "short-queries")
    if short.isEmpty():
        return found
    everything = CodeModel(model.rotation, model.norm, model.rotation.shape[1])
    rest = _top(_search(rows, short, everything, k), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(rows: DataFrame, asked: DataFrame, model: CodeModel, k: int) -> DataFrame:
    """Each partition's best `k` rows per query."""
    context, parts = rows.sparkSession.sparkContext, []
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).select("vec_id", "vector").toArrow()
        if not block.num_rows:
            continue
        ids = block.column(0).to_numpy()
        points = np.stack(block.column(1).to_numpy())
        parts.append(rows.select("vec_id", "vector").mapInArrow(
            _searcher(context.broadcast((ids, points, model)), k), "query_id long, vec_id long, score double"
        ))
    if not parts:
        return rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionAll(part)
    return result


def _searcher(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, model = shared.value
        codes = model.codes(points, rows=False)
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            row_ids, vectors = batch.column(0).to_numpy(), np.stack(batch.column(1).to_numpy(zero_copy_only=False))
            row_codes = model.codes(vectors)
            index = [np.unique(row_codes[:, j], return_inverse=True) for j in range(row_codes.shape[1])]
            found = [best]
            for start in range(0, len(ids), QUERIES_AT_ONCE):
                q, r = np.nonzero(_probe(model, codes[start : start + QUERIES_AT_ONCE], row_codes, index))
                q += start
                other = ids[q] != row_ids[r]
                q, r = q[other], r[other]
                found.append(_best(q, row_ids[r], (points[q] * vectors[r]).sum(axis=1), k))
            best = _best(*(np.concatenate(c) for c in zip(*found)), k)
        if len(best[0]):
            yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"])

    return run


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The `k` highest scores of each query, ties to the smaller row; repeats of a row count once."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    fresh = np.r_[True, (query[1:] != query[:-1]) | (row[1:] != row[:-1])] if len(query) else order.astype(bool)
    query, row, score = query[fresh], row[fresh], score[fresh]
    starts = np.searchsorted(query, query)
    keep = np.arange(len(query)) - starts < k
    return [query[keep], row[keep], score[keep]]
