"""Hard negatives against a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from erpflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, positives, negatives, window):
    sound = {
        (i, label, tuple(math.floor(256 * x) for x in vector))
        for i, vector, label, _ in rows
        if None not in (i, vector, label) and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for anchor, label, vector in sound:
        if anchor % 10:
            continue
        others = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in sound if i != anchor)
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            low, high = (share * -score for share in window)
            near = [(i, -s) for s, i, other in others if other != label and low <= 100 * -s <= high][:negatives]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near, 1)}
    return found


def sample(seed, n=400):
    draw = random.Random(seed)
    # Coarse values make many equal scores; a third of the rows share one label.
    rows = [
        (i, [draw.randint(-2, 3) / 4 for _ in range(4)], draw.choice([0, 0, 1, 2, 3]), "x") for i in range(n)
    ]
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0]]
    rows += [(1000 + i, vector, 1, "x") for i, vector in enumerate(odd)]
    rows += [(None, [1.0] * 4, 1, "x"), (2001, [1.0] * 4, None, "x"), (2010, [0.0] * 4, 0, None)]
    return rows + rows[50:60]


@pytest.mark.parametrize("block", [4096, 20])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", block)
    rows = sample(block)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, window=(30, 90)).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(rows, 3, 4, (30, 90))


def test_without_rows_or_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "x"), (2, None, 1, "x")], SCHEMA)
    assert hn.hard_negatives(one, F.col("vec_id") == 2).count() == 0
    assert hn.hard_negatives(one, F.col("vec_id") == 1).count() == 0
