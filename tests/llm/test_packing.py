"""Packing: nothing lost, nothing overlapping, and about as few sequences as possible."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from erpflow.llm import packing, words


def check(rows, capacity):
    """The sequences' fill levels; offsets must leave no gap."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity or len(places) == 1
    return sorted(sum(n for _, n in places) for places in sequences.values())


@pytest.mark.parametrize("per_task", [100_000, 200])
def test_every_item_has_its_place(spark, monkeypatch, per_task):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", per_task)
    draw = random.Random(5)
    lengths = [draw.choice([1, 2, 3, 10, 40, 64, draw.randint(1, 64)]) for _ in range(2000)] + [64] * 10
    items = spark.createDataFrame([(i, n, "x", i) for i, n in enumerate(lengths)], "id long, length int, offset string, item long")
    rows = packing.pack(items.repartition(4), capacity=64).collect()
    assert sorted((r.id, r.length, r.item) for r in rows) == [(i, n, i) for i, n in enumerate(lengths)]
    fewest = max(-(-sum(lengths) // 64), sum(n > 32 for n in lengths))  # two longer than half never share
    assert fewest <= len(check(rows, 64)) <= fewest * 1.005 + 1


def test_items_that_cannot_share_a_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 10)
    rows = packing.pack(spark.range(95).selectExpr("id", "40L AS length"), capacity=64).collect()
    assert len({r.sequence_id for r in rows}) == 95


def test_odd_lengths_and_no_items(spark):
    items = spark.createDataFrame([(None,), (0,), (-3,), (100,), (7,), (7,)], "length long")
    rows = packing.pack(items, capacity=10).collect()
    assert sorted((r.length is None, r.length) for r in rows if r.length is not None) == [(False, n) for n in (-3, 0, 7, 7, 100)]
    assert len(rows) == 6 and len({r.sequence_id for r in rows}) == 3
    assert packing.pack(items.limit(0), capacity=10).count() == 0


def test_documents_are_cut_only_when_too_long(spark):
    texts = ["One two  Three", None, "", "word " * 30, "it's <|endoftext|>", "One two  Three"]
    docs = spark.createDataFrame([(i % 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    definition = words.read_tokenizer("word_bpe_49k.json")
    rows = packing.cut_documents(docs, definition, end_id=1, capacity=8).collect()
    library, expected = Tokenizer.from_str(definition), []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(i % 5, s // 8, s, len(ids[s : s + 8]), zlib.crc32(np.array(ids[s : s + 8], "<u4").tobytes())) for s in range(0, len(ids), 8)]
    assert sorted((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows) == sorted(expected)
