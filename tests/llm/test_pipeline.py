"""The corpus pipeline on documents with missing and repeated ids. All texts are made up for the test."""

import os
import random

import corpus_pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, pipeline_note string"
WORDS = "the oak table stands in a small bright room near lamps and chairs while people talk about wood paint glass and stone".split()


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


def run(spark, folder, rows, items=()):
    spark.createDataFrame(rows, SHAPE).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_rows_are_judged_by_themselves(spark, tmp_path):
    passage = "seven green boats left the old harbour before dawn with salt rope and bread"
    clean = [(i, prose(i), "en", "a.org", 1, None) for i in range(30)]
    copies = [(40, prose(99), "en", "a.org", 1, None), (40, prose(99), "en", "a.org", 1, None), (None, prose(99), "en", "a.org", 1, None)]
    leaked = [(0, f"{prose(50)} {passage} {prose(51)}", "en", "a.org", 1, None), (None, f"{prose(52)} {passage}", "en", "a.org", 1, None)]
    unreadable = [(1, None, None, None, None, None), (2, "", "en", "", 0, "x"), (3, " \n ", None, "a.org", 3, None)]
    private = [(60, f"{prose(60)} Write to jo@mail.example.org today.", "en", "a.org", 1, None)]
    result = run(spark, tmp_path, clean + copies + leaked + unreadable + private, [(1, passage), (2, None)])
    texts = sorted(r.text for r in result.collect())
    assert texts == sorted([prose(i) for i in range(30)] + [prose(99), f"{prose(60)} Write to [EMAIL] today."])


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0


def test_documents_keep_their_columns_until_they_are_encoded(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
