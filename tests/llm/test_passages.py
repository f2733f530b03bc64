import random

import numpy as np

from erpflow.llm.decontaminate import contamination, index_phrases, passages, phrase_matches
from erpflow.llm.repeated_text import without_repeats


def test_windows_are_found_wherever_they_stand(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame(
        [(1, f"x, {item.upper()}! y"), (2, item.replace("delta", "dolta")), (3, "short item and short item"), (4, "item short")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(5, item), (60, "Short item"), (61, "short ITEM")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, items).collect()}
    assert found == {1: (13, 11, ["5"]), 2: (11, 0, []), 3: (5, 4, ["60", "61"]), 4: (2, 0, [])}


def test_proximity_matches_allow_other_order_and_words_between(spark):
    docs = spark.createDataFrame([(1, "a red b old chair c"), (2, "old x y z w red chair")], "doc_id long, text string")
    windows = passages(spark.createDataFrame([(1, "old red chair")], "item_id long, text string"))
    index = index_phrases(docs, windows)
    assert phrase_matches(docs, index).count() == 0
    assert [r.doc_id for r in phrase_matches(docs, index, slack=1).collect()] == [1]


def plain_contamination(text, items, size, slack):
    words = (text or "").split()
    hit, found, near = set(), set(), set()
    for item_id, item in items:
        item = (item or "").split()
        windows = [item[i : i + size] for i in range(max(1, len(item) - size + 1))] if item else []
        for window in windows:
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(str(item_id))
                if set(window) <= set(words[start : start + len(window) + slack]):
                    near.add(str(item_id))
    return len(words), len(hit), sorted(found), sorted(near)


def test_contamination_equals_a_comparison_of_all_places(spark):
    draw = random.Random(8)
    vocabulary = "the of a lamp oak pine desk chair sofa shelf table door é 12".split()
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 2, 4, 5, 9, 15])))) for i in range(12)]
    items += [(12, None), (13, ""), (14, items[5][1]), (15, "never seen"), (16, "the the the the the")]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(40)]
    for i in range(0, 40, 2):
        words = (draw.choice(items[:12])[1] or "").split()
        if i % 4:
            draw.shuffle(words)
        texts[i] += " " + " ".join(words)
    texts += [None, "", "the " * 50, items[5][1], " ".join(text for _, text in items if text) * 3]
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(texts)], "doc_id long, text string, phrases string, start int")
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string"), window_words=5, slack=2)
    rows = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.near_item_ids) for r in found.collect()}
    assert rows == {i: plain_contamination(text, items, 5, 2) for i, text in enumerate(texts)}


def repeated(texts, length):
    seen, removed = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                covered[i : i + length] = True
            seen.add(data[i : i + length])
        removed.append(bytes(b for b, c in zip(data, covered) if not c))
    return removed


def test_removed_bytes_equal_a_table_of_all_strings(spark):
    draw = random.Random(5)
    words = "die der oak é table ß lamp 12 of the".split()
    texts = [" ".join(draw.choices(words, k=draw.randrange(5, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=60))
    for i in range(0, 60, 3):
        texts[i] = texts[i][: draw.randrange(50)] + passage[draw.randrange(20) :] + texts[i]
    texts += ["a" * 1000, "b" + "a" * 150, "ab" * 200, None, "", texts[0], passage * 3, "a" * 99]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for length in (100, 30):
        found = {r.doc_id: bytes(r.kept) for r in without_repeats(docs, length).collect()}
        assert [found[i] for i in range(len(texts))] == repeated(texts, length)


def test_only_texts_with_candidates_are_shuffled(spark):
    docs = spark.createDataFrame([(1, "six old boats left"), (2, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "old boats")], "item_id long, text string")
    found = phrase_matches(docs, index_phrases(docs, passages(items)))
    assert "LeftSemi, BuildRight" in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.doc_id, r.item_id, r.starts) for r in found.collect()] == [(1, 7, [1])]
