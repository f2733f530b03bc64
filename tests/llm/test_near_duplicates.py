import random

import xxhash

from erpflow.llm.components import connected_components
from erpflow.llm.simhash import fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits_of_shingle_hashes():
    for text in ("", "One", "one two", "One two THREE", "a b c a b c a b c d", "Äpfel und ÄPFEL und Birnen"):
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("oak pine desk lamp chair shelf table sofa".split(), k=80)) for _ in range(30)]
    for _ in range(90):
        words = draw.choice(texts).split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0]] * 5 + ["", "  "]
    codes = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        smallest = [min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3) for a in codes]
        changed, group = smallest != group, smallest
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 5


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + hub + [(7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
