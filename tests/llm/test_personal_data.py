"""All names, addresses and numbers here are made up for the tests."""

import re

from pyspark.sql import functions as F

from erpflow.llm.pii import KINDS, fit_span_model, personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": all(int(part) <= 255 for part in text.split(".")) if kind == "ip" else None,
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


TEXTS = [
    "a.b@c.de._x@d.e and x@y.z.w, a@b, @c.d, é.ü@x.yz",
    "1.2.3.4.5.6.7.8 300.1.1.1 010.000.255.255 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111111 4111  1111",
    "+1 (743) 555-3824. +49 30 1234 +12345678901234567 +1+23456789012",
    "1" * 30_000 + "." * 30_000 + "a" * 30_000 + "@b.c" + ".d" * 9_000,
    "𝄞 é +1 (743) 555-3824 𝄞 x@y.zz",
]


def test_strict_spans_equal_the_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in personal_data(docs).collect():
        for kind in KINDS:
            plain = [m.span() for m in re.finditer(PATTERNS[kind], TEXTS[row.doc_id]) if valid(kind, m[0])]
            assert [(s.start, s.end) for s in row[kind]] == plain, (row.doc_id, kind)


def test_trees_add_candidates_and_keep_strict_spans(spark):
    known = [(i, f"call +1 (743) 555-{1000 + i} or pay 12 of {i} 00{i} 5") for i in range(400)]
    noise = [(1000 + i, f"lot {i}-77-88-99-{i} bay 3") for i in range(400)]
    docs = spark.createDataFrame(known + noise, "doc_id long, text string")
    model = fit_span_model(docs)
    assert model is not None
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data(docs, model).collect()}
    assert all(found[i] == ["phone"] for i, _ in known)
    assert not any(found[i] for i, _ in noise)


def test_trees_learn_from_every_document(spark):
    only = " ".join(f"call +1 (743) 555-{1000 + i} or lot {i}-77-88-99-{i}," for i in range(100, 300))
    text = F.when(F.col("id") == 70_001, only).otherwise("nothing here")
    assert fit_span_model(spark.range(200_000).select(F.col("id").alias("doc_id"), text.alias("text"))) is not None


def test_items_side_by_side_are_found(spark):
    texts = {
        "pay 4111111111111111 5500000000000004 now": "pay [CARD] [CARD] now",
        "or 12 4111 1111 1111 1111 5500 0000 0000 0004.": "or 12 [CARD] [CARD].",
        "call +1 (743) 555-3824 190.137.223.204 today": "call [PHONE] [IP] today",
        "call +33 1 23 45 67 89 4111 1111 1111 1111": "call [PHONE] [CARD]",
        "lot 12 34 56 78 90 12 34 56 78 90 12 34": "lot 12 34 56 78 90 12 34 56 78 90 12 34",
    }
    known = [(100 + i, f"call +1 (743) 555-{1000 + i} or pay 4111 1111 1111 1111 or 4111111111111111, lot {i}-77-88-99-{i}") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), *known], "doc_id long, text string")
    model = fit_span_model(docs)
    assert model is not None
    for judge in (model, None):
        found = redact(docs.where("doc_id < 100"), judge).orderBy("doc_id").collect()
        assert [r.text for r in found] == list(texts.values())


def test_redaction_replaces_spans_only(spark):
    docs = spark.createDataFrame([(1, "é mail a@b.cd, call +1 (743) 555-3824!", 5), (2, None, 6), (3, "none", 7)], "doc_id long, text string, email int")
    assert [tuple(r) for r in redact(docs).orderBy("doc_id").collect()] == [
        (1, "é mail [EMAIL], call [PHONE]!", 5), (2, None, 6), (3, "none", 7),
    ]
