"""Conversation repair against a search over all sequences of edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from erpflow.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def cheapest(rows):
    """The cheapest edits, by cost and then by their initials, searched one edit at a time."""
    sound = re.compile("(s?(ua)+)?")
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, initials, lines = heapq.heappop(queue)
        if at == len(rows) and sound.fullmatch(initials):
            return cost, audit, lines

        def go(more, edit, step, role=None, text=""):
            now = initials + role[:1] if role else initials
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + more, audit + edit, at + step, now, lines + ((f"{role}:{text}",) if role else ())))

        for role in ("user", "assistant"):
            go(5, "I", 0, role)
        if at < len(rows):
            role, text, fault = rows[at]
            go(2, "D", 1)
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                if role[:1] in ("s", "u", "a"):
                    go(extra, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(1 + extra, "R", 1, new, text)


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faulty = set(), []
    for _, role, text in rows:
        body = re.sub("[\x20\x09-\x0d]", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        faulty.append((role, text, fault))
    cost, audit, lines = cheapest(faulty)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faulty, faulty[1:]))
    faults = [sum(f == name for _, _, f in faulty) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk", [1 << 14, 3])
def test_equals_a_search_over_all_edits(spark, chunk):
    draw = random.Random(chunk)
    conversations = {}
    for conv in range(150):
        turns = draw.sample([None, *range(-2, 12)], draw.randint(1, 7))
        conversations[conv] = [
            (t, draw.choice(["user", "assistant", "assistant", "system", "tool", " "]), draw.choice(["Yes.", "No!\n", "Why", "", " \t", "é?", "So. "]))
            for t in turns
        ]
    conversations[None] = [(1, "assistant", "Yes."), (2, "assistant", "No.")]
    rows = [(conv, *row, 7) for conv, members in conversations.items() for row in members]
    found = cr.summaries(cr.edited_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), chunk)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {conv: expected(members) for conv, members in conversations.items()}


def test_repeated_rows_and_nulls(spark):
    rows = [(1, 1, "user", "Hi.", 0)] * 9 + [(1, None, None, None, 0), (1, 2, "assistant", "Hello.", 0)]
    edited = cr.edited_rows(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert [(r.edit, r.fault) for r in edited] == [("Delete", "blank"), ("Keep", None), *[("Delete", "duplicate")] * 8, ("Keep", None)]
    assert cr.summaries(cr.edited_rows(spark.createDataFrame([], SCHEMA))).count() == 0
