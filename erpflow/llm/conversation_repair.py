"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user turn and
an assistant turn. Rows are kept, deleted or given another role, and empty turns are inserted.
What it costs to finish a conversation depends only on the kind of turn before, so the costs at a
row are a vector of four numbers. Less their smallest, these vectors take few values, and tables
give the vector before every possible block of rows from the one after it.

1. The rows of a conversation, reduced to one byte each, are read from the last to the first,
   and each block costs one look-up. Long conversations are cut into chunks, each with the vector
   at its end.
2. The chunks meet the texts again in their order. Each block is expanded backward from its
   vector, and the edits are then chosen forward. Every edit taken lies on a cheapest way, and the
   first by name wins, so equally cheap repairs always end the same.

Both steps stream over sorted rows, and a task never holds more than one chunk of a conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 14
BLOCK = 4
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
"""What the edits cost, and what is added for a truncated row that is not deleted."""
NEVER = 1000
WHITE = " \t\n\x0b\x0c\r"
FAULTS = [None, "truncated", "blank", "duplicate"]
ROLES = ["other", "system", "user", "assistant"]
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
EXPECTED = [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]
"""After each kind of turn, the user or assistant turn that may follow."""
EDITED = "conv_id long, turn long, role string, text string, fault string, edit string, repaired_role string"
SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
CHUNKS = "conv_id long, turn long, role string, digest binary, part int, codes binary, vector int"


def _after_keeping(state: int, role: int) -> int | None:
    """The state after a row with this role (its place in ROLES), or None where it may not stand."""
    if role == AFTER_SYSTEM:
        return AFTER_SYSTEM if state == START else None
    return role if role and EXPECTED[state] == role else None


def _before_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs of each state when empty turns may be inserted first."""
    after = [min(costs[s], INSERT + costs[EXPECTED[s]]) for s in range(4)]
    return tuple(min(costs[s], INSERT + after[EXPECTED[s]]) for s in range(4))


def _ways(costs: tuple[int, ...], state: int, code: int) -> list[tuple[str, int, int]]:
    """The edits of a row, with the state after it and the cost from here on, in the order of their names."""
    fault, role = divmod(code, 4)
    ways = [("Delete", state, DELETE + costs[state])]
    if FAULTS[fault] in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        kept, expected = _after_keeping(state, role), EXPECTED[state]
        if kept is not None:
            ways.append(("Keep", kept, KEEP + extra + costs[kept]))
        ways.append(("Rerole", expected, REROLE + extra + costs[expected]))
    return ways


def _before(costs: tuple[int, ...], code: int) -> tuple[int, ...]:
    """The costs before a row, from those after it."""
    return _before_inserts([min(cost for _, _, cost in _ways(costs, state, code)) for state in range(4)])


class BlockTables:
    """All normalised cost vectors, and which one stands before any block of rows."""

    def __init__(self):
        end = _before_inserts([0, NEVER, NEVER, 0])
        self.vectors, steps = [end], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for code in range(16):
                before = _before(vector, code)
                before = tuple(c - min(before) for c in before)
                if before not in self.vectors:
                    self.vectors.append(before)
                row.append(self.vectors.index(before))
            steps.append(row)
        self.steps = np.array(steps, np.uint8)
        table = np.arange(len(steps), dtype=np.uint8)[:, None]
        for _ in range(BLOCK):  # a row before those that the table covers
            table = self.steps[table].transpose(0, 2, 1).reshape(len(steps), -1)
        self.blocks = table

    def at_block_ends(self, codes: bytes, vector: int) -> tuple[int, list[tuple[bytes, int]]]:
        """The vector before the rows, and each block with the vector after it; the first may be short."""
        blocks = []
        for end in range(len(codes), 0, -BLOCK):
            block = codes[max(0, end - BLOCK) : end]
            blocks.append((block, vector))
            if len(block) == BLOCK:
                place = 0
                for code in block:
                    place = place * 16 + code
                vector = int(self.blocks[vector, place])
            else:
                for code in reversed(block):
                    vector = int(self.steps[vector, code])
        return vector, blocks[::-1]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


@lru_cache(maxsize=1 << 17)
def _expand(block: bytes, vector: int, state: int) -> tuple[list[tuple[list[str], str, str | None]], int]:
    """For each row of a block the roles inserted before it, its edit and its new role; and the state after."""
    after = [block_tables().vectors[vector]]
    for code in reversed(block):
        after.append(_before(after[-1], code))
    edits = []
    for code, (before, costs) in zip(block, pairwise(reversed(after))):
        inserted = []
        while True:
            ways = {edit: following for edit, following, cost in _ways(costs, state, code) if cost == before[state]}
            if "Delete" in ways or before[state] != INSERT + before[EXPECTED[state]]:
                break
            state = EXPECTED[state]
            inserted.append(ROLES[state])
        edit = min(ways)
        state = ways[edit]
        edits.append((inserted, edit, None if edit == "Delete" else ROLES[state]))
    return edits, state


def _closing(state: int) -> list[str]:
    """The roles to insert after a conversation's last row."""
    roles = []
    while state not in (START, AFTER_ASSISTANT):
        state = EXPECTED[state]
        roles.append(ROLES[state])
    return roles


def _code(fault: Column) -> Column:
    """One number for each row: its first fault, and its role by initial."""
    role = sum((F.when(F.col("role").startswith(r[0]), i).otherwise(0) for i, r in enumerate(ROLES) if i), F.lit(0))
    return (4 * fault + role).cast("int")


def edited_rows(conversations: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every row with its fault and its edit, and the inserted rows, in the repaired order.

    `conversations` has conv_id, turn, role and text. Rows are taken by turn, null turns first, and
    rows of one turn by role and by a digest of their text. Faults are `blank` (white space only),
    `duplicate` (role and text occurred earlier) and `truncated` (no sentence end); the first that
    holds counts. Blank rows and duplicates are deleted. Roles count by their initial; a null role or
    text counts as one space, and rows with a null conv_id form one conversation.

    Returns conv_id, turn, role, text, fault, edit (Delete, Insert, Keep or Rerole) and repaired_role.
    Inserted rows have no turn and role and an empty text. The rows of a conversation follow each
    other in one partition.
    """
    space = F.lit(" ")
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    trimmed = F.rtrim("text", F.lit(WHITE))
    ending = F.when(trimmed == "", 2).when(~F.right(trimmed, F.lit(1)).isin(*".!?"), 1).otherwise(0)
    slim = rows.select("conv_id", "turn", "role", "digest", ending.alias("fault")).repartition("conv_id")
    equal = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = F.when((F.col("fault") != 2) & (F.row_number().over(equal) > 1), 3).otherwise(F.col("fault"))
    coded = slim.select("conv_id", "turn", "role", "digest", _code(fault).alias("code"))
    backward = coded.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("digest"), F.desc("code"))
    chunks = backward.mapInArrow(_chunks(chunk_rows), CHUNKS).withColumn("text", F.lit(None).cast("string"))
    both = rows.unionByName(chunks, allowMissingColumns=True)
    forward = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "digest", F.desc_nulls_last("part")
    )
    return forward.select("conv_id", "turn", "role", "text", "codes", "vector").mapInArrow(_edit, EDITED)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: str, most_characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, kinds = zip(*(c.split() for c in schema.split(", ")))

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*held), kinds)], names=list(names))

    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += 100 + sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if characters > most_characters:
            yield batch()
            held, characters = [], 0
    if held:
        yield batch()


def _chunks(chunk_rows: int):
    """Read the rows' codes from each conversation's end to its start; cut them into chunks.

    Chunks are numbered from the end and carry the sort key of their first row.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tables = block_tables()
        codes, vector, first, part = bytearray(), 0, None, 0
        for conv_id, turn, role, digest, code in _rows(batches):
            if first and (conv_id != first[0] or len(codes) == chunk_rows):
                chunk = bytes(reversed(codes))
                yield *first, part, chunk, vector
                same = conv_id == first[0]
                vector, part = (tables.at_block_ends(chunk, vector)[0], part + 1) if same else (0, 0)
                codes.clear()
            codes.append(code)
            first = conv_id, turn, role, digest
        if first:
            yield *first, part, bytes(reversed(codes)), vector

    return lambda batches: _batches(chunks(batches), CHUNKS)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each chunk's codes, then its rows, and give every row its edit."""
    tables = block_tables()

    def edited() -> Iterator[tuple]:
        current, state, pending = object(), START, deque()
        for conv_id, turn, role, text, codes, vector in _rows(batches):
            if conv_id != current:
                yield from ((current, None, None, "", None, "Insert", r) for r in _closing(state))
                current, state = conv_id, START
            if codes is not None:
                for block, after in tables.at_block_ends(codes, vector)[1]:
                    edits, state = _expand(block, after, state)
                    pending.extend(zip(block, edits))
                continue
            code, (inserted, edit, new_role) = pending.popleft()
            yield from ((conv_id, None, None, "", None, "Insert", r) for r in inserted)
            yield conv_id, turn, role, text, FAULTS[code // 4], edit, role if edit == "Keep" else new_role
        yield from ((current, None, None, "", None, "Insert", r) for r in _closing(state))

    return _batches(edited(), EDITED)


def summaries(edited: DataFrame) -> DataFrame:
    """One row for each conversation of `edited_rows`: its faults, the edits' cost and initials, and a digest.

    `gaps` are turns missing between the first and the last, `illegal` neighbouring rows whose roles
    do not follow each other, and `repaired_sha256` the digest of the repaired `role:text` lines.
    """
    return edited.mapInArrow(_summarise, SUMMARY)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cost = {"Keep": KEEP, "Rerole": REROLE, "Delete": DELETE, "Insert": INSERT}

    def summed() -> Iterator[tuple]:
        current, found = object(), None
        for conv_id, turn, role, text, fault, edit, repaired_role in _rows(batches):
            if conv_id != current:
                if found:
                    yield finished(current, found)
                current, before, last_turn, lines = conv_id, None, None, count()
                found = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": [], "digest": hashlib.sha256()}
            found["cost"] += cost[edit] + (TRUNCATED if fault == "truncated" and edit != "Delete" else 0)
            found["audit"].append(edit[0])
            if fault:
                found[fault] += 1
            if role is not None:
                if before is not None and before[:1] + role[:1] not in ("su", "ua", "au"):
                    found["illegal"] += 1
                before = role
            if turn is not None:
                if last_turn is not None and turn != last_turn:
                    found["gaps"] += turn - last_turn - 1
                last_turn = turn
            if edit != "Delete":
                found["digest"].update(("\n" * (next(lines) > 0) + f"{repaired_role}:{text}").encode())
        if found:
            yield finished(current, found)

    def finished(conv_id: int | None, found: dict) -> tuple:
        *numbers, audit, digest = found.values()
        return conv_id, *numbers, "".join(audit), digest.hexdigest()

    return _batches(summed(), SUMMARY)
