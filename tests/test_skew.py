"""Hot keys: one product holding a third of all rows gives the same answer as brute force."""

import datetime as dt
import random
from collections import defaultdict

from erpflow.operators import movement, stock_value, typed_tables


def _build(spark):
    # Made-up transfers, moves and lines for the test: product 1 gets every third line.
    rng = random.Random(11)
    types = [(1, "outgoing"), (2, "incoming"), (3, "Outgoing ")]
    pickings = [(p, rng.choice(["done", " Done", "cancel", "DONE "]), rng.choice([1, 2, 3])) for p in range(1, 201)]
    moves = [(m, rng.randint(1, 220) if m % 17 else None) for m in range(1, 1501)]
    lines = []
    for i in range(1, 4501):
        product = 1 if i % 3 == 0 else rng.randint(2, 60)
        qty = None if i % 97 == 0 else float(rng.randint(1, 30))
        when = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 400), microseconds=rng.randint(0, 999999))
        row = (i, rng.randint(1, 1600), product, qty, rng.choice(["done", " done ", "Done", "cancel"]), when)
        lines.append(row)
        if i % 50 == 0:
            lines.append(row)  # a repeated extract row counts twice
    sml = spark.createDataFrame(lines, "id bigint, move_id bigint, product_id bigint, quantity double, state string, date timestamp_ntz")
    sm = spark.createDataFrame(moves, "id bigint, picking_id bigint")
    sp = spark.createDataFrame(pickings, "id bigint, state string, picking_type_id bigint")
    spt = spark.createDataFrame(types, "id bigint, code string")
    return lines, moves, pickings, types, sml, sm, sp, spt


def _brute_force(lines, moves, pickings, types):
    outgoing = {t for t, code in types if code.strip(" ").lower() == "outgoing"}
    done_out = {p for p, state, t in pickings if state.strip(" ").lower() == "done" and t in outgoing}
    move_picking = dict(moves)
    groups = defaultdict(list)
    for _id, move_id, product, qty, state, when in lines:
        if state.strip(" ").lower() != "done" or move_picking.get(move_id) not in done_out:
            continue
        groups[(product, when.date().replace(day=1))].append((qty, when))
    out = {}
    for (product, month), rows in groups.items():
        qs = [q for q, _ in rows if q is not None]
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        last = max(w for _, w in rows).date()
        out[(product, month)] = (
            len(rows), sum(qs) if qs else None, sum(qs) / len(qs) if qs else None, max(qs) if qs else None, (nxt - last).days
        )
    return out


def test_monthly_movement_with_a_hot_product(spark):
    lines, moves, pickings, types, sml, sm, sp, spt = _build(spark)
    got = {
        (r["product_id"], r["month"]): (r["txn_count"], r["total_qty"], r["avg_qty"], r["max_qty"], r["gap_days"])
        for r in movement.monthly_movement(sml, sm, sp, spt).collect()
    }
    want = _brute_force(lines, moves, pickings, types)
    assert set(got) == set(want)
    hot = sum(v[0] for k, v in want.items() if k[0] == 1)
    assert hot * 3 >= sum(v[0] for v in want.values()) * 0.9  # product 1 really is hot
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_latest_layer_with_a_hot_product(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1, 3001):
        product = 1 if i % 3 == 0 else rng.randint(2, 40)
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 200))  # many exact ties
        rows.append((i, product, float(rng.randint(-50, 500)), when))
    layers = spark.createDataFrame(rows, "id bigint, product_id bigint, remaining_value double, create_date timestamp_ntz")
    got = {(r["product_id"], r["month"]): r["stock_value"]
           for r in stock_value.monthly_stock_value(typed_tables.project(layers, [
               ("layer_id", "id", "long"), ("product_id", "product_id", "long"),
               ("remaining_value", "remaining_value", "double"), ("created_at", "create_date", "millis")])).collect()}
    best = {}
    for i, product, value, when in rows:
        key = (product, when.date().replace(day=1))
        if key not in best or (when, i) > best[key][0]:
            best[key] = ((when, i), value)
    assert got == {k: max(v, 0.0) for k, (_, v) in best.items()}
