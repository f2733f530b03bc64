"""Costs along an order, incremental refresh, customer summaries and order suggestions on small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from erpflow.operators import costing, customers, order_matching
from erpflow.operators.movement import monthly_movement
from erpflow.operators.ordered_scan import RANGE, in_ranges, last_known, running_sum
from erpflow.operators.receipts import predict_receipt_dates
from erpflow.plans import incremental, jobs
from erpflow.sources.tables import read_source

DAY = dt.datetime(2025, 1, 1)


@pytest.fixture
def small_ranges(spark):
    """Keep the ranges of small test tables apart."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


@pytest.mark.usefixtures("small_ranges")
def test_a_busy_key_is_scanned_in_several_ranges(spark):
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 1, 1, 2, None]), i, draw.randint(1, 9), draw.choice([None, None, i])) for i in range(3000)]
    ranged = in_ranges(spark.createDataFrame(rows, "k long, at long, n long, seen long"), ["k", "at"])
    assert ranged.where("k = 1").select(RANGE).distinct().count() > 2
    found = last_known(running_sum(ranged, ["k"], ["at"], "n", "upto"), ["k"], ["at"], {"latest": F.col("seen")})
    totals, latest, expected = {}, {}, {}
    for k, at, n, seen in rows:
        totals[k] = totals.get(k, 0) + n
        latest[k] = latest.get(k) if seen is None else seen
        expected[at] = (k, totals[k], latest[k])
    assert {r["at"]: (r.k, r.upto, r.latest) for r in found.collect()} == expected


@pytest.mark.usefixtures("small_ranges")
def test_units_are_issued_in_the_order_they_came(spark):
    draw = random.Random(9)
    layers = [(i, 1 if i % 3 else 2, DAY + dt.timedelta(days=draw.randint(0, 200)), float(draw.choice([-3, -2, -1, 0, 1, 2, 4])), float(i)) for i in range(600)]
    found = costing.fifo_cost(spark.createDataFrame(layers, "id long, product_id long, create_date timestamp_ntz, quantity double, unit_cost double"))
    expected = {}
    for product in (1, 2):
        units = {True: [], False: []}
        for i, p, _, quantity, _ in sorted(layers, key=lambda r: (r[2], r[0])):
            if p == product:
                units[quantity < 0] += [i] * int(abs(quantity))
        for n in range(max(map(len, units.values()))):
            pair = tuple(u[n] if n < len(u) else None for u in (units[True], units[False]))
            expected[pair] = expected.get(pair, 0) + 1
    assert {(r.issue_id, r.receipt_id): r.quantity for r in found.collect()} == expected


def test_refresh_computes_only_what_changed(spark, tmp_path):
    names = ("stock_move_line", "stock_move", "stock_picking", "stock_picking_type")
    sources = {name: read_source(spark, data_dir("sf0.001"), name) for name in names}
    first = incremental.refresh_monthly_movement(sources, str(tmp_path))
    assert {r.change for r in first.collect()} == {"added"}
    assert incremental.refresh_monthly_movement(sources, str(tmp_path)).count() == 0
    delivered = jobs.delivery_margin_job(spark, data_dir("sf0.001")).first()
    lines = sources["stock_move_line"].where(F.col("id") != delivered.line_id)
    changed = incremental.refresh_monthly_movement(sources | {"stock_move_line": lines}, str(tmp_path)).collect()
    assert [(r.product_id, r.month) for r in changed] == [(delivered.product_id, delivered.delivered_at.date().replace(day=1))]
    full = monthly_movement(lines, *(sources[n] for n in names[1:]))
    table = incremental.read_table(spark, str(tmp_path), incremental.MONTHLY)
    assert_same_rows([tuple(r) for r in table.select(full.columns).collect()], [tuple(r) for r in full.collect()], full.columns)


def test_a_new_month_reads_no_earlier_orders(spark, tmp_path):
    def orders(month, partners):
        rows = [(p, "sale", dt.datetime(2025, month, 3)) for p in partners]
        return spark.createDataFrame(rows, "partner_id long, state string, date_order timestamp_ntz")

    customers.store_monthly_customers(orders(1, range(500)), str(tmp_path))
    customers.store_monthly_customers(orders(2, range(400, 900)).unionAll(orders(1, [7] * 9)), str(tmp_path), since="2025-02-01")
    found = {(r.period, r.period_start.month): (r.orders, r.customers) for r in customers.active_customers(spark, str(tmp_path)).collect()}
    assert found["month", 1][0] == 500 and found["quarter", 1][0] == found["year", 1][0] == 1000
    assert found["year", 1][1] == pytest.approx(900, rel=0.03)


def test_suggestions_allow_one_wrong_character(spark):
    orders = spark.createDataFrame(
        [(1, "P0012", 5), (2, "P0013", 6), (3, " p0012 ", 6), (4, None, 6), (5, " ", 6)], "id long, name string, partner_id long"
    )
    origins = ["P0012", "p 0012", "P012", "PX0013", "P0021", "Q0014", "", None, " \t", "P00"]
    pickings = spark.createDataFrame([(i, o, 6, 1) for i, o in enumerate(origins)], "id long, origin string, partner_id long, picking_type_id long")
    types = spark.createDataFrame([(1, "incoming")], "id long, code string")
    found = {r.picking_id: (r.order_id, r.edits) for r in order_matching.suggest_receipt_orders(pickings, types, orders).collect()}
    assert found == {1: (3, 0), 2: (3, 1), 3: (2, 1), 4: (None, None), 5: (None, None), 9: (None, None)}


def test_predictions_ignore_what_is_not_known_yet(spark):
    receipts = jobs.purchase_receipts_job(spark, data_dir("sf0.01"))
    later = receipts.withColumn("last_received_at", F.when(
        F.col("last_received_at") >= F.lit("2026-07-01").cast("timestamp_ntz"), F.col("last_received_at") + F.expr("INTERVAL 90 DAYS")
    ).otherwise(F.col("last_received_at")))
    one, two = ({r.order_id: r.expected_at for r in predict_receipt_dates(t, "2026-07-01").collect()} for t in (receipts, later))
    assert one == two and None not in one.values()
