"""Hand-worked order follow-up, invoice matching, stock planning and forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from erpflow.operators import order_matching, stock_planning
from erpflow.plans import jobs

NOON = dt.datetime(2025, 1, 1, 12)


def test_deliveries_and_invoices_do_not_multiply_each_other(spark):
    orders = spark.createDataFrame(
        [(1, "S1", NOON, 100.0, "sale"), (2, "S1", NOON, None, "done"), (3, "", NOON, 5.0, "sale"), (4, "S4", NOON, 5.0, "draft")],
        "id long, name string, date_order timestamp_ntz, amount_total double, state string",
    )
    pickings = spark.createDataFrame([(10, 1, NOON), (11, 1, None), (12, None, NOON)], "id long, sale_id long, date_done timestamp_ntz")
    moves = spark.createDataFrame(
        [(10, "done", 4.0, 3.0), (11, "assigned", 2.0, 2.0), (11, "cancel", 9.0, 0.0), (12, "done", 50.0, 50.0), (None, "done", 1.0, 1.0)],
        "picking_id long, state string, product_uom_qty double, quantity double",
    )
    bills = spark.createDataFrame(
        [("S1", "posted", "out_invoice", 80.0, 20.0), ("S1", "posted", "out_refund", -10.0, 0.0), ("S1", "draft", "out_invoice", 7.0, 7.0), ("", "posted", "out_invoice", 3.0, 3.0)],
        "invoice_origin string, state string, move_type string, amount_total_signed double, amount_residual_signed double",
    )
    found = {r.order_id: tuple(r)[2:] for r in order_matching.order_to_cash(orders, pickings, moves, bills).collect()}
    assert found == {1: (100.0, 6.0, 3.0, NOON, 70.0, 20.0), 2: (None, 0.0, 0.0, None, 70.0, 20.0), 3: (5.0, 0.0, 0.0, None, 0.0, 0.0)}


def test_each_kind_of_mismatch_is_named(spark):
    names = ["billed_not_received", "not_billed", "overbilled", "underbilled", "matched"]
    orders = spark.createDataFrame([(i, n, 100.0, "purchase") for i, n in enumerate(names)], "id long, name string, amount_untaxed double, state string")
    pickings = spark.createDataFrame([(i, n, 1) for i, n in enumerate(names)] + [(9, "matched", 2)], "id long, origin string, picking_type_id long")
    types = spark.createDataFrame([(1, "incoming"), (2, "internal")], "id long, code string")
    moves = spark.createDataFrame([(i, "done", 2.0) for i in (1, 2, 3, 4, 9)] + [(0, "assigned", 2.0)], "picking_id long, state string, quantity double")
    bills = spark.createDataFrame(
        [(n, "posted", "in_invoice", -a) for n, a in zip(names, (100.0, 0.0, 100.03, 99.97, 60.0))] + [("matched", "posted", "in_invoice", -40.02)],
        "invoice_origin string, state string, move_type string, amount_untaxed_signed double",
    )
    rows = order_matching.three_way_match(orders, pickings, types, moves, bills).collect()
    assert {r.order_id: r.result for r in rows} == dict(enumerate(names))
    assert {r.order_id: r.received_qty for r in rows}[4] == 2.0


def test_reorder_covers_demand_less_free_and_expected_stock(spark):
    lines = spark.createDataFrame([(1, 90.0), (1, 90.0), (2, 9.0), (3, None)], "product_id long, quantity double")
    quants = spark.createDataFrame(
        [(1, 8, 30.0, 10.0), (1, 5, 99.0, 0.0), (2, 30, 500.0, None)], "product_id long, location_id long, quantity double, reserved_quantity double"
    )
    moves = spark.createDataFrame([(1, 1, "waiting", 5.0), (1, 1, "done", 7.0), (1, 2, "waiting", 7.0)], "product_id long, picking_type_id long, state string, product_uom_qty double")
    types = spark.createDataFrame([(1, "incoming"), (2, "outgoing")], "id long, code string")
    found = {r.product_id: tuple(r)[1:] for r in stock_planning.replenishment_plan(lines, quants, moves, types).collect()}
    assert found == {1: (2.0, 20.0, 5.0, 35.0), 2: (0.1, 500.0, 0.0, 0.0), 3: (0.0, 0.0, 0.0, 0.0)}


def test_stock_is_reconciled_with_copies_counted_once(spark):
    lines = spark.createDataFrame(
        [(1, "done", 1, 4, 8, 10.0), (1, "done", 1, 4, 8, 10.0), (2, " Done", 1, 8, 30, 4.0), (3, "assigned", 1, 4, 8, 9.0), (4, "done", 1, 8, 8, 3.0), (5, "done", 1, 4, 5, 3.0)],
        "id long, state string, product_id long, location_id long, location_dest_id long, quantity double",
    )
    quants = spark.createDataFrame([(1, 8, 6.0), (1, 8, 1.0), (2, 31, None), (1, 5, -4.0)], "product_id long, location_id long, quantity double")
    found = {(r.product_id, r.location_id): tuple(r)[2:] for r in stock_planning.reconcile_stock(lines, quants).collect()}
    assert found == {(1, 8): (6.0, 7.0, 1.0), (1, 30): (4.0, 0.0, -4.0), (2, 31): (0.0, 0.0, 0.0)}


def test_forecast_is_the_median_of_earlier_months(spark):
    month = lambda m: dt.date(2025, m, 1)
    sold = spark.createDataFrame(
        [(1, month(1), 10.0), (1, month(2), None), (1, month(3), 30.0), (1, month(4), 5.0), (2, month(3), 8.0), (3, month(4), 7.0)],
        "product_id long, month date, total_qty double",
    )
    rows = stock_planning.forecast_demand(sold, tested=["2025-04-01"], coming="2025-05-01", history_months=3).collect()
    assert {(r.product_id, r.month.month): (r.forecast_qty, r.actual_qty) for r in rows} == {
        (1, 4): (10.0, 5.0), (1, 5): (5.0, None), (2, 4): (8.0, 0.0), (2, 5): (4.0, None), (3, 5): (7.0, None),
    }


def test_forecast_is_closer_than_repeating_the_last_month(spark):
    source = data_dir("sf0.01")
    last = jobs.monthly_movement_job(spark, source).select("product_id", F.add_months("month", 1).alias("month"), "total_qty")
    tested = jobs.forecast_demand_job(spark, source).where("actual_qty IS NOT NULL").join(last, ["product_id", "month"], "left")
    ours, repeated = tested.selectExpr("sum(abs(forecast_qty - actual_qty))", "sum(abs(coalesce(total_qty, 0) - actual_qty))").first()
    assert ours < repeated
