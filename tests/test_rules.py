"""Hand-worked cases for movement, stock value, the slow-moving rule and the KPIs."""

import datetime as dt

import pytest

from erpflow.operators import kpis, movement, slow_moving, stock_value

LINE_SCHEMA = "product_id bigint, picking_id bigint, quantity double, moved_at timestamp_ntz"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([(4.0, "2024-01-01 08:00:00"), (3.0, "2024-01-02 23:59:59")], (2, 7.0, 3.5, 30, "recency_and_qty")),
        ([(10.0, "2024-01-03 12:00:00")], (1, 10.0, 10.0, 29, "none")),
        ([(50.0, "2024-04-01 00:00:00")], (1, 50.0, 50.0, 30, "recency")),
        ([(9.5, "2024-02-01 00:00:00")], (1, 9.5, 9.5, 29, "qty")),
        ([(20.0, "2024-01-15 10:00:00"), (None, "2024-01-15 11:00:00")], (2, 20.0, 20.0, 17, "none")),
        ([(None, "2024-01-31 10:00:00")], (1, None, None, 1, "none")),
    ],
)
def test_movement_and_flag_worked_cases(spark, rows, expected):
    lines = _lines(spark, [(1, 1, q, dt.datetime.fromisoformat(t)) for q, t in rows])
    mm = movement.monthly_movement_from_lines(lines)
    r = mm.first()
    flag = slow_moving.slow_moving_flag(mm).first()
    assert (r["txn_count"], r["total_qty"], r["avg_qty"], r["gap_days"], flag["reason"]) == expected


def test_latest_layer_not_sum_and_ties_to_highest_id(spark):
    layers = spark.createDataFrame(
        [
            (1, 7, 100.0, dt.datetime(2024, 1, 5)),
            (2, 7, -5.0, dt.datetime(2024, 1, 20)),
            (3, 8, 10.0, dt.datetime(2024, 1, 9, 1, 2, 3, 456000)),
            (4, 8, 20.0, dt.datetime(2024, 1, 9, 1, 2, 3, 456000)),
        ],
        "layer_id bigint, product_id bigint, remaining_value double, created_at timestamp_ntz",
    )
    got = {r["product_id"]: r["stock_value"] for r in stock_value.monthly_stock_value(layers).collect()}
    assert got == {7: 0.0, 8: 20.0}


def test_dormant_products_carry_last_sale_forward(spark):
    mm = movement.monthly_movement_from_lines(_lines(spark, [(1, 1, 50.0, dt.datetime(2024, 1, 20, 9))]))
    rows = slow_moving.dormant_products(mm, through="2024-03-01").orderBy("month").collect()
    assert [(r["month"].month, r["gap_days"], r["total_qty"], r["is_slow_moving"]) for r in rows] == [
        (1, 12, 50.0, 0),
        (2, 41, 0.0, 1),
        (3, 72, 0.0, 1),
    ]


def test_slow_moving_share_passing_case(spark):
    panel = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 25.0, 1), (2, dt.date(2024, 1, 1), 75.0, 0)],
        "product_id bigint, month date, stock_value double, is_slow_moving int",
    )
    r = kpis.slow_moving_share(panel).first()
    assert (r["numerator"], r["denominator"], r["ratio"], r["target_met"]) == (25.0, 100.0, 0.25, True)


def test_achievement_missing_months_and_zero_denominators(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 3), 50.0, "sale"), (2, dt.datetime(2024, 2, 3), 10.0, "draft")],
        "order_id bigint, ordered_at timestamp_ntz, amount_total double, state string",
    )
    targets = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 100.0), (dt.date(2024, 2, 1), 0.0), (dt.date(2024, 3, 1), 5.0), (dt.date(2024, 3, 15), 6.0)],
        "month date, target_sales double",
    )
    got = {r["month"].month: (r["numerator"], r["denominator"], r["ratio"], r["target_met"])
           for r in kpis.sales_achievement(orders, targets).collect()}
    assert got == {1: (50.0, 100.0, 0.5, False), 2: (0.0, 0.0, None, None), 3: (0.0, None, None, None)}
