"""Approximate statistics stay within their allowed error of exact brute-force values."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from erpflow.functions.calendar import fractional_days, month_start
from erpflow.plans import jobs


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_active_products_within_five_percent(spark, dataset):
    src = data_dir(dataset)
    got = {r["month"]: (r["lines"], r["products"]) for r in jobs.approx_active_products_job(spark, src).collect()}
    movement = jobs.monthly_movement_job(spark, src)
    exact = {
        r["month"]: (r["lines"], r["products"])
        for r in movement.groupBy("month").agg(F.sum("txn_count").alias("lines"), F.count(F.lit(1)).alias("products")).collect()
    }
    assert set(got) == set(exact)
    for month, (lines, products) in exact.items():
        assert got[month][0] == lines
        assert got[month][1] >= 1
        assert abs(got[month][1] - products) <= 0.05 * products


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_delay_quantiles_are_close_in_rank(spark, dataset):
    src = data_dir(dataset)
    got = {r["month"]: r for r in jobs.approx_receipt_delay_quantiles_job(spark, src).collect()}
    receipts = jobs.purchase_receipts_job(spark, src).where(
        F.col("state").isin("purchase", "done") & F.col("last_received_at").isNotNull()
    )
    delays = {}
    for r in receipts.select(
        month_start(F.col("last_received_at")).alias("month"),
        fractional_days(F.col("planned_at"), F.col("last_received_at")).alias("d"),
    ).collect():
        delays.setdefault(r["month"], []).append(r["d"])
    assert set(got) == set(delays)
    for month, values in delays.items():
        values.sort()
        n = len(values)
        assert got[month]["orders"] == n
        for q, column in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[month][column]]
            assert positions, f"{column} of {month} is not one of the month's delays"
            assert min(abs(p - target) for p in positions) <= slack
