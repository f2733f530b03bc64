"""The slow-moving rule and the tables built around it.

A product-month is slow-moving when its last delivery is at least `recency_days`
before the start of the next month, or when less than `min_qty` was delivered. The
rule is absolute: it looks at one row at a time and never at other rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.calendar import next_month_start

RECENCY_DAYS = 30
MIN_QTY = 10.0


def slow_moving_columns(
    gap_days: Column, total_qty: Column, recency_days: int = RECENCY_DAYS, min_qty: float = MIN_QTY
) -> tuple[Column, Column]:
    """(is_slow_moving, reason) for a gap and a total; a null side counts as false."""
    recent = F.coalesce(gap_days >= F.lit(recency_days), F.lit(False))
    small = F.coalesce(total_qty < F.lit(min_qty), F.lit(False))
    flag = F.when(recent | small, F.lit(1)).otherwise(F.lit(0)).cast("int")
    reason = (
        F.when(recent & small, F.lit("recency_and_qty"))
        .when(recent, F.lit("recency"))
        .when(small, F.lit("qty"))
        .otherwise(F.lit("none"))
    )
    return flag, reason


def slow_moving_flag(
    movement: DataFrame, recency_days: int = RECENCY_DAYS, min_qty: float = MIN_QTY
) -> DataFrame:
    """One row per product-month of monthly movement with the flag and its reason."""
    flag, reason = slow_moving_columns(F.col("gap_days"), F.col("total_qty"), recency_days, min_qty)
    return movement.select("product_id", "month", flag.alias("is_slow_moving"), reason.alias("reason"))


def dormant_products(
    movement: DataFrame,
    through: dt.date | str = "2026-12-01",
    recency_days: int = RECENCY_DAYS,
    min_qty: float = MIN_QTY,
) -> DataFrame:
    """Apply the recency rule to every month from a product's first delivery month
    through `through`, including months without deliveries.

    Monthly movement has no row for a month without sales, so on its own the 30-day
    rule can hardly fire. Each existing row is expanded to the months up to the next
    row of the same product (or `through`), carrying its last sale day forward: one
    window per product, whose size is bounded by the number of calendar months.
    """
    through_col = F.to_date(F.lit(str(through)))
    by_product = Window.partitionBy("product_id").orderBy("month")
    rows = (
        movement.where(F.col("month") <= through_col)
        .select(
            "product_id",
            "month",
            "total_qty",
            F.date_sub(next_month_start(F.col("month")), F.col("gap_days")).alias("last_sale_day"),
            F.lead("month").over(by_product).alias("next_month"),
        )
    )
    last_covered = F.least(
        F.add_months(F.coalesce(F.col("next_month"), F.add_months(through_col, 1)), -1),
        through_col,
    )
    expanded = rows.select(
        "product_id",
        "last_sale_day",
        F.col("month").alias("sale_month"),
        "total_qty",
        F.explode(F.sequence(F.col("month"), last_covered, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    gap = F.datediff(next_month_start(F.col("month")), F.col("last_sale_day")).cast("int")
    total = F.when(F.col("month") == F.col("sale_month"), F.col("total_qty")).otherwise(F.lit(0.0))
    shaped = expanded.select("product_id", "month", gap.alias("gap_days"), total.alias("total_qty"))
    flag, reason = slow_moving_columns(F.col("gap_days"), F.col("total_qty"), recency_days, min_qty)
    return shaped.select(
        "product_id", "month", "gap_days", "total_qty", flag.alias("is_slow_moving"), reason.alias("reason")
    )


def product_month_panel(movement: DataFrame, stock_value: DataFrame) -> DataFrame:
    """Delivered movement beside month-end stock value, per product and month.

    A product-month with stock value but no delivered movement counts as slow.
    """
    flag, _ = slow_moving_columns(F.col("gap_days"), F.col("total_qty"))
    mv = movement.select("product_id", "month", "txn_count", "total_qty", "gap_days", flag.alias("is_slow_moving"))
    joined = mv.join(stock_value.select("product_id", "month", "stock_value"), ["product_id", "month"], "full")
    return joined.select(
        "product_id",
        "month",
        "txn_count",
        "total_qty",
        "gap_days",
        "stock_value",
        F.coalesce(F.col("is_slow_moving"), F.lit(1)).cast("int").alias("is_slow_moving"),
    )
