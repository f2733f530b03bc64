"""The five business KPIs, per month, and the vendor lead-time view.

Each monthly KPI returns month, numerator, denominator, ratio and target_met. The
state lists and thresholds are parameters; the defaults are the business goals:
sales at 100% of target, 70% quotation conversion, 90% of receipts on time, spend at
most 90% of budget and slow movers at most 25% of stock value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.calendar import fractional_days, month_start

CONFIRMED_SALES = ("sale", "done")
CONFIRMED_PURCHASES = ("purchase", "done")
KPI_COLUMNS = ["month", "numerator", "denominator", "ratio", "target_met"]


def ratio_of(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is null or zero."""
    return F.when(denominator != F.lit(0.0), numerator / denominator)


def _finish(df: DataFrame, meets, keys: Sequence[str] = ()) -> DataFrame:
    ratio = ratio_of(F.col("numerator"), F.col("denominator"))
    return df.select(
        *keys,
        "month",
        F.col("numerator").cast("double").alias("numerator"),
        F.col("denominator").cast("double").alias("denominator"),
        ratio.alias("ratio"),
        meets(ratio).alias("target_met"),
    )


def monthly_amount(orders: DataFrame, states: Sequence[str]) -> DataFrame:
    """Sum of amount_total of orders in `states` per month of ordered_at."""
    return (
        orders.where(F.col("state").isin(list(states)))
        .groupBy(month_start(F.col("ordered_at")).alias("month"))
        .agg(F.sum("amount_total").alias("amount"))
    )


def monthly_plan(plan: DataFrame, value: str) -> DataFrame:
    """Plan values moved to the first of their month; a month given twice is ambiguous (null)."""
    return (
        plan.where(F.col("month").isNotNull())
        .groupBy(month_start(F.col("month")).alias("month"))
        .agg(F.count(F.lit(1)).alias("entries"), F.first(value, ignorenulls=False).alias("value"))
        .select("month", F.when(F.col("entries") == 1, F.col("value")).alias("plan"))
    )


def _against_plan(actual: DataFrame, plan: DataFrame) -> DataFrame:
    # Both sides hold one row per month, so this join stays small whatever the data size.
    joined = actual.join(plan, "month", "full")
    return joined.select(
        "month",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("numerator"),
        F.col("plan").alias("denominator"),
    )


def sales_achievement(
    sales_orders: DataFrame, sales_targets: DataFrame, states: Sequence[str] = CONFIRMED_SALES, goal: float = 1.0
) -> DataFrame:
    """Confirmed sales per month against the monthly target; met at ratio >= goal."""
    df = _against_plan(monthly_amount(sales_orders, states), monthly_plan(sales_targets, "target_sales"))
    return _finish(df, lambda r: r >= F.lit(goal))


def sales_conversion(
    sales_orders: DataFrame, states: Sequence[str] = CONFIRMED_SALES, goal: float = 0.7
) -> DataFrame:
    """Share of the month's quotations and orders that are confirmed; met at >= goal.

    Every order of the month is in the denominator, cancelled and misspelt ones too.
    """
    df = sales_orders.groupBy(month_start(F.col("ordered_at")).alias("month")).agg(
        F.count_if(F.col("state").isin(list(states))).alias("numerator"),
        F.count(F.lit(1)).alias("denominator"),
    )
    return _finish(df, lambda r: r >= F.lit(goal))


def _counted_receipts(purchase_receipts: DataFrame, states: Sequence[str]) -> DataFrame:
    return purchase_receipts.where(
        F.col("state").isin(list(states)) & F.col("last_received_at").isNotNull()
    ).select(
        "vendor_id",
        month_start(F.col("last_received_at")).alias("month"),
        (F.to_date("last_received_at") <= F.to_date("planned_at")).alias("on_time"),
        "ordered_at",
        "planned_at",
        "last_received_at",
    )


def vendor_on_time(
    purchase_receipts: DataFrame,
    by: Sequence[str] = (),
    states: Sequence[str] = CONFIRMED_PURCHASES,
    goal: float = 0.9,
) -> DataFrame:
    """Share of confirmed orders whose last receipt came on or before the planned day,
    by month of that receipt (and by `by`, such as the vendor). Met at >= goal."""
    keys = [*by, "month"]
    df = (
        _counted_receipts(purchase_receipts, states)
        .groupBy(*keys)
        .agg(F.count_if("on_time").alias("numerator"), F.count(F.lit(1)).alias("denominator"))
    )
    return _finish(df, lambda r: r >= F.lit(goal), keys=by)


def budget_adherence(
    purchase_orders: DataFrame,
    purchase_budgets: DataFrame,
    states: Sequence[str] = CONFIRMED_PURCHASES,
    goal: float = 0.9,
) -> DataFrame:
    """Confirmed purchase spend per month against the budget; met at ratio <= goal."""
    df = _against_plan(monthly_amount(purchase_orders, states), monthly_plan(purchase_budgets, "budget"))
    return _finish(df, lambda r: r <= F.lit(goal))


def slow_moving_share(panel: DataFrame, goal: float = 0.25) -> DataFrame:
    """Share of month-end stock value held in slow-moving products; met at <= goal."""
    df = (
        panel.where(F.col("stock_value").isNotNull())
        .groupBy("month")
        .agg(
            F.sum(F.when(F.col("is_slow_moving") == 1, F.col("stock_value")).otherwise(F.lit(0.0))).alias("numerator"),
            F.sum("stock_value").alias("denominator"),
        )
    )
    return _finish(df, lambda r: r <= F.lit(goal))


def scorecard(kpis: dict[str, DataFrame]) -> DataFrame:
    """All monthly KPIs in one long table, one row per (kpi, month)."""
    parts = [df.select(F.lit(name).alias("kpi"), *KPI_COLUMNS) for name, df in kpis.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def vendor_lead_time(purchase_receipts: DataFrame, states: Sequence[str] = CONFIRMED_PURCHASES) -> DataFrame:
    """Per vendor: received confirmed orders, mean and rounded-up lead time in days
    from order to last receipt, and the on-time share."""
    rows = _counted_receipts(purchase_receipts, states).select(
        "vendor_id",
        fractional_days(F.col("ordered_at"), F.col("last_received_at")).alias("lead_days"),
        F.col("on_time").cast("double").alias("on_time"),
    )
    agg = rows.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lead_days").alias("mean_lead_days"),
        F.avg("on_time").alias("on_time_share"),
    )
    return agg.select(
        "vendor_id",
        "orders",
        "mean_lead_days",
        F.ceil("mean_lead_days").cast("bigint").alias("lead_days"),
        "on_time_share",
    )
