"""Approximate monthly statistics for dashboards over very large histories.

Exact distinct counts and exact quantiles need all values of a group in one place;
the sketches below (HyperLogLog++ and the Greenwald-Khanna quantile summary) merge
partial states map-side, so their cost does not depend on how large a month is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.calendar import fractional_days, month_start


def active_products(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month of the line date: exact number of delivered lines and approximate
    number of distinct products among them."""
    return (
        lines.groupBy(month_start(F.col("moved_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("product_id", rsd=relative_error).alias("products"),
        )
        .select("month", "lines", F.greatest(F.col("products"), F.lit(1)).cast("bigint").alias("products"))
    )


def receipt_delay_quantiles(
    purchase_receipts: DataFrame,
    states: Sequence[str] = ("purchase", "done"),
    quantiles: Sequence[float] = (0.5, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per month of the last receipt: order count and approximate quantiles of the
    delay (last receipt minus planned date, in fractional days; negative when early)."""
    rows = purchase_receipts.where(
        F.col("state").isin(list(states)) & F.col("last_received_at").isNotNull()
    ).select(
        month_start(F.col("last_received_at")).alias("month"),
        fractional_days(F.col("planned_at"), F.col("last_received_at")).alias("delay_days"),
    )
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("delay_days", list(quantiles), accuracy).alias("q"),
    )
    return agg.select(
        "month",
        "orders",
        *[F.col("q")[i].alias(f"p{int(round(q * 100))}_days") for i, q in enumerate(quantiles)],
    )
