"""Month-end stock value per product from the valuation layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.calendar import month_start


def latest_layer_value(layers: DataFrame) -> DataFrame:
    """Remaining value of the latest layer per (product, month), before flooring.

    `max_by` over (created_at, layer_id) picks the layer created last, ties going to
    the highest id. Unlike ranking every row in a window, it combines partial
    results map-side, so a product with many layers never lands in one task whole.
    """
    return (
        layers.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("month", month_start(F.col("created_at")))
        .groupBy("product_id", "month")
        .agg(
            F.max_by("remaining_value", F.struct("created_at", "layer_id")).alias("remaining_value")
        )
    )


def monthly_stock_value(valuation_layers: DataFrame) -> DataFrame:
    """Per product and month: the latest layer's remaining value, floored at zero.

    Not a sum over layers, and nothing is carried into months without layers.
    """
    latest = latest_layer_value(valuation_layers)
    return latest.select(
        "month",
        "product_id",
        F.greatest(F.col("remaining_value"), F.lit(0.0)).alias("stock_value"),
    )


def stock_turnover(stock_valuation_layer: DataFrame, delivered_moves: DataFrame, stock_value: DataFrame) -> DataFrame:
    """Monthly inventory turnover: cost of goods delivered over month-end stock value.

    Delivered cost is the value taken out by valuation layers of `delivered_moves`
    (move_id) created in the month. Stock value counts every product: one without a
    valuation entry in the month keeps the value of its last one. Months present on either
    side appear; turnover is null when the stock value is zero or missing.
    """
    cost = (
        stock_valuation_layer.where((F.col("value") < 0) & F.col("create_date").isNotNull())
        .join(delivered_moves.select(F.col("move_id").alias("stock_move_id")), "stock_move_id", "left_semi")
        .groupBy(month_start(F.col("create_date")).alias("month"))
        .agg((-F.sum("value")).alias("delivered_cost"), F.count(F.lit(1)).alias("delivery_layers"))
    )
    # A month's total is the sum of all changes up to it, which needs no row for idle products.
    before = F.lag("value", 1, 0.0).over(Window.partitionBy("product_id").orderBy("month"))
    known = stock_value.select("product_id", "month", F.coalesce("stock_value", F.lit(0.0)).alias("value"))
    changes = known.select("month", (F.col("value") - before).alias("change")).groupBy("month").agg(F.sum("change").alias("change"))
    months = cost.join(changes, "month", "full")  # one row per month
    total = F.sum("change").over(Window.orderBy("month"))
    return months.select(
        "month",
        F.coalesce("delivered_cost", F.lit(0.0)).alias("delivered_cost"),
        F.coalesce("delivery_layers", F.lit(0)).cast("bigint").alias("delivery_layers"),
        F.round(total, 2).alias("stock_value"),
    ).withColumn("turnover", F.when(F.col("stock_value") != 0, F.col("delivered_cost") / F.col("stock_value")))
