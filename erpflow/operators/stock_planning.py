"""What to reorder, what will be sold, and whether the books agree with the shelves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.parsing import normalised
from erpflow.operators.reports import INTERNAL_LOCATIONS, stock_position

OPEN_STATES = ("waiting", "confirmed", "assigned")


def replenishment_plan(
    recent_lines: DataFrame,
    stock_quant: DataFrame,
    stock_move: DataFrame,
    stock_picking_type: DataFrame,
    window_days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """How much of each selling product to reorder so that stock covers `cover_days`.

    `recent_lines` holds the delivered lines of the last `window_days`; their daily mean is
    the expected demand. Free stock in the internal locations and open receipts are taken
    off. Products that need no order stay, with 0.
    """
    demand = recent_lines.groupBy("product_id").agg(
        (F.coalesce(F.sum("quantity"), F.lit(0.0)) / window_days).alias("daily_demand")
    )
    stock = stock_position(stock_quant, "product_id", count_products=False).select(
        "product_id", (F.coalesce("on_hand", F.lit(0.0)) - F.coalesce("reserved", F.lit(0.0))).alias("free")
    )
    receipts = stock_picking_type.where(F.col("code") == "incoming").select(F.col("id").alias("picking_type_id"))
    expected = (
        stock_move.where(F.col("state").isin(*OPEN_STATES))
        .join(receipts, "picking_type_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("product_uom_qty").alias("expected"))
    )
    plan = demand.join(stock, "product_id", "left").join(expected, "product_id", "left").select(
        "product_id",
        "daily_demand",
        F.coalesce("free", F.lit(0.0)).alias("available"),
        F.coalesce("expected", F.lit(0.0)).alias("incoming"),
    )
    missing = F.col("daily_demand") * cover_days - F.col("available") - F.col("incoming")
    return plan.withColumn("order_qty", F.greatest(missing, F.lit(0.0)))


def reconcile_stock(
    stock_move_line: DataFrame, stock_quant: DataFrame, internal_locations: Sequence[int] = INTERNAL_LOCATIONS
) -> DataFrame:
    """The stock that all done movements add up to beside the stock on hand, per product and
    internal location.

    Rows equal in every column are copies from reading a page twice and count once. They are
    told by their id and a digest of all columns, so that only the columns needed are shuffled.
    """
    inside = list(internal_locations)
    columns = stock_move_line.columns
    digest = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    moved = stock_move_line.where(
        (normalised(F.col("state")) == "done") & (F.col("location_id").isin(inside) | F.col("location_dest_id").isin(inside))
    ).select("id", digest.alias("digest"), "product_id", "location_id", "location_dest_id", F.coalesce("quantity", F.lit(0.0)).alias("quantity"))
    sides = F.array(
        F.struct(F.col("location_dest_id").alias("location_id"), F.col("quantity").alias("booked")),
        F.struct(F.col("location_id").alias("location_id"), (-F.col("quantity")).alias("booked")),
    )
    booked = moved.distinct().select("product_id", F.inline(sides)).withColumn("counted", F.lit(0.0))
    counted = stock_quant.select("product_id", "location_id", F.lit(0.0).alias("booked"), F.coalesce("quantity", F.lit(0.0)).alias("counted"))
    totals = booked.unionAll(counted).where(F.col("location_id").isin(inside)).groupBy("product_id", "location_id").agg(
        F.sum("booked").alias("booked"), F.sum("counted").alias("counted")
    )
    return totals.select(
        "product_id",
        "location_id",
        F.round("booked", 2).alias("booked"),
        F.round("counted", 2).alias("counted"),
        F.round(F.col("counted") - F.col("booked"), 2).alias("difference"),
    )


def forecast_demand(monthly_movement: DataFrame, tested: Sequence[str], coming: str, history_months: int = 12) -> DataFrame:
    """Forecast each product's delivered quantity for the `tested` months and the `coming` one.

    The forecast is the median of the months before, at most `history_months` and none before
    the product's first delivery; months without deliveries count as 0. The median has the
    smallest absolute error on what it is taken from and ignores single large orders.
    `actual_qty` stands beside the forecast of the tested months and is null for the coming one.
    """
    months = F.array(*(F.lit(m).cast("date") for m in (*tested, coming)))
    quantity = F.coalesce("total_qty", F.lit(0.0))
    age = F.months_between("forecast_month", "month").cast("int")
    by_month = (
        monthly_movement.select("product_id", "month", quantity.alias("quantity"), F.explode(months).alias("forecast_month"))
        .where(F.col("month") <= F.col("forecast_month"))
        .groupBy("product_id", "forecast_month")
        .agg(
            F.max(age).alias("oldest"),
            F.collect_list(F.when(age.between(1, history_months), F.col("quantity"))).alias("sold"),
            F.max(F.when(age == 0, F.col("quantity"))).alias("actual"),
        )
        .where(F.col("oldest") > 0)
    )
    known = F.least("oldest", F.lit(history_months))
    history = F.array_sort(F.concat("sold", F.array_repeat(F.lit(0.0), known - F.size("sold"))))
    middle = by_month.select("product_id", "forecast_month", "actual", history.alias("history"), known.alias("n"))
    low, high = F.expr("history[(n - 1) div 2]"), F.expr("history[n div 2]")
    return middle.select(
        "product_id",
        F.col("forecast_month").alias("month"),
        F.greatest((low + high) / 2, F.lit(0.0)).alias("forecast_qty"),
        F.when(F.col("forecast_month") != F.lit(coming).cast("date"), F.coalesce("actual", F.lit(0.0))).alias("actual_qty"),
    )
