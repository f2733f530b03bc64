"""Purchase orders matched to their receipt documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.parsing import convert, present, valid

RECEIPT_COLUMNS = [
    "order_id", "order_name", "vendor_id", "state", "ordered_at", "planned_at",
    "first_scheduled_at", "last_received_at", "receipt_count",
]


def receipts_by_origin(stock_picking: DataFrame) -> DataFrame:
    """Per order number: earliest scheduled date, latest completion, document count.

    Pickings of any state and any type count; a null or empty origin never matches.
    Aggregating pickings before the join shuffles one row per order number instead
    of every picking, and a busy order number is combined map-side.
    """
    df = stock_picking
    return (
        df.where(present(df, "origin"))
        .select(
            F.col("origin").cast("string").alias("origin"),
            convert(df, "scheduled_date", "seconds").alias("scheduled_at"),
            convert(df, "date_done", "seconds").alias("done_at"),
        )
        .groupBy("origin")
        .agg(
            F.min("scheduled_at").alias("first_scheduled_at"),
            F.max("done_at").alias("last_received_at"),
            F.count(F.lit(1)).alias("receipt_count"),
        )
    )


def purchase_receipts(purchase_order: DataFrame, stock_picking: DataFrame) -> DataFrame:
    """One row per purchase order with an id, order date and planned date.

    Matching is on exact text: the picking's origin equals the order's name, case and
    spaces counting. Orders without a matching picking get null times and count 0;
    two orders sharing a name each get all pickings of that name.
    """
    po = purchase_order
    orders = po.where(
        present(po, "id") & valid(po, "date_order", "seconds") & valid(po, "date_planned", "seconds")
    ).select(
        convert(po, "id", "long").alias("order_id"),
        convert(po, "name", "text").alias("order_name"),
        convert(po, "partner_id", "long").alias("vendor_id"),
        convert(po, "state", "text").alias("state"),
        convert(po, "date_order", "seconds").alias("ordered_at"),
        convert(po, "date_planned", "seconds").alias("planned_at"),
    )
    receipts = receipts_by_origin(stock_picking)
    joined = orders.join(receipts, orders["order_name"] == receipts["origin"], "left")
    return joined.select(
        *RECEIPT_COLUMNS[:-1],
        F.coalesce(F.col("receipt_count"), F.lit(0)).cast("bigint").alias("receipt_count"),
    )


def predict_receipt_dates(receipts: DataFrame, as_of: str, least_orders: int = 20) -> DataFrame:
    """When each confirmed order that is open at `as_of` will be received in full.

    `receipts` comes from `purchase_receipts`. Only orders received before `as_of` teach: the
    prediction is the planned time plus the median delay of the vendor, or of all orders for
    vendors with fewer than `least_orders` receipts, and not before `as_of` for orders placed by then.
    """
    confirmed = receipts.where(F.col("state").isin("purchase", "done"))
    moment = F.lit(as_of).cast("timestamp_ntz")
    received = confirmed.where(F.col("last_received_at") < moment)
    delay = F.timestamp_diff("SECOND", F.col("planned_at"), F.col("last_received_at"))
    overall = received.agg(F.percentile_approx(delay, 0.5)).first()[0] or 0
    vendors = received.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.percentile_approx(delay, 0.5).alias("delay"), F.count(F.lit(1)).alias("received")
    ).where(F.col("received") >= least_orders)
    still_open = confirmed.where(F.col("last_received_at").isNull() | (F.col("last_received_at") >= moment))
    seconds = F.coalesce("delay", F.lit(overall)).cast("long")
    expected = F.timestamp_add("SECOND", seconds, F.col("planned_at"))
    return still_open.join(vendors, "vendor_id", "left").select(
        "order_id", "vendor_id", "ordered_at", "planned_at",
        F.when(F.col("ordered_at") < moment, F.greatest(expected, moment)).otherwise(expected).alias("expected_at"),
        F.col("last_received_at").alias("actual_at"),
    )
