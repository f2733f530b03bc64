"""What delivered goods cost: the cost valid at each delivery, and first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.parsing import normalised
from erpflow.operators.ordered_scan import in_ranges, last_known, running_sum

LEAST_QUANTITY = 1e-6
"""Shared quantities up to this size come from rounding and give no row."""


def delivery_margin(
    stock_move_line: DataFrame, delivered_moves: DataFrame, stock_valuation_layer: DataFrame, products: DataFrame
) -> DataFrame:
    """Margin of every delivered line at list price over the unit cost valid at its delivery.

    `delivered_moves` has the move_id of moves in done outgoing transfers. The cost is that of
    the product's latest receipt up to the line's date, ties going to the highest layer id. Lines
    before the first receipt, or of products without a price, stay with null values.
    """
    done = normalised(F.col("state")) == "done"
    lines = stock_move_line.where(done & F.col("id").isNotNull() & F.col("product_id").isNotNull() & F.col("date").isNotNull())
    lines = lines.join(delivered_moves.select("move_id"), "move_id", "left_semi").select(
        "product_id", F.col("date").alias("at"), F.lit(1).alias("is_line"), "id", F.col("quantity").cast("double"), F.lit(None).cast("double").alias("unit_cost")
    )
    receipts = stock_valuation_layer.where((F.col("quantity") > 0) & F.col("product_id").isNotNull() & F.col("create_date").isNotNull()).select(
        "product_id", F.col("create_date").alias("at"), F.lit(0).alias("is_line"), "id", F.lit(None).cast("double").alias("quantity"), "unit_cost"
    )
    order = ["at", "is_line", "id"]  # a receipt at the time of a delivery counts for it
    events = in_ranges(lines.unionByName(receipts), ["product_id", *order])
    receipt = F.when(F.col("is_line") == 0, F.struct("unit_cost"))
    costed = last_known(events, ["product_id"], order, {"receipt": receipt}).where("is_line = 1")
    priced = costed.join(products.select("product_id", "list_price"), "product_id", "left")
    return priced.select(
        F.col("id").alias("line_id"), "product_id", F.col("at").alias("delivered_at"), "quantity",
        F.col("receipt.unit_cost").alias("unit_cost"), "list_price",
        (F.col("quantity") * (F.col("list_price") - F.col("receipt.unit_cost"))).alias("margin"),
    )


def fifo_cost(stock_valuation_layer: DataFrame) -> DataFrame:
    """Cost every issued unit first in, first out, and value what is still in stock.

    Units are numbered per product in order of time, received and issued ones apart; the n-th unit
    issued is the n-th received. Each layer then covers an interval of numbers, and a receipt and an
    issue share the units where their intervals overlap. Every overlap starts where one of the two
    starts, so one pass over all starts in order finds it, without pairing layers.

    Units in stock have a null issue_id, units issued beyond all receipts a null receipt_id.
    """
    layers = stock_valuation_layer.where((F.col("quantity") != 0) & F.col("product_id").isNotNull()).select(
        "product_id", (F.col("quantity") < 0).cast("int").alias("is_issue"), "create_date", "id",
        F.abs("quantity").alias("units"), "unit_cost",
    )
    by_time = in_ranges(layers, ["product_id", "is_issue", "create_date", "id"])
    numbered = running_sum(by_time, ["product_id", "is_issue"], ["create_date", "id"], "units", "upto")
    layer = F.struct("id", "upto", "unit_cost")
    starts = numbered.select("product_id", (F.col("upto") - F.col("units")).alias("start"), "is_issue", "id", layer.alias("layer"))
    ranged = in_ranges(starts, ["product_id", "start", "is_issue", "id"])
    current = last_known(ranged, ["product_id"], ["start", "is_issue", "id"], {
        "receipt": F.when(F.col("is_issue") == 0, F.col("layer")), "issue": F.when(F.col("is_issue") == 1, F.col("layer")),
    })
    shared = current.select(
        "product_id", F.col("issue.id").alias("issue_id"), F.col("receipt.id").alias("receipt_id"),
        (F.least("issue.upto", "receipt.upto") - F.col("start")).alias("quantity"), F.col("receipt.unit_cost").alias("unit_cost"),
    ).where(F.col("issue_id").isNotNull() & F.col("receipt_id").isNotNull())
    # What lies beyond the units of the other kind.
    totals = ranged.groupBy("product_id").agg(
        *(F.coalesce(F.max(F.when(F.col("is_issue") == kind, F.col("layer.upto"))), F.lit(0.0)).alias(name) for kind, name in ((0, "received"), (1, "issued")))
    )
    is_issue = F.col("is_issue") == 1
    rest = ranged.join(totals, "product_id").select(
        "product_id", F.when(is_issue, F.col("id")).alias("issue_id"), F.when(~is_issue, F.col("id")).alias("receipt_id"),
        (F.col("layer.upto") - F.greatest("start", F.when(is_issue, F.col("received")).otherwise(F.col("issued")))).alias("quantity"),
        F.when(~is_issue, F.col("layer.unit_cost")).alias("unit_cost"),
    )
    rows = shared.unionByName(rest).where(F.col("quantity") > LEAST_QUANTITY)
    return rows.withColumn("cost", F.col("quantity") * F.col("unit_cost"))
