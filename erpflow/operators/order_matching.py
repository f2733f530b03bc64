"""Orders matched with their transfers and invoices.

Movements are summed per transfer, and transfers and invoices per order, before they meet
the orders. So several transfers and several invoices of one order never multiply each
other, and the joins see one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))


def _posted(account_move: DataFrame, kinds: tuple[str, str]) -> DataFrame:
    """Posted invoices and refunds of the given kinds that name an order."""
    return account_move.where(
        (F.col("state") == "posted") & F.col("move_type").isin(*kinds) & (F.col("invoice_origin") != "")
    )


def order_to_cash(sale_order: DataFrame, stock_picking: DataFrame, stock_move: DataFrame, account_move: DataFrame) -> DataFrame:
    """Each confirmed sales order with what was asked for, delivered, invoiced and is unpaid.

    Cancelled movements are not asked for, and only done ones count as delivered. Refunds
    lower the invoiced amount. Orders that share a name each get all invoices of that name.
    """
    per_transfer = stock_move.where(F.col("picking_id").isNotNull()).groupBy("picking_id").agg(
        F.sum(F.when(~F.col("state").eqNullSafe("cancel"), F.col("product_uom_qty"))).alias("demanded"),
        F.sum(F.when(F.col("state") == "done", F.col("quantity"))).alias("delivered"),
    )
    transfers = stock_picking.where(F.col("sale_id").isNotNull()).groupBy(
        F.col("id").alias("picking_id"), F.col("sale_id").alias("order_id")
    ).agg(F.max("date_done").alias("done_at"))
    deliveries = transfers.join(per_transfer, "picking_id", "left").groupBy("order_id").agg(
        F.sum("demanded").alias("demanded"), F.sum("delivered").alias("delivered"), F.max("done_at").alias("last_delivered_at")
    )
    invoices = _posted(account_move, ("out_invoice", "out_refund")).groupBy(F.col("invoice_origin").alias("name")).agg(
        F.sum("amount_total_signed").alias("invoiced"), F.sum("amount_residual_signed").alias("unpaid")
    )
    orders = sale_order.where(F.col("state").isin("sale", "done")).select(
        F.col("id").alias("order_id"), "name", F.col("date_order").alias("ordered_at"), F.col("amount_total").alias("ordered_amount")
    )
    zero = F.lit(0.0)
    return orders.join(deliveries, "order_id", "left").join(invoices, "name", "left").select(
        "order_id",
        "ordered_at",
        "ordered_amount",
        F.coalesce("demanded", zero).alias("demanded_qty"),
        F.coalesce("delivered", zero).alias("delivered_qty"),
        "last_delivered_at",
        F.coalesce("invoiced", zero).alias("invoiced_amount"),
        F.coalesce("unpaid", zero).alias("unpaid_amount"),
    )


def three_way_match(
    purchase_order: DataFrame,
    stock_picking: DataFrame,
    stock_picking_type: DataFrame,
    stock_move: DataFrame,
    account_move: DataFrame,
    tolerance_cents: int = 2,
) -> DataFrame:
    """Each confirmed purchase order against its receipts and vendor bills, with the mismatch.

    Amounts are before tax and compared in whole cents. The result is the first that holds:
    billed_not_received, not_billed, overbilled or underbilled by more than the tolerance,
    and matched.
    """
    incoming = stock_picking_type.where(F.col("code") == "incoming").select(F.col("id").alias("picking_type_id"))
    transfers = stock_picking.where(F.col("origin") != "").join(incoming, "picking_type_id", "left_semi").select(
        F.col("id").alias("picking_id"), F.col("origin").alias("name")
    ).distinct()
    per_transfer = stock_move.where((F.col("state") == "done") & F.col("picking_id").isNotNull()).groupBy("picking_id").agg(
        F.sum("quantity").alias("quantity")
    )
    receipts = transfers.join(per_transfer, "picking_id").groupBy("name").agg(_sum_or_zero("quantity").alias("received"))
    bills = _posted(account_move, ("in_invoice", "in_refund")).groupBy(F.col("invoice_origin").alias("name")).agg(
        _sum_or_zero(-F.col("amount_untaxed_signed")).alias("billed")
    )
    orders = purchase_order.where(F.col("state").isin("purchase", "done")).select(
        F.col("id").alias("order_id"), "name", F.round(F.coalesce("amount_untaxed", F.lit(0.0)), 2).alias("ordered_amount")
    )
    matched = orders.join(receipts, "name", "left").join(bills, "name", "left").select(
        "order_id",
        "ordered_amount",
        F.coalesce("received", F.lit(0.0)).alias("received_qty"),
        F.round(F.coalesce("billed", F.lit(0.0)), 2).alias("billed_amount"),
    )
    billed, received = F.col("billed_amount"), F.col("received_qty")
    excess = F.round(billed * 100).cast("long") - F.round(F.col("ordered_amount") * 100).cast("long")
    result = (
        F.when((billed > 0) & (received == 0), "billed_not_received")
        .when(billed == 0, "not_billed")
        .when(excess > tolerance_cents, "overbilled")
        .when(excess < -tolerance_cents, "underbilled")
        .otherwise("matched")
    )
    return matched.withColumn("result", result)


def _spellings(name: Column) -> Column:
    """The name and every text that comes from it by leaving one character out.

    Two names that differ by one inserted, removed or replaced character share a spelling.
    """
    shortened = F.when(F.length(name) > 0, F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))
    ))
    return F.array_distinct(F.concat(F.array(name), F.coalesce(shortened, F.array().cast("array<string>"))))


def suggest_receipt_orders(stock_picking: DataFrame, stock_picking_type: DataFrame, purchase_order: DataFrame) -> DataFrame:
    """A purchase order for every receipt whose order number matches none exactly.

    Numbers are compared in lower case and without white space, and may then differ by one
    character. The closest order wins, then one of the receipt's partner, then the smallest id.
    Receipts without a close order stay, with null values.
    """
    incoming = stock_picking_type.where(F.col("code") == "incoming").select(F.col("id").alias("picking_type_id"))
    named = stock_picking.where(F.trim(F.translate("origin", "\t\n\r", "   ")) != "")
    receipts = named.join(incoming, "picking_type_id", "left_semi").join(
        purchase_order.select(F.col("name").alias("origin")), "origin", "left_anti"
    ).select(F.col("id").alias("picking_id"), "origin", "partner_id")

    def spelled(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("plain", F.lower(F.translate(name, " \t\n\r", ""))).where("plain != ''").withColumn("spelling", F.explode(_spellings(F.col("plain"))))

    asked = spelled(receipts, "origin").select("picking_id", "partner_id", "spelling", F.col("plain").alias("asked"))
    orders = spelled(purchase_order, "name").select(
        "spelling", "plain", F.col("id").alias("order_id"), F.col("name").alias("order_name"), F.col("partner_id").alias("vendor_id")
    )
    edits = F.levenshtein("asked", "plain").cast("int")
    close = asked.join(orders, "spelling").withColumn("edits", edits).where("edits <= 1")  # a shared spelling can mean two edits
    other_partner = ~F.coalesce(F.col("partner_id") == F.col("vendor_id"), F.lit(False))
    found = close.groupBy("picking_id").agg(F.min(F.struct("edits", other_partner, "order_id", "order_name")).alias("order"))
    return receipts.join(found, "picking_id", "left").select("picking_id", "origin", "order.order_id", "order.order_name", "order.edits")
