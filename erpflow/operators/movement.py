"""Delivered movement: executed lines of completed outgoing transfers, per product-month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.calendar import days_to_next_month, month_start
from erpflow.functions.parsing import convert, normalised, present

MOVEMENT_COLUMNS = ["product_id", "month", "txn_count", "total_qty", "avg_qty", "max_qty", "gap_days"]


def outgoing_done_pickings(stock_picking: DataFrame, stock_picking_type: DataFrame) -> DataFrame:
    """Ids of done pickings whose type code is outgoing (states and codes normalised)."""
    types = stock_picking_type
    outgoing = types.where(
        present(types, "id") & (normalised(F.col("code")) == F.lit("outgoing"))
    ).select(convert(types, "id", "long").alias("picking_type_id"))
    sp = stock_picking
    done = sp.where(present(sp, "id") & (normalised(F.col("state")) == F.lit("done"))).select(
        convert(sp, "id", "long").alias("picking_id"),
        convert(sp, "picking_type_id", "long").alias("picking_type_id"),
    )
    return done.join(outgoing, "picking_type_id", "left_semi").select("picking_id")


def move_pickings(stock_move: DataFrame) -> DataFrame:
    """(move_id, picking_id) of all moves."""
    sm = stock_move
    return sm.where(present(sm, "id")).select(
        convert(sm, "id", "long").alias("move_id"),
        convert(sm, "picking_id", "long").alias("picking_id"),
    )


def delivered_moves(stock_move: DataFrame, stock_picking: DataFrame, stock_picking_type: DataFrame) -> DataFrame:
    """(move_id, picking_id) of moves that belong to a done outgoing picking."""
    return move_pickings(stock_move).join(outgoing_done_pickings(stock_picking, stock_picking_type), "picking_id", "left_semi")


def done_lines(stock_move_line: DataFrame) -> DataFrame:
    """(move_id, product_id, quantity, moved_at) of done lines with a product and a date."""
    ml = stock_move_line
    return ml.where(
        present(ml, "id") & (normalised(F.col("state")) == F.lit("done"))
    ).select(
        convert(ml, "move_id", "long").alias("move_id"),
        convert(ml, "product_id", "long").alias("product_id"),
        convert(ml, "quantity", "double").alias("quantity"),
        convert(ml, "date", "seconds").alias("moved_at"),
    ).where(F.col("product_id").isNotNull() & F.col("moved_at").isNotNull())


def done_lines_of_moves(stock_move_line: DataFrame, moves: DataFrame) -> DataFrame:
    """Done lines with a product and a date, matched by move_id to `moves`."""
    lines = done_lines(stock_move_line)
    return lines.join(moves, "move_id", "inner").select("product_id", "picking_id", "quantity", "moved_at")


def delivered_lines(
    stock_move_line: DataFrame,
    stock_move: DataFrame,
    stock_picking: DataFrame,
    stock_picking_type: DataFrame,
) -> DataFrame:
    """Done lines whose move belongs to a done outgoing picking.

    The line is matched to its move by move_id and the move to its picking by the
    move's own picking id. Lines without a product or a date drop out. Returns
    product_id, picking_id (the move's), quantity and moved_at.
    """
    return done_lines_of_moves(stock_move_line, delivered_moves(stock_move, stock_picking, stock_picking_type))


def delivered_lines_of_stored(lines: DataFrame, moves: DataFrame, pickings: DataFrame) -> DataFrame:
    """`delivered_lines` from tables that are stored by move_id.

    `lines` are `done_lines` and `moves` are `move_pickings`; they meet where they are stored.
    `pickings` are `outgoing_done_pickings` and join last, so that neither
    table has to be dealt by transfer first.
    """
    matched = lines.join(moves, "move_id").select("product_id", "picking_id", "quantity", "moved_at")
    return matched.join(pickings, "picking_id", "left_semi").select("product_id", "picking_id", "quantity", "moved_at")


def monthly_movement_from_lines(lines: DataFrame) -> DataFrame:
    """Aggregate delivered lines to one row per (product, month).

    Partial aggregation runs before the shuffle, so a product holding a large share
    of all lines sends one row per month and task, not its lines.
    """
    agg = (
        lines.withColumn("month", month_start(F.col("moved_at")))
        .groupBy("product_id", "month")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("quantity").alias("total_qty"),
            F.avg("quantity").alias("avg_qty"),
            F.max("quantity").alias("max_qty"),
            F.max("moved_at").alias("last_moved_at"),
        )
    )
    return agg.select(
        "product_id",
        "month",
        "txn_count",
        "total_qty",
        "avg_qty",
        "max_qty",
        days_to_next_month(F.col("month"), F.col("last_moved_at")).cast("int").alias("gap_days"),
    )


def monthly_movement(
    stock_move_line: DataFrame,
    stock_move: DataFrame,
    stock_picking: DataFrame,
    stock_picking_type: DataFrame,
) -> DataFrame:
    """Per product and month: line count, total, mean and largest quantity, and the
    number of days from the last delivery to the first day of the next month (1-31).
    Months without deliveries have no row."""
    return monthly_movement_from_lines(
        delivered_lines(stock_move_line, stock_move, stock_picking, stock_picking_type)
    )
