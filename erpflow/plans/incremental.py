"""Bring the monthly movement up to a new extract, recomputing only what changed.

Beside the monthly table, a folder keeps what the last extract said that matters to it: done
lines, the transfer of each move, and which transfers are done and outgoing. The new extract is
compared with these three narrow tables. A line, a move or a transfer that is new, gone or
different points to the product-months it touches, under its old and its new values, and only
those are computed again. So corrections, deletions and back-dated lines need no special care.

The monthly table is published first. If a run stops after that, the next one finds the same
differences again and computes the same product-months once more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.calendar import month_start
from erpflow.operators import movement as mv
from erpflow.sources.sinks import read_table, replace_table, run_folder
from erpflow.sources.versions import version_numbers

MONTHLY = "monthly_movement"
KEYS = ["product_id", "month"]
TOLERANCE = 1e-6


def _facts(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The narrow tables that the monthly movement depends on."""
    return {
        "seen_lines": mv.done_lines(sources["stock_move_line"]),
        "seen_moves": mv.move_pickings(sources["stock_move"]),
        "seen_pickings": mv.outgoing_done_pickings(sources["stock_picking"], sources["stock_picking_type"]),
    }


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that occur more often on one side than on the other."""
    sides = old.withColumn("side", F.lit(-1)).unionByName(new.withColumn("side", F.lit(1)))
    return sides.groupBy(*new.columns).agg(F.sum("side").alias("side")).where("side != 0").drop("side")


def _touched(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The product-months of all lines that changed themselves, or whose move or transfer did."""
    moves = _differences(old["seen_moves"], new["seen_moves"]).select("move_id")
    pickings = _differences(old["seen_pickings"], new["seen_pickings"])
    of_pickings = [t["seen_moves"].join(pickings, "picking_id", "left_semi").select("move_id") for t in (old, new)]
    moves = moves.unionAll(of_pickings[0]).unionAll(of_pickings[1]).distinct()
    lines = _differences(old["seen_lines"], new["seen_lines"])
    for t in (old, new):
        lines = lines.unionByName(t["seen_lines"].join(moves, "move_id", "left_semi"))
    return lines.select("product_id", month_start(F.col("moved_at")).alias("month")).distinct()


def _same(name: str) -> Column:
    before, now = F.col(f"before.{name}"), F.col(f"now.{name}")
    return before.eqNullSafe(now) | F.coalesce(F.abs(before - now) <= TOLERANCE, F.lit(False))


def refresh_monthly_movement(sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Update the monthly movement under `root` to `sources` and return what changed.

    One row per product and month that differs: `change` is added, removed or changed, followed by
    the new values, null when removed. The first refresh adds every row. Quantities that differ by
    no more than rounding count as equal.
    """
    spark = sources["stock_move_line"].sparkSession
    new = _facts(sources)
    for name, table in new.items():
        path = run_folder(spark, name)
        table.write.parquet(path)  # read several times below
        new[name] = spark.read.schema(table.schema).parquet(path)
    delivered = new["seen_moves"].join(new["seen_pickings"], "picking_id", "left_semi")
    if version_numbers(spark, f"{root}/seen_pickings"):
        keys = _touched({name: read_table(spark, root, name) for name in new}, new)
        path = run_folder(spark, "touched")
        keys.write.parquet(path)
        keys = spark.read.schema(keys.schema).parquet(path)
        before = read_table(spark, root, MONTHLY)
        lines = new["seen_lines"].withColumn("month", month_start(F.col("moved_at"))).join(keys, KEYS, "left_semi").drop("month")
        now = mv.monthly_movement_from_lines(lines.join(delivered, "move_id"))
        updated = before.join(keys, KEYS, "left_anti").unionByName(now)
        before = before.join(keys, KEYS, "left_semi")
    else:
        now = updated = mv.monthly_movement_from_lines(new["seen_lines"].join(delivered, "move_id"))
        before, keys = now.limit(0), None
    replace_table(updated, root, MONTHLY)
    for name, table in new.items():
        replace_table(table, root, name)
    now = read_table(spark, root, MONTHLY)
    return movement_changes(before, now.join(keys, KEYS, "left_semi") if keys is not None else now)


def movement_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """The product-months whose rows differ between two monthly movement tables."""
    values = [c for c in mv.MOVEMENT_COLUMNS if c not in KEYS]
    pairs = before.alias("before").join(now.alias("now"), KEYS, "full")
    gone, fresh = F.col("now.txn_count").isNull(), F.col("before.txn_count").isNull()
    equal = F.lit(True)
    for name in values:
        equal &= _same(name)
    change = F.when(gone, "removed").when(fresh, "added").when(~equal, "changed")
    return pairs.select(*KEYS, change.alias("change"), *(F.col(f"now.{name}").alias(name) for name in values)).where("change IS NOT NULL")
