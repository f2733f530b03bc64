"""Running totals and last known values along an order, without one task per key.

A window over all rows of a product puts a third of the table into one task when one product
has a third of the rows. Here the rows are first dealt out in ranges of their order, so that a
busy product is cut into several ranges. Each range is scanned by itself. What the ranges
before it add up to, or knew last, comes from a table with one row for each key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.sources.sinks import run_folder

RANGE = "scan_range"


def in_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The rows with the number of their range in `order_by` order, nulls first.

    The result is written to the shared folder: ranges drawn anew after a lost executor
    could differ from those that other tasks have already used.
    """
    path = run_folder(df.sparkSession, "ranges")
    df.repartitionByRange(*order_by).withColumn(RANGE, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_earlier(ranged: DataFrame, keys: Sequence[str], earlier: DataFrame) -> DataFrame:
    """Join `earlier` (keys, range, more columns), null keys being equal to each other."""
    renamed = earlier.withColumnsRenamed({c: f"earlier_{c}" for c in (*keys, RANGE)})
    same = F.lit(True)
    for c in (*keys, RANGE):
        same &= F.col(c).eqNullSafe(F.col(f"earlier_{c}"))
    return ranged.join(renamed, same, "left").drop(*(f"earlier_{c}" for c in (*keys, RANGE)))


def _range_windows(keys: Sequence[str], order_by: Sequence[str]):
    inside = Window.partitionBy(*keys, RANGE).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return inside, before


def running_sum(ranged: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over the rows of the same keys up to and with this one.

    `ranged` comes from `in_ranges` with an order that starts with `keys` and goes on with `order_by`.
    """
    inside, before = _range_windows(keys, order_by)
    sums = ranged.groupBy(*keys, RANGE).agg(F.sum(value).alias("in_range"))
    earlier = sums.select(*keys, RANGE, F.sum("in_range").over(before).alias("earlier_sum"))
    known = _with_earlier(ranged, keys, earlier)
    return known.withColumn(name, F.sum(value).over(inside) + F.coalesce("earlier_sum", F.lit(0))).drop("earlier_sum")


def last_known(ranged: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add, for each name in `values`, the last value that is not null among the rows up to this one."""
    inside, before = _range_windows(keys, order_by)
    rows = ranged.withColumns({f"own_{name}": value for name, value in values.items()})
    place = F.struct(*order_by)
    latest = rows.groupBy(*keys, RANGE).agg(
        *(F.max_by(f"own_{name}", F.when(F.col(f"own_{name}").isNotNull(), place)).alias(name) for name in values)
    )
    earlier = latest.select(*keys, RANGE, *(F.last(name, ignorenulls=True).over(before).alias(f"earlier_{name}") for name in values))
    known = _with_earlier(rows, keys, earlier)
    return known.withColumns(
        {name: F.coalesce(F.last(f"own_{name}", ignorenulls=True).over(inside), f"earlier_{name}") for name in values}
    ).drop(*(f"{kind}_{name}" for name in values for kind in ("own", "earlier")))
