"""Distinct customers over months, quarters and years from stored monthly summaries.

Distinct counts of months do not add up to those of a year, as customers return. A sketch of each
month's customers does combine, so longer periods need no orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.calendar import month_start
from erpflow.sources.sinks import read_table, replace_table
from erpflow.sources.versions import version_numbers

SUMMARIES = "monthly_customers"
SKETCH_BITS = 14
"""2 to this power registers: a standard error of about 0.8 %."""


def store_monthly_customers(sale_order: DataFrame, root: str, since: str | None = None) -> DataFrame:
    """Summarise the customers of confirmed orders per month: (month, orders, sketch).

    With `since`, the first day of a month, only orders from then on are read, and stored summaries
    of earlier months stay. Without it all months are summarised.
    """
    spark = sale_order.sparkSession
    confirmed = sale_order.where(F.col("state").isin("sale", "done"))
    if since:
        confirmed = confirmed.where(F.col("date_order") >= F.lit(since).cast("timestamp_ntz"))
    months = confirmed.groupBy(month_start(F.col("date_order")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg(F.col("partner_id").cast("long"), F.lit(SKETCH_BITS)).alias("sketch")
    )
    if since and version_numbers(spark, f"{root}/{SUMMARIES}"):
        months = months.unionByName(read_table(spark, root, SUMMARIES).where(F.col("month") < F.lit(since).cast("date")))
    replace_table(months, root, SUMMARIES)
    return read_table(spark, root, SUMMARIES)


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Orders and about how many customers placed them, per month, quarter and year, from the summaries alone."""
    months = read_table(spark, root, SUMMARIES)
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year"))))
    return months.select(periods.alias("at"), "orders", "sketch").groupBy("at.period", "at.period_start").agg(
        F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )
