"""Order totals for every period by every dimension, from one pass over the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.calendar import month_start

PERIODS = ("month", "quarter", "year")
SALES = {"customer": "partner_id", "salesperson": "user_id", "team": "team_id"}
PURCHASES = {"vendor": "partner_id", "buyer": "user_id"}


def _first_named(names: tuple[str, ...], otherwise: str) -> Column:
    """The name of the column that a row is grouped by, or `otherwise` if by none of them."""
    found = F.lit(otherwise)
    for name in names:
        found = F.when(F.grouping(name) == 0, name).otherwise(found)
    return found


def _totals(orders: DataFrame, side: str, states: tuple[str, ...], dimensions: dict[str, str]) -> DataFrame:
    """Grouping sets over months and members; orders are summed to those first, so few rows are multiplied."""
    month = month_start(F.col("date_order")).alias("month")
    finest = orders.where(F.col("state").isin(*states)).groupBy(month, *(F.col(c).alias(d) for d, c in dimensions.items())).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_total").alias("amount")
    )
    periods = finest.withColumns({"quarter": F.trunc("month", "quarter"), "year": F.trunc("month", "year")})
    sets = [[F.col(c) for c in (period, member) if c] for period in (*PERIODS, None) for member in (*dimensions, None)]
    cube = periods.groupingSets(sets, *PERIODS, *dimensions).agg(
        _first_named(PERIODS, "all").alias("period"), F.coalesce(*PERIODS).alias("period_start"),
        _first_named(tuple(dimensions), "total").alias("dimension"), F.coalesce(*dimensions).alias("member_id"),
        F.sum("n").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
    )
    # Without any order, the set of no columns still gives a row.
    return cube.where(F.col("orders") > 0).select(
        F.lit(side).alias("side"), "period", "period_start", "dimension", "member_id", "orders", F.col("total").alias("amount")
    )


def order_cube(sale_order: DataFrame, purchase_order: DataFrame) -> DataFrame:
    """Confirmed orders and their amount per period (month, quarter, year, all) and dimension.

    Orders without a member of a dimension form one row with a null member_id, so each dimension
    adds up to the total of its period.
    """
    return _totals(sale_order, "sales", ("sale", "done"), SALES).unionByName(
        _totals(purchase_order, "purchases", ("purchase", "done"), PURCHASES)
    )
