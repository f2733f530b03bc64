"""Dashboard reports as table operators.

The sales, purchasing and inventory dashboards are pivots, top-N lists and period
scorecards over the ERP tables. Here each is a generic function over a DataFrame so
that one implementation serves every dashboard that uses the same shape.

Top-N lists sort with a total order (the measure, then the key) and cut with
`orderBy(...).limit(n)`, which Spark runs as a per-partition top-N followed by one
small merge; the rank is numbered afterwards over at most n rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.calendar import fractional_days, month_start
from erpflow.operators.receipts import purchase_receipts

INTERNAL_LOCATIONS = (8, 18, *range(30, 46))


def ranked(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first n rows in `order`, numbered 1..n in a leading `rank` column."""
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", *columns).orderBy("rank")


def top_groups(
    facts: DataFrame,
    dim: str,
    amount: str = "amount_total",
    order_id: str = "id",
    n: int = 10,
) -> DataFrame:
    """Groups of `dim` (a null key left out) with their distinct order count and
    summed amount (0 when all amounts are null), largest amount first."""
    agg = (
        facts.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(
            F.count_distinct(order_id).alias("orders"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"),
        )
    )
    return ranked(agg, [F.desc("amount"), F.asc(dim)], n, [dim, "orders", "amount"])


def top_documents(
    docs: DataFrame,
    states: Sequence[str],
    columns: Sequence[tuple[str, str]],
    amount: str = "amount_total",
    key: str = "id",
    n: int = 10,
) -> DataFrame:
    """The n largest documents in `states` by amount, ties by key; `columns` maps
    output names to source columns."""
    rows = docs.where(F.col("state").isin(list(states)) & F.col(amount).isNotNull()).select(
        *[F.col(src).alias(out) for out, src in columns],
        F.col(amount).alias("__amount"),
        F.col(key).alias("__key"),
    )
    return ranked(rows, [F.desc("__amount"), F.asc("__key")], n, [out for out, _ in columns])


def top_products_delivered(lines: DataFrame, n: int = 10) -> DataFrame:
    """Products by delivered quantity: line count, quantity (0 when all null) and the
    number of distinct transfers their lines belong to."""
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.count_distinct("picking_id").alias("pickings"),
    )
    return ranked(per_product, [F.desc("quantity"), F.asc("product_id")], n, ["product_id", "lines", "quantity", "pickings"])


def top_categories_delivered(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Product categories by delivered quantity, with line counts and distinct transfers.

    Lines are first reduced to one row per product and transfer, so that a product with
    many lines does not meet in one task."""
    per_transfer = lines.groupBy("product_id", "picking_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    agg = per_transfer.join(_categories(products), "product_id").groupBy("category_id").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.count_distinct("picking_id").alias("pickings"),
    )
    return ranked(agg, [F.desc("quantity"), F.asc("category_id")], n, ["category_id", "lines", "quantity", "pickings"])


def _categories(products: DataFrame) -> DataFrame:
    return products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")


def top_categories_received(stock_move: DataFrame, stock_picking_type: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Product categories by quantity received from vendors, with move and receipt counts."""
    per_receipt = received_moves(stock_move, stock_picking_type).groupBy("product_id", "picking_id").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("moves")
    )
    agg = per_receipt.join(_categories(products), "product_id").groupBy("category_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("moves").alias("moves"), F.count_distinct("picking_id").alias("receipts")
    )
    return ranked(agg, [F.desc_nulls_last("quantity"), F.asc("category_id")], n, ["category_id", "quantity", "moves", "receipts"])


def received_moves(stock_move: DataFrame, stock_picking_type: DataFrame) -> DataFrame:
    """Done moves of transfer types coded 'incoming'; moves without a type are left out."""
    incoming = stock_picking_type.where(F.col("code") == F.lit("incoming")).select(F.col("id").alias("picking_type_id"))
    return stock_move.where(F.col("state") == F.lit("done")).join(incoming, "picking_type_id", "left_semi")


def top_products_received(stock_move: DataFrame, stock_picking_type: DataFrame, n: int = 10) -> DataFrame:
    """Products by quantity received: done moves of transfer types coded 'incoming'
    (moves without a type are left out), with move and receipt counts."""
    per_product = received_moves(stock_move, stock_picking_type).groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("picking_id").alias("receipts"),
    )
    return ranked(
        per_product, [F.desc_nulls_last("quantity"), F.asc("product_id")], n, ["product_id", "quantity", "moves", "receipts"]
    )


def monthly_trend(
    sales: DataFrame,
    purchases: DataFrame,
    sale_states: Sequence[str] = ("sale", "done"),
    purchase_states: Sequence[str] = ("purchase", "done"),
) -> DataFrame:
    """Confirmed sales and purchase amounts and order counts per calendar month."""

    def side(df: DataFrame, states: Sequence[str], prefix: str) -> DataFrame:
        return (
            df.where(F.col("state").isin(list(states)))
            .groupBy(month_start(F.col("date_order")).alias("month"))
            .agg(
                F.sum("amount_total").alias(f"{prefix}_amount"),
                F.count(F.lit(1)).alias(f"{prefix}_orders"),
            )
        )

    joined = side(sales, sale_states, "sales").join(side(purchases, purchase_states, "purchase"), "month", "full")
    return joined.select(
        "month",
        F.coalesce("sales_amount", F.lit(0.0)).alias("sales_amount"),
        F.coalesce("sales_orders", F.lit(0)).cast("bigint").alias("sales_orders"),
        F.coalesce("purchase_amount", F.lit(0.0)).alias("purchase_amount"),
        F.coalesce("purchase_orders", F.lit(0)).cast("bigint").alias("purchase_orders"),
    )


def share_of_total(facts: DataFrame, dim: str, amount: str = "amount_total") -> DataFrame:
    """Each group's amount and its share of the overall total (null key is a group).

    The total is a scalar subquery evaluated once, so no join or single-partition
    window over the groups is needed.
    """
    groups = facts.groupBy(dim).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"))
    total = facts.select(F.sum(amount)).scalar()
    return groups.select(
        dim,
        "amount",
        F.when(total != F.lit(0.0), F.col("amount") / total).alias("share"),
    )


def best_by(df: DataFrame, key: str, measure: str, dimension: str) -> DataFrame:
    """The key with the largest summed measure (nulls skipped), ties to the smaller key."""
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(measure).alias("units"))
    best = agg.orderBy(F.desc_nulls_last("units"), F.asc(key)).limit(1)
    return best.select(F.lit(dimension).alias("dimension"), F.col(key).cast("bigint").alias("id"), "units")


def best_seller(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Top product and top category by delivered quantity, with the units delivered."""
    by_product = best_by(lines, "product_id", "quantity", "product")
    # Quantities per product first, then per category: the join sees one row per product.
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    categorised = per_product.join(
        products.where(F.col("category_id").isNotNull()).select("product_id", "category_id"), "product_id"
    )
    by_category = best_by(categorised, "category_id", "quantity", "category")
    return by_product.unionByName(by_category)


def late_receipts(
    stock_picking: DataFrame,
    stock_picking_type: DataFrame,
    as_of: dt.datetime | str = "2026-12-01 00:00:00",
    open_states: Sequence[str] = ("assigned", "waiting", "confirmed"),
    n: int = 10,
) -> DataFrame:
    """Oldest open incoming transfers that are overdue or flagged with a deadline issue."""
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz")
    incoming = stock_picking_type.where(F.col("code") == F.lit("incoming")).select(
        F.col("id").alias("picking_type_id")
    )
    late = F.coalesce(F.col("has_deadline_issue"), F.lit(False)) | F.coalesce(
        F.col("date_deadline") < cutoff, F.lit(False)
    ) | F.coalesce(F.col("scheduled_date") < cutoff, F.lit(False))
    rows = stock_picking.where(F.col("state").isin(list(open_states)) & late).join(
        incoming, "picking_type_id", "left_semi"
    )
    columns = ["picking_id", "name", "origin", "partner_id", "scheduled_date", "date_deadline", "state"]
    rows = rows.select(F.col("id").alias("picking_id"), *columns[1:])
    return ranked(rows, [F.asc("scheduled_date"), F.asc("picking_id")], n, columns)


def stock_position(
    stock_quant: DataFrame, dim: str, internal_locations: Sequence[int] = INTERNAL_LOCATIONS, count_products: bool = True
) -> DataFrame:
    """On-hand and reserved quantity in internal locations by `dim` (product, location or lot)."""
    rows = stock_quant.where(F.col("location_id").isin(list(internal_locations)) & F.col(dim).isNotNull())
    aggs = [F.sum("quantity").alias("on_hand"), F.sum("reserved_quantity").alias("reserved")]
    if count_products:
        aggs.append(F.count_distinct("product_id").alias("products"))
    aggs.append(F.count(F.lit(1)).alias("quants"))
    return rows.groupBy(dim).agg(*aggs)


# Age bands of on-hand stock, in days since the quant came in: (label, first day, last day).
AGE_BANDS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365), ("366+", 366, None))


def inventory_aging(
    stock_quant: DataFrame,
    as_of: dt.date | str = "2026-12-01",
    internal_locations: Sequence[int] = INTERNAL_LOCATIONS,
    bands=AGE_BANDS,
) -> DataFrame:
    """On-hand stock in internal locations by age band of its incoming date.

    Age is the number of days from the quant's in_date to `as_of`; a quant dated
    after `as_of` falls in band 'future'. Per band: quants, distinct products and
    summed quantity (nulls skipped).
    """
    age = F.datediff(F.to_date(F.lit(str(as_of))), F.to_date("in_date"))
    band = F.when(age < 0, F.lit("future"))
    for label, low, high in bands:
        band = band.when(age >= low, F.lit(label)) if high is None else band.when(age <= high, F.lit(label))
    rows = stock_quant.where(F.col("location_id").isin(list(internal_locations)) & F.col("in_date").isNotNull())
    return rows.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("quants"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("on_hand"),
    )


def inventory_value(
    stock_valuation_layer: DataFrame,
    product_product: DataFrame,
    product_template: DataFrame,
    storable: str = "product",
) -> DataFrame:
    """Total value and number of valuation layers of storable products.

    Layers are summed per product before the join, so that a product with a large share of
    them sends one row per task."""
    storable_templates = product_template.where(F.col("detailed_type") == F.lit(storable)).select(
        F.col("id").alias("product_tmpl_id")
    )
    storable_products = product_product.join(storable_templates, "product_tmpl_id", "left_semi").select(
        F.col("id").alias("product_id")
    )
    per_product = stock_valuation_layer.groupBy("product_id").agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("layers"))
    return per_product.join(storable_products, "product_id", "left_semi").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum("layers"), F.lit(0)).cast("bigint").alias("layers"),
    )


def in_period(
    date: str,
    as_of: dt.datetime | str,
    days: int,
    offset: int = 0,
    filters: dict[str, Sequence] | None = None,
) -> Column:
    """Rows whose `date` lies in the trailing period of `days` days ending at `as_of`,
    moved back by `offset` whole periods, half-open: [end - days, end).

    `filters` adds dimension filters as {column: allowed values}. `as_of` is always
    given explicitly, never taken from the clock, so a report is reproducible.
    """
    end = F.timestamp_add("DAY", F.lit(-offset * days), F.lit(str(as_of)).cast("timestamp_ntz"))
    start = F.timestamp_add("DAY", F.lit(-days), end)
    condition = (F.col(date) >= start) & (F.col(date) < end)
    for column, values in (filters or {}).items():
        condition = condition & F.col(column).isin(list(values))
    return condition


def _change(current: Column, previous: Column) -> Column:
    return F.when(previous != F.lit(0.0), (current - previous) / previous)


def measures_table(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn one row of `<name>_current` / `<name>_previous` columns into one row per measure."""
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("measure"),
                F.col(f"{n}_current").cast("double").alias("current"),
                F.col(f"{n}_previous").cast("double").alias("previous"),
            )
            for n in names
        ]
    )
    exploded = values.select(F.inline(rows))
    return exploded.select("measure", "current", "previous", _change(F.col("current"), F.col("previous")).alias("change"))


def sales_scorecard(sale_order: DataFrame, as_of: dt.datetime | str = "2026-12-01 00:00:00", days: int = 30) -> DataFrame:
    """Quotations, orders, revenue and average order in the trailing period and the one before."""
    both = in_period("date_order", as_of, days) | in_period("date_order", as_of, days, offset=1)
    rows = sale_order.where(both).select(
        in_period("date_order", as_of, days).alias("current"),
        F.col("state").isin("draft", "sent").alias("quotation"),
        F.col("state").isin("sale", "done").alias("order"),
        "amount_total",
    )
    aggs = []
    for label, is_current in (("current", F.col("current")), ("previous", ~F.col("current"))):
        aggs += [
            F.count_if(is_current & F.col("quotation")).alias(f"quotations_{label}"),
            F.count_if(is_current & F.col("order")).alias(f"orders_{label}"),
            F.coalesce(F.sum(F.when(is_current & F.col("order"), F.col("amount_total"))), F.lit(0.0)).alias(
                f"revenue_{label}"
            ),
        ]
    values = rows.agg(*aggs)
    for label in ("current", "previous"):
        values = values.withColumn(
            f"average_order_{label}",
            F.when(F.col(f"orders_{label}") != 0, F.col(f"revenue_{label}") / F.col(f"orders_{label}")),
        )
    return measures_table(values, ["quotations", "orders", "revenue", "average_order"])


def purchase_scorecard(
    purchase_order: DataFrame,
    stock_picking: DataFrame,
    as_of: dt.datetime | str = "2026-12-01 00:00:00",
    days: int = 30,
) -> DataFrame:
    """Confirmed purchase orders, amount, average order and rounded-up lead time,
    in the trailing period and the one before. Only transfers of these orders are grouped."""
    confirmed = {"state": ("purchase", "done")}
    both = in_period("date_order", as_of, days, filters=confirmed) | in_period(
        "date_order", as_of, days, offset=1, filters=confirmed
    )
    recent = purchase_order.where(both)
    orders = recent.select(
        F.col("id").alias("order_id"), in_period("date_order", as_of, days).alias("current"), "amount_total"
    )
    transfers = stock_picking.join(recent.select(F.col("name").alias("origin")), "origin", "left_semi")
    received = purchase_receipts(recent, transfers).where(F.col("last_received_at").isNotNull()).select(
        "order_id", fractional_days(F.col("ordered_at"), F.col("last_received_at")).alias("lead")
    )
    rows = orders.join(received, "order_id", "left")
    aggs = []
    for label, is_current in (("current", F.col("current")), ("previous", ~F.col("current"))):
        aggs += [
            F.count_if(is_current).alias(f"orders_{label}"),
            F.coalesce(F.sum(F.when(is_current, F.col("amount_total"))), F.lit(0.0)).alias(f"amount_{label}"),
            F.ceil(F.avg(F.when(is_current, F.col("lead")))).alias(f"lead_days_{label}"),
        ]
    values = rows.agg(*aggs)
    for label in ("current", "previous"):
        values = values.withColumn(
            f"average_order_{label}",
            F.when(F.col(f"orders_{label}") != 0, F.col(f"amount_{label}") / F.col(f"orders_{label}")),
        )
    return measures_table(values, ["orders", "amount", "average_order", "lead_days"])
