"""Data tests on the typed tables.

Every check returns the violating rows (an empty result is a pass); `run_data_tests`
turns all declared checks into one failure report. Checks on the same table are
computed in one aggregation pass where possible, and key checks aggregate before
they shuffle, so a hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (table, column) pairs that must never be null.
NOT_NULL_TESTS = [
    ("products", "product_id"),
    ("stock_on_hand", "quant_id"),
    ("stock_on_hand", "product_id"),
    ("stock_on_hand", "quantity"),
    ("sales_orders", "order_id"),
    ("sales_orders", "ordered_at"),
    ("sales_orders", "amount_total"),
    ("sales_orders", "state"),
    ("purchase_orders", "order_id"),
    ("purchase_orders", "ordered_at"),
    ("purchase_orders", "amount_total"),
    ("purchase_orders", "state"),
    ("purchase_receipts", "order_id"),
    ("purchase_receipts", "ordered_at"),
    ("purchase_receipts", "planned_at"),
    ("sales_targets", "month"),
    ("sales_targets", "target_sales"),
    ("purchase_budgets", "month"),
    ("purchase_budgets", "budget"),
    ("valuation_layers", "layer_id"),
    ("valuation_layers", "product_id"),
    ("valuation_layers", "created_at"),
    ("valuation_layers", "remaining_value"),
    ("monthly_stock_value", "month"),
    ("monthly_stock_value", "product_id"),
    ("monthly_stock_value", "stock_value"),
    ("monthly_movement", "product_id"),
    ("monthly_movement", "month"),
    ("monthly_movement", "txn_count"),
    ("monthly_movement", "total_qty"),
    ("monthly_movement", "gap_days"),
    ("move_lines", "move_line_id"),
    ("moves", "move_id"),
    ("pickings", "picking_id"),
    ("picking_types", "picking_type_id"),
]

# (table, column) pairs whose non-null values must be unique.
UNIQUE_TESTS = [
    ("products", "product_id"),
    ("stock_on_hand", "quant_id"),
    ("sales_orders", "order_id"),
    ("purchase_orders", "order_id"),
    ("purchase_receipts", "order_id"),
    ("sales_targets", "month"),
    ("purchase_budgets", "month"),
    ("valuation_layers", "layer_id"),
    ("move_lines", "move_line_id"),
    ("moves", "move_id"),
    ("pickings", "picking_id"),
    ("picking_types", "picking_type_id"),
]

# (table, column, allowed values); comparison is exact.
ACCEPTED_VALUES_TESTS = [
    ("sales_orders", "state", ("draft", "sent", "sale", "done", "cancel")),
    ("purchase_orders", "state", ("draft", "purchase", "done", "cancel")),
    ("picking_types", "code", ("incoming", "outgoing", "internal")),
]

# Child tables whose product_id must exist in products.
RELATIONSHIP_TESTS = [
    "stock_on_hand",
    "valuation_layers",
    "monthly_stock_value",
    "monthly_movement",
    "move_lines",
    "moves",
]

NON_NEGATIVE_TESTS = [
    ("monthly_movement", ("txn_count", "total_qty", "avg_qty", "max_qty", "gap_days")),
    ("monthly_stock_value", ("stock_value",)),
]

UNIQUE_KEY_TESTS = ["monthly_movement", "monthly_stock_value", "slow_moving"]


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def not_null(tables: Mapping[str, DataFrame], tests=NOT_NULL_TESTS) -> DataFrame:
    """Null count of every tested column; one aggregation pass per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in tests):
        columns = [c for t, c in tests if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(c).alias("failures")) for c in columns]
        )
        parts.append(counts.select(F.lit(table).alias("table"), F.inline(rows)))
    return _union_all(parts).select("table", "column", F.col("failures").cast("bigint"))


def unique(tables: Mapping[str, DataFrame], tests=UNIQUE_TESTS) -> DataFrame:
    """Values occurring in more than one row, rendered as text; nulls are ignored."""
    parts = []
    for table, column in tests:
        parts.append(
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.col(column).cast("string").alias("value"),
                "occurrences",
            )
        )
    return _union_all(parts)


def accepted_values(tables: Mapping[str, DataFrame], tests=ACCEPTED_VALUES_TESTS) -> DataFrame:
    """Non-null values outside their allowed list, with the number of rows holding each."""
    parts = []
    for table, column, allowed in tests:
        parts.append(
            tables[table]
            .where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.col(column).cast("string").alias("value"),
                "rows",
            )
        )
    return _union_all(parts)


def relationships(
    tables: Mapping[str, DataFrame], children=RELATIONSHIP_TESTS, parent: str = "products", key: str = "product_id"
) -> DataFrame:
    """Child keys with no parent row, with the number of child rows holding each.

    Children are reduced to one row per key before the anti join, so the join
    shuffles distinct keys rather than every child row.
    """
    parent_keys = tables[parent].select(key).where(F.col(key).isNotNull()).distinct()
    parts = []
    for child in children:
        per_key = tables[child].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            per_key.join(parent_keys, key, "left_anti").select(F.lit(child).alias("table"), key, "rows")
        )
    return _union_all(parts)


def non_negative(tables: Mapping[str, DataFrame], tests=NON_NEGATIVE_TESTS) -> DataFrame:
    """Rows where any tested metric is below zero (null is not below zero)."""
    parts = []
    for table, columns in tests:
        negative = F.lit(False)
        for c in columns:
            negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
        parts.append(tables[table].where(negative).select(F.lit(table).alias("table"), "product_id", "month"))
    return _union_all(parts)


def unique_key(
    tables: Mapping[str, DataFrame], names=UNIQUE_KEY_TESTS, keys: Sequence[str] = ("product_id", "month")
) -> DataFrame:
    """Composite keys occurring more than once; null keys group together."""
    parts = []
    for table in names:
        parts.append(
            tables[table]
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table"), *keys, "occurrences")
        )
    return _union_all(parts)


def plan_values(sales_targets: DataFrame, purchase_budgets: DataFrame) -> DataFrame:
    """Negative monthly targets and budgets as (month, value, metric)."""
    targets = sales_targets.where(F.col("target_sales") < 0).select(
        "month", F.col("target_sales").alias("value"), F.lit("target_sales").alias("metric")
    )
    budgets = purchase_budgets.where(F.col("budget") < 0).select(
        "month", F.col("budget").alias("value"), F.lit("budget").alias("metric")
    )
    return targets.unionByName(budgets)


def run_data_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All 62 declared tests as (table, test, columns, failures); 0 failures is a pass.

    A failing test never stops the others: each contributes its own count.
    """
    report = [
        not_null(tables).select(
            "table", F.lit("not_null").alias("test"), F.col("column").alias("columns"), "failures"
        )
    ]

    unique_found = unique(tables).groupBy("table", "column").agg(F.sum("occurrences").alias("found"))
    report.append(_with_zero_counts(unique_found, [(t, c) for t, c in UNIQUE_TESTS], "unique"))

    accepted_found = accepted_values(tables).groupBy("table", "column").agg(F.sum("rows").alias("found"))
    report.append(_with_zero_counts(accepted_found, [(t, c) for t, c, _ in ACCEPTED_VALUES_TESTS], "accepted_values"))

    related_found = (
        relationships(tables).groupBy("table").agg(F.sum("rows").alias("found")).withColumn("column", F.lit("product_id"))
    )
    report.append(_with_zero_counts(related_found, [(t, "product_id") for t in RELATIONSHIP_TESTS], "relationships"))

    negative_found = (
        non_negative(tables).groupBy("table").agg(F.count(F.lit(1)).alias("found"))
        .join(_declared(tables["monthly_movement"].sparkSession, [(t, ",".join(cs)) for t, cs in NON_NEGATIVE_TESTS]), "table")
    )
    report.append(
        _with_zero_counts(negative_found, [(t, ",".join(cs)) for t, cs in NON_NEGATIVE_TESTS], "non_negative")
    )

    key_found = (
        unique_key(tables).groupBy("table").agg(F.sum("occurrences").alias("found"))
        .withColumn("column", F.lit("product_id,month"))
    )
    report.append(_with_zero_counts(key_found, [(t, "product_id,month") for t in UNIQUE_KEY_TESTS], "unique_key"))

    plan_found = (
        plan_values(tables["sales_targets"], tables["purchase_budgets"])
        .agg(F.count(F.lit(1)).alias("found"))
        .select(
            F.lit("sales_targets,purchase_budgets").alias("table"),
            F.lit("target_sales,budget").alias("column"),
            "found",
        )
    )
    report.append(
        _with_zero_counts(plan_found, [("sales_targets,purchase_budgets", "target_sales,budget")], "plan_values")
    )
    return _union_all(report).select("table", "test", "columns", F.col("failures").cast("bigint"))


def _declared(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """The declared (table, column) list as a literal table of len(pairs) rows."""
    rows = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in pairs])
    return spark.range(1).select(F.inline(rows))


def _with_zero_counts(found: DataFrame, pairs: Sequence[tuple[str, str]], test: str) -> DataFrame:
    """One row per declared test, with 0 where no violation was found."""
    declared = _declared(found.sparkSession, pairs)
    joined = declared.join(F.broadcast(found.select("table", "column", "found")), ["table", "column"], "left")
    return joined.select(
        "table",
        F.lit(test).alias("test"),
        F.col("column").alias("columns"),
        F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("failures"),
    )
