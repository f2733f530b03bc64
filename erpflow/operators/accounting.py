"""Invoicing and ledger reports: invoices, receivables, payments, margins and revenue classes.

They take accounting rows as DataFrames:

* invoices: one row per customer invoice or refund with id, move_type
  ('out_invoice' or 'out_refund'), state ('draft', 'posted', 'cancel'),
  payment_state, invoice_date, amount_total_signed (negative for refunds) and
  amount_residual_signed (what is still unpaid).
* ledger: journal lines with account_type ('asset_receivable', 'income',
  'expense_direct_cost'), date and amount (positive, in the account's natural sign);
  `posted_ledger` derives it from the journal's debit-minus-credit balances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.calendar import month_start
from erpflow.operators.ordered_scan import in_ranges, running_sum
from erpflow.operators.reports import ranked

UNPAID_STATES = ("not_paid", "partial")


def invoice_summary(invoices: DataFrame) -> DataFrame:
    """Invoiced total, invoice count, average invoice and unpaid total over invoices
    and refunds that are neither draft nor cancelled."""
    counted = invoices.where(
        F.col("move_type").isin("out_invoice", "out_refund") & ~F.col("state").isin("draft", "cancel")
    )
    agg = counted.agg(
        F.coalesce(F.sum("amount_total_signed"), F.lit(0.0)).alias("invoiced_total"),
        F.count_distinct("id").alias("invoices"),
        F.coalesce(
            F.sum(F.when(F.col("payment_state").isin(list(UNPAID_STATES)), F.col("amount_residual_signed"))), F.lit(0.0)
        ).alias("unpaid_total"),
    )
    return agg.select(
        "invoiced_total",
        "invoices",
        F.when(F.col("invoices") > 0, F.col("invoiced_total") / F.col("invoices")).alias("average_invoice"),
        "unpaid_total",
    )


def posted_ledger(journal_lines: DataFrame) -> DataFrame:
    """Posted journal lines in their account's natural sign: income is a credit, the rest debits."""
    amount = F.when(F.col("account_type") == "income", -F.col("balance")).otherwise(F.col("balance"))
    return journal_lines.where(F.col("parent_state") == "posted").select("account_type", "date", amount.alias("amount"))


def category_margin(journal_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, direct cost and margin per product category from posted lines.

    Lines without a product, or whose product or its category is unknown, form one row
    per month with a null category. Amounts are summed per product first, so a product with
    many lines sends few rows to the join.
    """
    lines = journal_lines.where(
        (F.col("parent_state") == "posted") & F.col("account_type").isin("income", "expense_direct_cost")
    )
    month = F.trunc(F.to_date("date"), "month")
    per_product = lines.groupBy(month.alias("month"), "product_id").agg(
        F.coalesce(F.sum(F.when(F.col("account_type") == "income", -F.col("balance"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("account_type") != "income", F.col("balance"))), F.lit(0.0)).alias("direct_cost"),
    )
    sums = (
        per_product.join(products.select("product_id", "category_id"), "product_id", "left")
        .groupBy("month", "category_id")
        .agg(F.round(F.sum("revenue"), 2).alias("revenue"), F.round(F.sum("direct_cost"), 2).alias("direct_cost"))
    )
    margin = F.col("revenue") - F.col("direct_cost")
    return sums.select(
        "month", "category_id", "revenue", "direct_cost", margin.alias("margin"),
        F.when(F.col("revenue") != 0, margin / F.col("revenue")).alias("margin_rate"),
    )


def days_sales_outstanding(ledger: DataFrame, year: int) -> DataFrame:
    """round(receivables / (income - direct cost) x 365) for one calendar year.

    Receivables are the open balance at the end of the year; income and direct cost
    are the year's totals. The divisor is gross profit, not revenue; the result is
    null when gross profit is zero.
    """
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    day = F.to_date("date")
    in_year = (day >= start) & (day < end)
    agg = ledger.agg(
        F.coalesce(F.sum(F.when((F.col("account_type") == "asset_receivable") & (day < end), F.col("amount"))), F.lit(0.0)).alias("receivables"),
        F.coalesce(F.sum(F.when((F.col("account_type") == "income") & in_year, F.col("amount"))), F.lit(0.0)).alias("income"),
        F.coalesce(F.sum(F.when((F.col("account_type") == "expense_direct_cost") & in_year, F.col("amount"))), F.lit(0.0)).alias("direct_cost"),
    )
    profit = F.col("income") - F.col("direct_cost")
    return agg.select(
        F.lit(year).alias("year"),
        "receivables",
        "income",
        "direct_cost",
        F.when(profit != 0, F.round(F.col("receivables") / profit * 365)).cast("bigint").alias("dso"),
    )


def monthly_invoiced(account_move: DataFrame) -> DataFrame:
    """Invoiced amount before tax per month; refunds lower the month of their own date."""
    counted = account_move.where(F.col("move_type").isin("out_invoice", "out_refund") & ~F.col("state").isin("draft", "cancel"))
    return counted.groupBy(month_start(F.col("invoice_date")).alias("month")).agg(
        F.round(F.sum("amount_untaxed_signed"), 2).alias("amount")
    )


def top_invoices(account_move: DataFrame, n: int = 10) -> DataFrame:
    """The n largest customer invoices, paid ones included and refunds left out."""
    invoices = account_move.where((F.col("move_type") == "out_invoice") & ~F.col("state").isin("draft", "cancel"))
    columns = ["invoice_id", "name", "partner_id", "invoice_date", "invoice_date_due", "amount_untaxed_signed", "amount_total_signed",
               "payment_state", "state"]
    return ranked(invoices.withColumnRenamed("id", "invoice_id"), [F.desc("amount_total_signed"), F.asc("invoice_id")], n, columns)


def receivables_aging(account_move: DataFrame, as_of: str) -> DataFrame:
    """Unpaid customer invoices per customer by days overdue at `as_of`; open refunds count negative."""
    unpaid = account_move.where(
        (F.col("state") == "posted") & F.col("move_type").isin("out_invoice", "out_refund") & (F.col("amount_residual_signed") != 0)
    )
    overdue = F.datediff(F.lit(as_of).cast("date"), F.to_date(F.coalesce("invoice_date_due", "invoice_date", "date")))
    bands = {
        "not_due": overdue <= 0, "days_1_30": overdue.between(1, 30), "days_31_60": overdue.between(31, 60),
        "days_61_90": overdue.between(61, 90), "days_over_90": overdue > 90, "total": F.lit(True),
    }
    amount = F.col("amount_residual_signed")
    return unpaid.groupBy("partner_id").agg(
        *(F.round(F.sum(F.when(within, amount).otherwise(0.0)), 2).alias(name) for name, within in bands.items())
    )


def _posted_income(account_move_line: DataFrame) -> DataFrame:
    return account_move_line.where((F.col("parent_state") == "posted") & (F.col("account_type") == "income"))


def abc_classes(account_move_line: DataFrame) -> DataFrame:
    """Class every sold product by its place in the cumulated revenue: A up to 80 %, B up to 95 %, then C.

    A product takes the class in which it starts, so the one that crosses 80 % is still A. Products
    without positive revenue are C. Shares are compared in whole cents.
    """
    cents = F.round(-F.sum("balance") * 100).cast("long")
    revenue = _posted_income(account_move_line).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(cents.alias("cents"))
    keyed = revenue.select((-F.col("cents")).alias("descending"), "product_id", F.greatest("cents", F.lit(0)).alias("counted"), F.lit(1).alias("one"))
    order = ["descending", "product_id"]
    ranged = in_ranges(keyed, order)
    total = F.lit(ranged.agg(F.coalesce(F.sum("counted"), F.lit(0))).first()[0]).cast("decimal(38,0)")
    summed = running_sum(running_sum(ranged, [], order, "counted", "upto"), [], order, "one", "rank")
    before = F.col("upto") - F.col("counted")
    letter = F.when(F.col("counted") == 0, "C").when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B").otherwise("C")
    return summed.select(
        "product_id", (-F.col("descending") / 100).alias("revenue"), F.col("rank").cast("long").alias("rank"),
        F.when(total != 0, F.col("upto") / total.cast("double")).alias("cumulative_share"), letter.alias("class"),
    )


def best_seller_by_revenue(account_move_line: DataFrame, products: DataFrame) -> DataFrame:
    """The product and the category with the largest posted revenue, with the units sold.

    Refund lines, which have a positive balance, take their units back.
    """
    units = F.when(F.col("balance") > 0, -F.col("quantity")).otherwise(F.col("quantity"))
    sold = _posted_income(account_move_line).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        (-F.sum("balance")).alias("revenue"), F.sum(units).alias("units")
    )
    categories = products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
    by_category = sold.join(categories, "product_id").groupBy("category_id").agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))

    def best(sums: DataFrame, dimension: str, key: str) -> DataFrame:
        rounded = sums.select(F.lit(dimension).alias("dimension"), F.col(key).alias("id"), F.round("revenue", 2).alias("revenue"), "units")
        return rounded.orderBy(F.desc("revenue"), "id").limit(1)

    return best(sold, "product", "product_id").unionByName(best(by_category, "category", "category_id"))


def match_payments(account_move: DataFrame, account_move_line: DataFrame) -> DataFrame:
    """Pair every payment with the invoice, bill or refund that it settles.

    The two fit when partner and amount are equal, sign included. Where several fit, the first by
    date goes with the first, the second with the second. What has no counterpart stays alone.
    """
    posted = account_move.where(F.col("state") == "posted")
    cash = account_move_line.where(F.col("account_type") == "asset_cash").groupBy(F.col("move_id").alias("id")).agg(F.sum("balance").alias("amount"))
    payments = posted.where(F.col("move_type") == "entry").join(cash, "id")
    documents = posted.where(F.col("move_type").isin("out_invoice", "out_refund", "in_invoice", "in_refund")).withColumn(
        "amount", F.col("amount_total_signed") - F.col("amount_residual_signed")
    )

    def numbered(rows: DataFrame, name: str) -> DataFrame:
        cents = rows.withColumn("cents", F.round(F.col("amount") * 100).cast("long")).where("cents != 0")
        # Without a partner nothing can fit, so such rows are dealt out by their id.
        key = F.when(F.col("partner_id").isNull(), F.col("id"))
        place = F.row_number().over(Window.partitionBy("partner_id", "cents", key).orderBy("date", "id"))
        return cents.select("partner_id", "cents", place.alias("place"), F.col("id").alias(name))

    both = numbered(payments, "payment_id").join(numbered(documents, "document_id"), ["partner_id", "cents", "place"], "full")
    return both.select("payment_id", "document_id", "partner_id", (F.col("cents") / 100).alias("amount"))
