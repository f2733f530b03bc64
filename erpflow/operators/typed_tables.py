"""Typed tables built from the ERP extracts and planning files.

Each table is described as a list of (output column, source column, kind), where the
kind names a converter of `erpflow.functions.parsing`. The builders accept either the
all-text raw layer or typed sources. They are narrow transformations (filter and
project), except `products`, which joins variants to their templates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.parsing import convert, convert_sql, present, quoted, valid

Spec = list[tuple[str, str, str]]

SALES_ORDERS: Spec = [
    ("order_id", "id", "long"),
    ("order_name", "name", "raw"),
    ("ordered_at", "date_order", "seconds"),
    ("amount_total", "amount_total", "double"),
    ("state", "state", "raw"),
]

PURCHASE_ORDERS: Spec = SALES_ORDERS

STOCK_ON_HAND: Spec = [
    ("quant_id", "id", "long"),
    ("product_id", "product_id", "long"),
    ("location_id", "location_id", "long"),
    ("quantity", "quantity", "double"),
]

VARIANTS: Spec = [
    ("product_id", "id", "long"),
    ("template_id", "product_tmpl_id", "long"),
    ("product_code", "default_code", "text"),
    ("barcode", "barcode", "text"),
    ("created_at", "create_date", "seconds"),
    ("updated_at", "write_date", "seconds"),
]

TEMPLATES: Spec = [
    ("template_key", "id", "long"),
    ("product_name", "name", "text"),
    ("detailed_type", "detailed_type", "text"),
    ("product_type", "type", "text"),
    ("category_id", "categ_id", "long"),
    ("uom_id", "uom_id", "long"),
    ("list_price", "list_price", "double"),
    ("sale_ok_raw", "sale_ok", "flag_raw"),
    ("purchase_ok_raw", "purchase_ok", "flag_raw"),
    ("active_raw", "active", "flag_raw"),
    ("template_created_at", "create_date", "seconds"),
    ("template_updated_at", "write_date", "seconds"),
]

PRODUCT_COLUMNS = [
    "product_id", "template_id", "product_code", "barcode", "product_name",
    "detailed_type", "product_type", "category_id", "uom_id", "list_price",
    "sale_ok_raw", "purchase_ok_raw", "active_raw", "created_at", "updated_at",
    "template_created_at", "template_updated_at",
]

MOVES: Spec = [
    ("move_id", "id", "long"),
    ("picking_id", "picking_id", "long"),
    ("product_id", "product_id", "long"),
    ("company_id", "company_id", "long"),
    ("partner_id", "partner_id", "long"),
    ("location_id", "location_id", "long"),
    ("location_dest_id", "location_dest_id", "long"),
    ("picking_type_id", "picking_type_id", "long"),
    ("description", "name", "text"),
    ("reference", "reference", "text"),
    ("origin", "origin", "text"),
    ("state", "state", "text"),
    ("product_qty", "product_qty", "double"),
    ("product_uom_qty", "product_uom_qty", "double"),
    ("quantity", "quantity", "double"),
    ("moved_at", "date", "seconds"),
    ("deadline_at", "date_deadline", "seconds"),
    ("price_unit", "price_unit", "double"),
    ("sale_line_id", "sale_line_id", "long"),
    ("purchase_line_id", "purchase_line_id", "long"),
    ("created_at", "create_date", "seconds"),
    ("updated_at", "write_date", "seconds"),
]

MOVE_LINES: Spec = [
    ("move_line_id", "id", "long"),
    ("picking_id", "picking_id", "long"),
    ("move_id", "move_id", "long"),
    ("product_id", "product_id", "long"),
    ("company_id", "company_id", "long"),
    ("location_id", "location_id", "long"),
    ("location_dest_id", "location_dest_id", "long"),
    ("state", "state", "text"),
    ("reference", "reference", "text"),
    ("description_picking", "description_picking", "text"),
    ("lot_name", "lot_name", "text"),
    ("quantity", "quantity", "double"),
    ("quantity_product_uom", "quantity_product_uom", "double"),
    ("moved_at", "date", "seconds"),
    ("created_at", "create_date", "seconds"),
    ("updated_at", "write_date", "seconds"),
]

PICKINGS: Spec = [
    ("picking_id", "id", "long"),
    ("picking_type_id", "picking_type_id", "long"),
    ("partner_id", "partner_id", "long"),
    ("company_id", "company_id", "long"),
    ("location_id", "location_id", "long"),
    ("location_dest_id", "location_dest_id", "long"),
    ("picking_name", "name", "text"),
    ("origin", "origin", "text"),
    ("state", "state", "text"),
    ("move_type", "move_type", "text"),
    ("scheduled_at", "scheduled_date", "seconds"),
    ("deadline_at", "date_deadline", "seconds"),
    ("done_at", "date_done", "seconds"),
    ("picked_at", "date", "seconds"),
    ("has_deadline_issue_raw", "has_deadline_issue", "flag_raw"),
    ("is_locked_raw", "is_locked", "flag_raw"),
    ("printed_raw", "printed", "flag_raw"),
    ("note", "note", "text"),
    ("sale_id", "sale_id", "long"),
    ("created_at", "create_date", "seconds"),
    ("updated_at", "write_date", "seconds"),
]

PICKING_TYPES: Spec = [
    ("picking_type_id", "id", "long"),
    ("type_name", "name", "text"),
    ("code", "code", "text"),
    ("warehouse_id", "warehouse_id", "long"),
    ("company_id", "company_id", "long"),
    ("active_raw", "active", "flag_or_null"),
    ("created_at", "create_date", "seconds"),
    ("updated_at", "write_date", "seconds"),
]

VALUATION_LAYERS: Spec = [
    ("layer_id", "id", "long"),
    ("product_id", "product_id", "long"),
    ("company_id", "company_id", "long"),
    ("category_id", "categ_id", "long"),
    ("move_id", "stock_move_id", "long"),
    ("account_move_id", "account_move_id", "long"),
    ("description", "description", "text"),
    ("quantity", "quantity", "double"),
    ("unit_cost", "unit_cost", "double"),
    ("value", "value", "double"),
    ("remaining_qty", "remaining_qty", "double"),
    ("remaining_value", "remaining_value", "double"),
    ("price_diff_value", "price_diff_value", "double"),
    ("created_at", "create_date", "millis"),
    ("updated_at", "write_date", "millis"),
]

SALES_TARGETS: Spec = [("month", "month", "date"), ("target_sales", "target_sales", "double")]

PURCHASE_BUDGETS: Spec = [("month", "month", "date"), ("budget", "budget", "double")]


def project(df: DataFrame, spec: Spec) -> DataFrame:
    """Convert and rename the columns of `spec`, as a single projection."""
    return df.selectExpr(*[f"{convert_sql(df, src, kind)} AS {quoted(out)}" for out, src, kind in spec])


def sales_orders(sale_order: DataFrame) -> DataFrame:
    """Quotations and orders with an id and a usable order time; nothing is corrected."""
    df = sale_order
    return project(df.where(present(df, "id") & valid(df, "date_order", "seconds")), SALES_ORDERS)


def purchase_orders(purchase_order: DataFrame) -> DataFrame:
    """Requests for quotation and purchase orders, same rules as sales orders."""
    df = purchase_order
    return project(df.where(present(df, "id") & valid(df, "date_order", "seconds")), PURCHASE_ORDERS)


def stock_on_hand(stock_quant: DataFrame) -> DataFrame:
    """Quants with an id and a quantity; negatives and zeros are kept."""
    df = stock_quant
    return project(df.where(present(df, "id") & valid(df, "quantity", "double")), STOCK_ON_HAND)


def products(product_product: DataFrame, product_template: DataFrame) -> DataFrame:
    """Every variant with an id, with its template's attributes (null when missing)."""
    variants = project(product_product.where(present(product_product, "id")), VARIANTS)
    templates = project(product_template.where(present(product_template, "id")), TEMPLATES)
    joined = variants.join(
        templates, variants["template_id"] == templates["template_key"], "left"
    )
    return joined.select(PRODUCT_COLUMNS)


def moves(stock_move: DataFrame) -> DataFrame:
    return project(stock_move.where(present(stock_move, "id")), MOVES)


def move_lines(stock_move_line: DataFrame) -> DataFrame:
    """Executed lines with an id; repeated extract rows are kept as they are."""
    return project(stock_move_line.where(present(stock_move_line, "id")), MOVE_LINES)


def pickings(stock_picking: DataFrame) -> DataFrame:
    return project(stock_picking.where(present(stock_picking, "id")), PICKINGS)


def picking_types(stock_picking_type: DataFrame) -> DataFrame:
    return project(stock_picking_type.where(present(stock_picking_type, "id")), PICKING_TYPES)


def valuation_layers(stock_valuation_layer: DataFrame) -> DataFrame:
    """Layers with an id, a product and a usable remaining value; millisecond times."""
    df = stock_valuation_layer
    keep = present(df, "id") & present(df, "product_id") & valid(df, "remaining_value", "double")
    return project(df.where(keep), VALUATION_LAYERS)


def sales_targets(target_sales: DataFrame) -> DataFrame:
    """Monthly targets; a malformed month or target stays as null, repeats stay."""
    df = target_sales
    return project(df.where(present(df, "month")), SALES_TARGETS)


def purchase_budgets(purchase_budget: DataFrame) -> DataFrame:
    """Monthly budgets; the time of day is dropped, the day is not moved."""
    df = purchase_budget
    return project(df.where(valid(df, "month", "date")), PURCHASE_BUDGETS)


def budget_sheets(sheets: DataFrame) -> DataFrame:
    """Typed budgets from workbook rows, keeping the workbook and row they came from.

    Same rules as `purchase_budgets`: a row without a month is dropped, the day of the
    month is kept as written, and the budget may be null or negative. Rows that report a
    workbook's error are kept.
    """
    df = sheets.where(valid(sheets, "month", "date") | F.col("error").isNotNull())
    return df.select(
        F.regexp_extract("workbook", r"([^/]+)$", 1).alias("workbook"),
        "sheet_row",
        convert(df, "month", "date").alias("month"),
        convert(df, "budget", "double").alias("budget"),
        convert(df, "category", "text").alias("category"),
        convert(df, "notes", "text").alias("notes"),
        "error",
    )


def plan_parse_failures(target_sales: DataFrame) -> DataFrame:
    """Rows of the target file that cannot be used, with the first problem found.

    Quarantines what `sales_targets` would keep as nulls or drop, so the planning
    team can fix the file; passing rows do not appear.
    """
    df = target_sales
    month_text = F.col("month").cast("string")
    target_text = F.col("target_sales").cast("string")
    month = convert(df, "month", "date")
    target = convert(df, "target_sales", "double")
    problem = (
        F.when(~present(df, "month"), F.lit("month_missing"))
        .when(month.isNull(), F.lit("month_invalid"))
        .when(target.isNull(), F.lit("target_invalid"))
    )
    return (
        df.select(month_text.alias("month_text"), target_text.alias("target_text"), problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
