"""Runnable jobs: each takes a SparkSession and the folder holding the source tables
and returns the job's result as a DataFrame.

These are thin compositions of the operators in `erpflow.operators`; they read the
sources they need, build the intermediate tables lazily, and leave the physical plan
to Catalyst and adaptive execution.
"""

from __future__ import annotations

import hashlib
from collections.abc import MutableMapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.operators import accounting as ac
from erpflow.operators import approx as ax
from erpflow.operators import costing as co
from erpflow.operators import customers as cu
from erpflow.operators import demand as dm
from erpflow.operators import kpis as kp
from erpflow.operators import movement as mv
from erpflow.operators import order_cube as oc
from erpflow.operators import order_matching as om
from erpflow.operators import quality as qa
from erpflow.operators import reports as rp
from erpflow.operators import receipts as rc
from erpflow.operators import slow_moving as sm
from erpflow.operators import stock_planning as sp
from erpflow.operators import stock_value as sv
from erpflow.operators import typed_tables as tt
from erpflow.plans import layers
from erpflow.sources.bucketed import store_by_key
from erpflow.sources.raw_layer import load_raw_layer
from erpflow.sources.sinks import tables_folder
from erpflow.sources.tables import SourceFolder, read_source, stream_path, table_path
from erpflow.sources.workbooks import workbook_rows
from erpflow.streaming import delivery_service as ds
from erpflow.streaming import monthly_tables as st


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


# ---- typed tables -------------------------------------------------------------------

def sales_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales quotations and orders, states and names kept as stored."""
    return tt.sales_orders(_src(spark, source_dir, "sale_order"))


def purchase_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed purchase requests and orders, states and names kept as stored."""
    return tt.purchase_orders(_src(spark, source_dir, "purchase_order"))


def stock_on_hand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stock quants: quant, product, location and on-hand quantity."""
    return tt.stock_on_hand(_src(spark, source_dir, "stock_quant"))


def products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product variant with its template's attributes."""
    return tt.products(_src(spark, source_dir, "product_product"), _src(spark, source_dir, "product_template"))


def moves_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed planned stock movements."""
    return tt.moves(_src(spark, source_dir, "stock_move"))


def move_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed executed movement lines, repeated extract rows kept."""
    return tt.move_lines(_src(spark, source_dir, "stock_move_line"))


def pickings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transfer documents with their times and raw flags."""
    return tt.pickings(_src(spark, source_dir, "stock_picking"))


def picking_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transfer kinds."""
    return tt.picking_types(_src(spark, source_dir, "stock_picking_type"))


def valuation_layers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stock valuation entries with millisecond times."""
    return tt.valuation_layers(_src(spark, source_dir, "stock_valuation_layer"))


def sales_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales targets parsed from the planning file's text."""
    return tt.sales_targets(_src(spark, source_dir, "target_sales"))


def purchase_budgets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchase budgets from the budget sheet."""
    return tt.purchase_budgets(_src(spark, source_dir, "purchase_budget"))


def plan_parse_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the target file whose month or target cannot be used, with the problem."""
    return tt.plan_parse_failures(_src(spark, source_dir, "target_sales"))


def purchase_receipts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase order: planned date, first scheduled and last completed receipt, receipt count."""
    return rc.purchase_receipts(_src(spark, source_dir, "purchase_order"), _src(spark, source_dir, "stock_picking"))


def delivered_lines_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return mv.delivered_lines(
        _src(spark, source_dir, "stock_move_line"),
        _src(spark, source_dir, "stock_move"),
        _src(spark, source_dir, "stock_picking"),
        _src(spark, source_dir, "stock_picking_type"),
    )


def monthly_movement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered movement per product and month."""
    return mv.monthly_movement_from_lines(delivered_lines_of(spark, source_dir))


def stored_movement_job(spark: SparkSession, source_dir: str, buckets: int = 16) -> DataFrame:
    """Delivered movement per product and month from lines and moves stored by their join key.

    Worth its writes where several jobs join lines with moves: each join saves the shuffle
    of both. Choose `buckets` so that a file of lines holds some hundred megabytes.
    """
    lines = store_by_key(mv.done_lines(_src(spark, source_dir, "stock_move_line")), "move_id", buckets, "movement_lines")
    moves = store_by_key(mv.move_pickings(_src(spark, source_dir, "stock_move")), "move_id", buckets, "movement_moves")
    pickings = mv.outgoing_done_pickings(
        _src(spark, source_dir, "stock_picking"), _src(spark, source_dir, "stock_picking_type")
    )
    return mv.monthly_movement_from_lines(mv.delivered_lines_of_stored(lines, moves, pickings))


def monthly_stock_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end stock value per product from the latest valuation layer."""
    return sv.monthly_stock_value(valuation_layers_job(spark, source_dir))


def stock_turnover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered cost over month-end stock value."""
    delivered = mv.delivered_moves(
        _src(spark, source_dir, "stock_move"), _src(spark, source_dir, "stock_picking"), _src(spark, source_dir, "stock_picking_type")
    )
    return sv.stock_turnover(
        _src(spark, source_dir, "stock_valuation_layer"), delivered, monthly_stock_value_job(spark, source_dir)
    )


# ---- slow-moving rule ---------------------------------------------------------------

def slow_moving_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slow-moving flag and its reason for every product-month with deliveries."""
    return sm.slow_moving_flag(monthly_movement_job(spark, source_dir))


def kpi_dormant_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recency rule for every month from a product's first delivery through 2026-12."""
    return sm.dormant_products(monthly_movement_job(spark, source_dir), through="2026-12-01")


def product_month_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement, stock value and slow-moving flag side by side per product-month."""
    return sm.product_month_panel(monthly_movement_job(spark, source_dir), monthly_stock_value_job(spark, source_dir))


# ---- KPIs ---------------------------------------------------------------------------

def kpi_sales_achievement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed sales against the monthly target (goal: 100%)."""
    return kp.sales_achievement(sales_orders_job(spark, source_dir), sales_targets_job(spark, source_dir))


def kpi_sales_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the month's quotations that became orders (goal: 70%)."""
    return kp.sales_conversion(sales_orders_job(spark, source_dir))


def kpi_vendor_on_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of confirmed orders received on or before the planned day (goal: 90%)."""
    return kp.vendor_on_time(purchase_receipts_job(spark, source_dir))


def kpi_vendor_on_time_by_vendor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The on-time share per vendor and month."""
    return kp.vendor_on_time(purchase_receipts_job(spark, source_dir), by=["vendor_id"])


def kpi_budget_adherence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed purchase spend against the monthly budget (goal: at most 90%)."""
    return kp.budget_adherence(purchase_orders_job(spark, source_dir), purchase_budgets_job(spark, source_dir))


def kpi_slow_moving_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stock value held in slow-moving products (goal: at most 25%)."""
    return kp.slow_moving_share(product_month_panel_job(spark, source_dir))


def kpi_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five monthly KPIs in one table."""
    return kp.scorecard(
        {
            "sales_achievement": kpi_sales_achievement_job(spark, source_dir),
            "sales_conversion": kpi_sales_conversion_job(spark, source_dir),
            "vendor_on_time": kpi_vendor_on_time_job(spark, source_dir),
            "budget_adherence": kpi_budget_adherence_job(spark, source_dir),
            "slow_moving_share": kpi_slow_moving_share_job(spark, source_dir),
        }
    )


def vendor_lead_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Received confirmed orders, mean and rounded-up lead time and on-time share per vendor."""
    return kp.vendor_lead_time(purchase_receipts_job(spark, source_dir))


# ---- approximate monthly statistics ---------------------------------------------------

def approx_active_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines and approximate distinct products per month."""
    return ax.active_products(delivered_lines_of(spark, source_dir))


def approx_receipt_delay_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile receipt delay per month."""
    return ax.receipt_delay_quantiles(purchase_receipts_job(spark, source_dir))


# ---- dashboard reports ----------------------------------------------------------------

def _confirmed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir, "sale_order").where(F.col("state").isin("sale", "done"))


def _confirmed_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir, "purchase_order").where(F.col("state").isin("purchase", "done"))


def report_top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the largest confirmed sales."""
    return rp.top_groups(_confirmed_sales(spark, source_dir), "partner_id")


def report_top_salespersons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten salespersons with the largest confirmed sales."""
    return rp.top_groups(_confirmed_sales(spark, source_dir), "user_id")


def report_top_sales_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales teams by confirmed sales, top ten."""
    return rp.top_groups(_confirmed_sales(spark, source_dir), "team_id")


def report_top_vendors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vendors with the largest confirmed purchases."""
    return rp.top_groups(_confirmed_purchases(spark, source_dir), "partner_id")


_SALE_DOCUMENT = [
    ("order_id", "id"), ("order_name", "name"), ("partner_id", "partner_id"),
    ("ordered_at", "date_order"), ("amount_total", "amount_total"), ("state", "state"),
]
_PURCHASE_DOCUMENT = [
    ("order_id", "id"), ("order_name", "name"), ("partner_id", "partner_id"), ("ordered_at", "date_order"),
    ("planned_at", "date_planned"), ("amount_total", "amount_total"), ("state", "state"),
]


def report_top_quotations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest open quotations."""
    return rp.top_documents(_src(spark, source_dir, "sale_order"), ("draft", "sent"), _SALE_DOCUMENT)


def report_top_sales_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest confirmed sales orders."""
    return rp.top_documents(_src(spark, source_dir, "sale_order"), ("sale", "done"), _SALE_DOCUMENT)


def report_top_purchase_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forty largest confirmed purchase orders."""
    return rp.top_documents(
        _src(spark, source_dir, "purchase_order"), ("purchase", "done"), _PURCHASE_DOCUMENT, n=40
    )


def report_top_products_delivered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the largest delivered quantity."""
    return rp.top_products_delivered(delivered_lines_of(spark, source_dir))


def report_top_products_received_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the largest quantity received from vendors."""
    return rp.top_products_received(_src(spark, source_dir, "stock_move"), _src(spark, source_dir, "stock_picking_type"))


def report_monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed sales and purchase amounts per month."""
    return rp.monthly_trend(_src(spark, source_dir, "sale_order"), _src(spark, source_dir, "purchase_order"))


def report_share_of_total_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's share of confirmed sales."""
    return rp.share_of_total(_confirmed_sales(spark, source_dir), "partner_id")


def report_best_seller_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling product and category by delivered quantity."""
    return rp.best_seller(delivered_lines_of(spark, source_dir), products_job(spark, source_dir))


def report_late_receipts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten oldest overdue open receipts."""
    return rp.late_receipts(_src(spark, source_dir, "stock_picking"), _src(spark, source_dir, "stock_picking_type"))


def report_stock_position_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-hand and reserved quantity per product in internal locations."""
    quants = _src(spark, source_dir, "stock_quant")
    return rp.stock_position(quants, "product_id", count_products=False)


def report_stock_by_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-hand and reserved quantity per internal location."""
    return rp.stock_position(_src(spark, source_dir, "stock_quant"), "location_id")


def report_stock_by_lot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-hand and reserved quantity per lot in internal locations."""
    return rp.stock_position(_src(spark, source_dir, "stock_quant"), "lot_id")


def inventory_aging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-hand stock in internal locations by age band of its incoming date."""
    return rp.inventory_aging(_src(spark, source_dir, "stock_quant"))


def report_inventory_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total valuation of storable products."""
    return rp.inventory_value(
        _src(spark, source_dir, "stock_valuation_layer"),
        _src(spark, source_dir, "product_product"),
        _src(spark, source_dir, "product_template"),
    )


def report_sales_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales measures for the last 30 days against the 30 days before."""
    return rp.sales_scorecard(_src(spark, source_dir, "sale_order"))


def report_purchase_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasing measures for the last 30 days against the 30 days before."""
    return rp.purchase_scorecard(_src(spark, source_dir, "purchase_order"), _src(spark, source_dir, "stock_picking"))


# ---- data tests -----------------------------------------------------------------------

class TypedTables(MutableMapping):
    """The typed tables over the typed sources, each planned on first access.

    Checks that need only some tables never plan the others; a table set explicitly
    (such as a stored copy) replaces the planned one.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self._builders = layers.typed_builders(SourceFolder(spark, source_dir))
        self._builders["monthly_stock_value"] = lambda: sv.monthly_stock_value(self["valuation_layers"])
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in self._builders:
                raise KeyError(name)
            self._tables[name] = self._builders[name]()
        return self._tables[name]

    def __setitem__(self, name: str, table: DataFrame) -> None:
        self._tables[name] = table

    def __delitem__(self, name: str) -> None:
        self._tables.pop(name, None)
        self._builders.pop(name, None)

    def __iter__(self):
        return iter(dict.fromkeys([*self._builders, *self._tables]))

    def __len__(self) -> int:
        return len(dict.fromkeys([*self._builders, *self._tables]))


def typed_tables_lazy(spark: SparkSession, source_dir: str) -> TypedTables:
    """The typed tables planned from the typed sources, for checks that need no writes."""
    return TypedTables(spark, source_dir)


def dq_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the columns that must never be null."""
    return qa.not_null(typed_tables_lazy(spark, source_dir))


def dq_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values in the columns that must be unique."""
    return qa.unique(typed_tables_lazy(spark, source_dir))


def dq_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """State and code values outside their allowed lists."""
    return qa.accepted_values(typed_tables_lazy(spark, source_dir))


def dq_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids of child tables without a product."""
    return qa.relationships(typed_tables_lazy(spark, source_dir))


def dq_non_negative_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-months with a negative metric or stock value."""
    return qa.non_negative(typed_tables_lazy(spark, source_dir))


def dq_plan_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative sales targets and purchase budgets."""
    t = typed_tables_lazy(spark, source_dir)
    return qa.plan_values(t["sales_targets"], t["purchase_budgets"])


def dq_unique_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """(product, month) keys repeated in the three monthly tables."""
    root = warehouse(spark, source_dir, "dq_unique_key")
    tables = typed_tables_lazy(spark, source_dir)
    # One stored copy of the movement serves both its own check and the scoring.
    tables["monthly_movement"] = dm.materialize(tables["monthly_movement"])
    tables[layers.SCORED_TABLE] = layers.score_slow_moving(spark, tables["monthly_movement"], root)
    return qa.unique_key(tables)


# ---- demand segmentation --------------------------------------------------------------

def feature_zscores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population z-scores of the four demand features per product-month."""
    return dm.feature_zscores(dm.materialize(monthly_movement_job(spark, source_dir)))


def demand_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k-means cluster of every product-month."""
    return dm.demand_clusters(monthly_movement_job(spark, source_dir))


def _rule_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    return dm.rule_clusters(dm.materialize(monthly_movement_job(spark, source_dir)))


def cluster_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unscaled feature means per cluster of line-count bands."""
    return dm.cluster_profile(_rule_clustered(spark, source_dir))


def demand_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment names of the line-count band clusters."""
    return dm.demand_segments(cluster_profile_job(spark, source_dir))


def slow_moving_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-month counts per flag value and per segment."""
    clustered = _rule_clustered(spark, source_dir)
    named = dm.with_segments(clustered, dm.demand_segments(dm.cluster_profile(clustered)))
    flag, _ = sm.slow_moving_columns(F.col("gap_days"), F.col("total_qty"))
    return dm.slow_moving_summary(named.withColumn("is_slow_moving", flag))


def demand_segment_scoring_job(spark: SparkSession, source_dir: str, split: str = "2026-01-01") -> DataFrame:
    """Clusters and segments of 2026 product-months from a model fitted on earlier months."""
    movement = dm.materialize(monthly_movement_job(spark, source_dir))
    train = movement.where(F.col("month") < F.lit(split).cast("date"))
    model = dm.fit_demand_model(train)
    root = warehouse(spark, source_dir, "demand_segment_scoring")
    model.save(spark, f"{root}/demand_model")
    scored = movement.where(F.col("month") >= F.lit(split).cast("date"))
    return model.score(scored).select("product_id", "month", "cluster_id", "demand_segment")


def report_top_categories_delivered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product categories with the largest delivered quantity."""
    return rp.top_categories_delivered(delivered_lines_of(spark, source_dir), products_job(spark, source_dir))


def report_top_categories_received_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product categories with the largest quantity received from vendors."""
    types = _src(spark, source_dir, "stock_picking_type")
    return rp.top_categories_received(_src(spark, source_dir, "stock_move"), types, products_job(spark, source_dir))


def report_top_buyers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten buyers with the largest confirmed purchases, before tax."""
    top = rp.top_groups(_confirmed_purchases(spark, source_dir), "user_id", amount="amount_untaxed")
    return top.withColumnRenamed("amount", "amount_untaxed")


def report_top_purchase_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest open requests for quotation, before tax."""
    columns = [
        ("order_id", "id"), ("order_name", "name"), ("created_at", "create_date"), ("partner_id", "partner_id"),
        ("user_id", "user_id"), ("amount_untaxed", "amount_untaxed"),
    ]
    orders = _src(spark, source_dir, "purchase_order")
    return rp.top_documents(orders, ("draft", "sent", "to approve"), columns, amount="amount_untaxed")


def report_invoice_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced total, number, average and unpaid rest of posted customer invoices and refunds."""
    return ac.invoice_summary(_src(spark, source_dir, "account_move"))


def report_dso_job(spark: SparkSession, source_dir: str, year: int = 2026) -> DataFrame:
    """Days sales outstanding of one year from the posted ledger."""
    return ac.days_sales_outstanding(ac.posted_ledger(_src(spark, source_dir, "account_move_line")), year)


def category_margin_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, direct cost and margin per product category."""
    return ac.category_margin(_src(spark, source_dir, "account_move_line"), products_job(spark, source_dir))


def order_to_cash_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed sales orders followed through delivery and invoicing to payment."""
    return om.order_to_cash(*(_src(spark, source_dir, t) for t in ("sale_order", "stock_picking", "stock_move", "account_move")))


def three_way_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed purchase orders checked against their receipts and vendor bills."""
    tables = ("purchase_order", "stock_picking", "stock_picking_type", "stock_move", "account_move")
    return om.three_way_match(*(_src(spark, source_dir, t) for t in tables))


def replenishment_plan_job(spark: SparkSession, source_dir: str, as_of: str = "2027-01-01 00:00:00", window_days: int = 90) -> DataFrame:
    """How much of each product sold in the last `window_days` to reorder."""
    moves, types = _src(spark, source_dir, "stock_move"), _src(spark, source_dir, "stock_picking_type")
    recent = _src(spark, source_dir, "stock_move_line").where(rp.in_period("date", as_of, window_days))
    lines = mv.delivered_lines(recent, moves, _src(spark, source_dir, "stock_picking"), types)
    return sp.replenishment_plan(lines, _src(spark, source_dir, "stock_quant"), moves, types, window_days)


def reconcile_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked movements against counted stock, per product and internal location."""
    return sp.reconcile_stock(_src(spark, source_dir, "stock_move_line"), _src(spark, source_dir, "stock_quant"))


def forecast_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered quantity forecast per product for January 2027 and the three months before it."""
    return sp.forecast_demand(
        monthly_movement_job(spark, source_dir), tested=["2026-10-01", "2026-11-01", "2026-12-01"], coming="2027-01-01"
    )


def load_budget_workbooks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed budget rows of all budget workbooks, and one row with the error of each unreadable file."""
    files = _src(spark, source_dir, "budget_workbook").select(F.col("file_name").alias("path"), "content")
    return tt.budget_sheets(workbook_rows(files, ["month", "budget", "category", "notes"]))


# ---- the layer chain ------------------------------------------------------------------

def warehouse(spark: SparkSession, source_dir: str, job: str) -> str:
    """Stable folder for one job's tables over the given sources, under the folder for
    finished tables: a rerun of the job replaces the tables of its previous run, and
    different jobs never write the same tables."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{tables_folder(spark)}/erpflow/warehouse-{key}/{job}"


def load_raw_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all sources into the raw text layer and report each load."""
    root = warehouse(spark, source_dir, "load_raw_layer")
    return load_raw_layer(spark, SourceFolder(spark, source_dir).readers(), f"{root}/raw")


def build_typed_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw layer, build and write the fourteen typed tables, report their sizes."""
    root = warehouse(spark, source_dir, "build_typed_tables")
    load_raw_layer(spark, SourceFolder(spark, source_dir).readers(), f"{root}/raw")
    return layers.build_typed_tables(spark, f"{root}/raw", f"{root}/typed")


def score_slow_moving_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the scored, sorted slow-moving table."""
    root = warehouse(spark, source_dir, "score_slow_moving")
    return layers.score_slow_moving(spark, monthly_movement_job(spark, source_dir), f"{root}/scored")


def run_data_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the typed and scored tables and run all 62 data tests."""
    root = warehouse(spark, source_dir, "run_data_tests")
    load_raw_layer(spark, SourceFolder(spark, source_dir).readers(), f"{root}/raw")
    layers.build_typed_tables(spark, f"{root}/raw", f"{root}/typed")
    layers.score_slow_moving(spark, layers.read_table(spark, f"{root}/typed", "monthly_movement"), f"{root}/typed")
    return layers.run_data_tests(spark, f"{root}/typed")


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole chain and report each stage."""
    return layers.full_refresh(spark, SourceFolder(spark, source_dir).readers(), warehouse(spark, source_dir, "full_refresh"))


# ---- streaming ------------------------------------------------------------------------

def streaming_monthly_movement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly movement kept current from the movement-line files as a stream."""
    static = [table_path(source_dir, name) for name in ("stock_move", "stock_picking", "stock_picking_type")]
    root = warehouse(spark, source_dir, "streaming_monthly_movement")
    run = st.resumed_folder(spark, root, table_path(source_dir, "stock_move_line"), static)
    lines_path = stream_path(spark, source_dir, "stock_move_line")
    schema = _src(spark, source_dir, "stock_move_line").schema
    return st.run_movement_stream(
        spark,
        lines_path,
        schema,
        _src(spark, source_dir, "stock_move"),
        _src(spark, source_dir, "stock_picking"),
        _src(spark, source_dir, "stock_picking_type"),
        f"{run}/monthly_movement",
        f"{run}/checkpoint",
    )


def streaming_stock_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly stock value kept current from the valuation-layer files as a stream."""
    root = warehouse(spark, source_dir, "streaming_stock_value")
    run = st.resumed_folder(spark, root, table_path(source_dir, "stock_valuation_layer"), [])
    layers_path = stream_path(spark, source_dir, "stock_valuation_layer")
    schema = _src(spark, source_dir, "stock_valuation_layer").schema
    return st.run_stock_value_stream(
        spark, layers_path, schema, f"{run}/monthly_stock_value", f"{run}/checkpoint"
    )


# ---- costs, receivables and customers ---------------------------------------------------

def delivery_margin_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin of every delivered line over the unit cost valid at its delivery."""
    moves = mv.delivered_moves(*(_src(spark, source_dir, t) for t in ("stock_move", "stock_picking", "stock_picking_type")))
    lines, layers_table = _src(spark, source_dir, "stock_move_line"), _src(spark, source_dir, "stock_valuation_layer")
    return co.delivery_margin(lines, moves, layers_table, products_job(spark, source_dir))


def fifo_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued units with the receipts they came from, and the units still in stock."""
    return co.fifo_cost(_src(spark, source_dir, "stock_valuation_layer"))


def report_monthly_invoiced_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced amount per month over customer invoices and refunds."""
    return ac.monthly_invoiced(_src(spark, source_dir, "account_move"))


def report_top_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest customer invoices."""
    return ac.top_invoices(_src(spark, source_dir, "account_move"))


def report_best_seller_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product and the category with the largest revenue."""
    return ac.best_seller_by_revenue(_src(spark, source_dir, "account_move_line"), products_job(spark, source_dir))


def receivables_aging_job(spark: SparkSession, source_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Unpaid customer invoices per customer by days overdue."""
    return ac.receivables_aging(_src(spark, source_dir, "account_move"), as_of)


def abc_classification_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold product's class by its place in the cumulated revenue."""
    return ac.abc_classes(_src(spark, source_dir, "account_move_line"))


def match_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with the documents they settle, and both kinds left alone."""
    return ac.match_payments(_src(spark, source_dir, "account_move"), _src(spark, source_dir, "account_move_line"))


def order_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed sales and purchases for every period by every dimension."""
    return oc.order_cube(_src(spark, source_dir, "sale_order"), _src(spark, source_dir, "purchase_order"))


def active_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many customers ordered per month, quarter and year."""
    root = warehouse(spark, source_dir, "active_customers")
    cu.store_monthly_customers(_src(spark, source_dir, "sale_order"), root)
    return cu.active_customers(spark, root)


def predict_receipt_dates_job(spark: SparkSession, source_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """When each open purchase order will be received."""
    return rc.predict_receipt_dates(purchase_receipts_job(spark, source_dir), as_of)


def streaming_delivery_service_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time and in-full record of every completed delivery, from three streams."""
    streamed = ["stock_move_line", "stock_move", "stock_picking"]
    root = warehouse(spark, source_dir, "streaming_delivery_service")
    run = st.resumed_folder(
        spark, root, [table_path(source_dir, t) for t in streamed], [table_path(source_dir, "stock_picking_type")]
    )
    return ds.run_delivery_stream(
        spark,
        {t: stream_path(spark, source_dir, t) for t in streamed},
        {t: _src(spark, source_dir, t).schema for t in streamed},
        _src(spark, source_dir, "stock_picking_type"),
        f"{run}/delivery_service",
        f"{run}/checkpoint",
    )
