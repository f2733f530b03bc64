"""Physical plans: narrow builders do not shuffle, and no job evaluates Python per row."""

import pytest

from conftest import data_dir
from erpflow.plans import jobs

NARROW = ["sales_orders", "purchase_orders", "stock_on_hand", "moves", "move_lines", "pickings",
          "picking_types", "valuation_layers", "sales_targets", "purchase_budgets", "plan_parse_failures"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LAZY_JOBS = NARROW + [
    "products", "purchase_receipts", "monthly_movement", "monthly_stock_value", "slow_moving_flag",
    "kpi_dormant_products", "product_month_panel", "kpi_scorecard", "vendor_lead_time",
    "approx_active_products", "approx_receipt_delay_quantiles", "report_top_customers",
    "report_top_products_delivered", "report_share_of_total", "report_best_seller", "report_late_receipts",
    "report_sales_scorecard", "report_purchase_scorecard", "dq_not_null", "dq_relationships", "stock_turnover",
    "order_to_cash", "three_way_match", "replenishment_plan", "reconcile_stock", "forecast_demand",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NARROW)
def test_narrow_builders_do_not_shuffle(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan, plan


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.monthly_movement_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(id), IsNotNull(product_id)" in plan
    assert "ReadSchema: struct<id:bigint,move_id:bigint,product_id:bigint,quantity:double,state:string,date:timestamp_ntz>" in plan


def test_the_reorder_window_reaches_the_scan(spark):
    plan = _plan(jobs.replenishment_plan_job(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2026-10-03T00:00)" in plan and "LessThan(date,2027-01-01T00:00)" in plan


def test_rows_are_summed_before_they_meet_orders(spark):
    """Moves are summed per transfer, below the join with the transfers."""
    plan = _plan(jobs.order_to_cash_job(spark, data_dir("sf0.001")))
    moves = plan[: plan.index("product_uom_qty:double")]
    assert "partial_sum" in moves.rsplit("Join", 1)[1]
