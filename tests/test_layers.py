"""Raw layer, typed build, data tests and the full refresh."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from erpflow.operators import quality
from erpflow.plans import jobs, layers
from erpflow.sources.raw_layer import load_raw_layer
from erpflow.sources.sinks import read_table
from erpflow.sources.tables import SOURCE_TABLES, SourceFolder, read_source


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_raw_layer_is_text_with_same_rows_and_isolates_failures(spark):
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="raw-")
    report = {r["source"]: r for r in load_raw_layer(spark, SourceFolder(spark, src).readers(), root).collect()}
    assert set(report) == set(SOURCE_TABLES)
    for name in SOURCE_TABLES:
        raw = read_table(spark, root, name)
        assert report[name]["status"] == "ok"
        assert all(t == "string" for _, t in raw.dtypes)
        assert raw.columns == read_source(spark, src, name).columns
        assert report[name]["rows"] == read_source(spark, src, name).count()
    # A failing source keeps its previous table and the others still load.
    readers = SourceFolder(spark, src).readers()
    readers["sale_order"] = lambda: spark.read.parquet(os.path.join(root, "no_such_table"))
    again = {r["source"]: r for r in load_raw_layer(spark, readers, root).collect()}
    assert again["sale_order"]["status"] == "failed" and again["sale_order"]["rows"] is None
    assert again["sale_order"]["error"]
    assert again["purchase_order"]["status"] == "ok"
    assert read_table(spark, root, "sale_order").count() == report["sale_order"]["rows"]


def test_typed_tables_from_raw_equal_typed_from_sources(spark):
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="build-")
    load_raw_layer(spark, SourceFolder(spark, src).readers(), f"{root}/raw")
    counts = {r["table"]: r["rows"] for r in layers.build_typed_tables(spark, f"{root}/raw", f"{root}/typed").collect()}
    assert list(counts) == list(layers.TYPED_TABLES)
    direct = jobs.typed_tables_lazy(spark, src)
    for name in layers.TYPED_TABLES:
        built = read_table(spark, f"{root}/typed", name)
        assert built.dtypes == direct[name].dtypes, name
        assert counts[name] == built.count()
        assert_same_rows(_rows(built), _rows(direct[name]), built.columns)
    # A second build replaces the first in full.
    again = {r["table"]: r["rows"] for r in layers.build_typed_tables(spark, f"{root}/raw", f"{root}/typed").collect()}
    assert again == counts


def test_planted_violations_are_found(spark):
    tables = jobs.typed_tables_lazy(spark, data_dir("sf0.001"))
    so = tables["sales_orders"]
    first = so.limit(1)
    tables["sales_orders"] = so.unionByName(first).unionByName(
        first.withColumn("order_id", F.lit(None).cast("bigint")).withColumn("state", F.lit("Sale"))
    )
    tables["monthly_stock_value"] = tables["monthly_stock_value"].unionByName(
        tables["monthly_stock_value"].limit(1).withColumn("stock_value", F.lit(-1.0))
    )
    tables["slow_moving"] = tables["monthly_movement"].unionByName(tables["monthly_movement"].limit(2))
    report = {(r["table"], r["test"], r["columns"]): r["failures"] for r in quality.run_data_tests(tables).collect()}
    assert len(report) == 62
    clean = {(r["table"], r["test"], r["columns"]): r["failures"] for r in
             quality.run_data_tests({**jobs.typed_tables_lazy(spark, data_dir("sf0.001")), "slow_moving": tables["monthly_movement"]}).collect()}
    assert report[("sales_orders", "not_null", "order_id")] == clean[("sales_orders", "not_null", "order_id")] + 1
    assert report[("sales_orders", "unique", "order_id")] >= clean[("sales_orders", "unique", "order_id")] + 2
    assert report[("sales_orders", "accepted_values", "state")] >= clean[("sales_orders", "accepted_values", "state")] + 1
    assert report[("monthly_stock_value", "non_negative", "stock_value")] == 1
    assert report[("monthly_stock_value", "unique_key", "product_id,month")] == 2
    assert report[("slow_moving", "unique_key", "product_id,month")] == 4
    assert report[("sales_targets,purchase_budgets", "plan_values", "target_sales,budget")] >= 1


def test_full_refresh_reports_each_stage_and_reruns_to_same_tables(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="refresh-")
    stages = [tuple(r) for r in layers.full_refresh(spark, SourceFolder(spark, src).readers(), root).collect()]
    movement_rows = read_table(spark, f"{root}/typed", "monthly_movement").count()
    assert stages == [
        ("load_raw_layer", "ok", 12),
        ("build_typed_tables", "ok", 14),
        ("score_slow_moving", "ok", movement_rows),
        ("run_data_tests", "ok", 62),
    ]
    before = {t: sorted(_rows(read_table(spark, f"{root}/typed", t).select("*"))) for t in ("monthly_movement", "sales_orders")}
    layers.full_refresh(spark, SourceFolder(spark, src).readers(), root)
    after = {t: sorted(_rows(read_table(spark, f"{root}/typed", t).select("*"))) for t in ("monthly_movement", "sales_orders")}
    assert before == after


def test_full_refresh_skips_stages_after_a_failed_load(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="refresh-")
    readers = SourceFolder(spark, src).readers()
    readers["stock_move"] = lambda: spark.read.parquet(os.path.join(root, "missing"))
    stages = [tuple(r) for r in layers.full_refresh(spark, readers, root).collect()]
    assert stages == [
        ("load_raw_layer", "failed", None),
        ("build_typed_tables", "skipped", None),
        ("score_slow_moving", "skipped", None),
        ("run_data_tests", "skipped", None),
    ]
