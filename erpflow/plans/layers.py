"""The batch chain: raw layer, typed tables, slow-moving scores and data tests.

Every stage reads the previous stage's written tables and replaces its own outputs
in full, so a run stopped at any point and started again ends with the same tables
as one uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.operators import demand as dm
from erpflow.operators import movement as mv
from erpflow.operators import quality as qa
from erpflow.operators import receipts as rc
from erpflow.operators import slow_moving as sm
from erpflow.operators import stock_value as sv
from erpflow.operators import typed_tables as tt
from erpflow.sources.raw_layer import load_raw_layer
from erpflow.sources.sinks import ensure_layer, read_table, replace_table, replace_table_counted, write_sorted
from erpflow.sources.tables import SOURCE_TABLES

log = logging.getLogger(__name__)

TYPED_TABLES = (
    "sales_orders",
    "purchase_orders",
    "purchase_receipts",
    "stock_on_hand",
    "products",
    "moves",
    "move_lines",
    "pickings",
    "picking_types",
    "valuation_layers",
    "sales_targets",
    "purchase_budgets",
    "monthly_movement",
    "monthly_stock_value",
)
SCORED_TABLE = "slow_moving"
COUNTS_TABLE = "slow_moving_counts"
SCORED_COLUMNS = [
    "month", "product_id", "cluster_id", "demand_segment", "is_slow_moving", "reason",
    "txn_count", "total_qty", "avg_qty", "max_qty", "gap_days",
]


def typed_builders(raw: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How each typed table is built from the raw (or typed) source tables."""
    return {
        "sales_orders": lambda: tt.sales_orders(raw["sale_order"]),
        "purchase_orders": lambda: tt.purchase_orders(raw["purchase_order"]),
        "purchase_receipts": lambda: rc.purchase_receipts(raw["purchase_order"], raw["stock_picking"]),
        "stock_on_hand": lambda: tt.stock_on_hand(raw["stock_quant"]),
        "products": lambda: tt.products(raw["product_product"], raw["product_template"]),
        "moves": lambda: tt.moves(raw["stock_move"]),
        "move_lines": lambda: tt.move_lines(raw["stock_move_line"]),
        "pickings": lambda: tt.pickings(raw["stock_picking"]),
        "picking_types": lambda: tt.picking_types(raw["stock_picking_type"]),
        "valuation_layers": lambda: tt.valuation_layers(raw["stock_valuation_layer"]),
        "sales_targets": lambda: tt.sales_targets(raw["target_sales"]),
        "purchase_budgets": lambda: tt.purchase_budgets(raw["purchase_budget"]),
        "monthly_movement": lambda: mv.monthly_movement(
            raw["stock_move_line"], raw["stock_move"], raw["stock_picking"], raw["stock_picking_type"]
        ),
    }


def movement_of_typed(table: Callable[[str], DataFrame]) -> DataFrame:
    """monthly_movement from typed tables, their columns put back under the sources' names."""
    return mv.monthly_movement(
        table("move_lines").withColumnsRenamed({"move_line_id": "id", "moved_at": "date"}),
        table("moves").withColumnRenamed("move_id", "id"),
        table("pickings").withColumnRenamed("picking_id", "id"),
        table("picking_types").withColumnRenamed("picking_type_id", "id"),
    )


class _RawTables(Mapping[str, DataFrame]):
    """The raw layer's tables, read on access."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise KeyError(name)
        return read_table(self._spark, self._root, name)

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)


def build_typed_tables(spark: SparkSession, raw_root: str, typed_root: str, parallelism: int = 8) -> DataFrame:
    """Build and write the fourteen typed tables from the raw layer; report row counts.

    The twelve tables of single rows are written concurrently. The two monthly tables are
    then built from them, so that the largest sources are parsed from text once.
    """
    ensure_layer(spark, typed_root)
    monthly = {
        "monthly_movement": lambda: movement_of_typed(lambda name: read_table(spark, typed_root, name)),
        "monthly_stock_value": lambda: sv.monthly_stock_value(read_table(spark, typed_root, "valuation_layers")),
    }
    builders = typed_builders(_RawTables(spark, raw_root))
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for wave in ({n: b for n, b in builders.items() if n not in monthly}, monthly):
            futures = {name: pool.submit(lambda b=build, n=name: replace_table_counted(b(), typed_root, n))
                       for name, build in wave.items()}
            counts |= {name: f.result() for name, f in futures.items()}
    return spark.createDataFrame([(name, counts[name]) for name in TYPED_TABLES], "table string, rows bigint")


def score_slow_moving(
    spark: SparkSession, movement: DataFrame, out_root: str, k: int = 3, seed: int = 42
) -> DataFrame:
    """Flag slow movers, segment demand with k-means and write the scored table.

    The table is stored in (month, product_id) order and replaced in full; its row counts
    per flag value and per segment are logged and written beside it. Empty input
    raises ValueError before the table is touched. Returns the written table.
    """
    movement = dm.materialize(movement)
    if movement.isEmpty():
        raise ValueError("monthly movement is empty; the scored table was left unchanged")
    model = dm.fit_demand_model(movement, k=k, seed=seed, materialized=True)
    flag, reason = sm.slow_moving_columns(F.col("gap_days"), F.col("total_qty"))
    scored = model.score(movement).select(
        "month",
        "product_id",
        F.col("cluster_id").cast("int"),
        "demand_segment",
        flag.alias("is_slow_moving"),
        reason.alias("reason"),
        F.col("txn_count").cast("double").alias("txn_count"),
        F.col("total_qty").cast("double"),
        F.col("avg_qty").cast("double"),
        F.col("max_qty").cast("double"),
        F.col("gap_days").cast("int"),
    )
    ensure_layer(spark, out_root)
    write_sorted(scored, out_root, SCORED_TABLE, ["month", "product_id"])
    table = read_table(spark, out_root, SCORED_TABLE)
    replace_table(dm.slow_moving_summary(table), out_root, COUNTS_TABLE)
    for row in read_table(spark, out_root, COUNTS_TABLE).collect():  # one row per flag value and segment
        log.info("scored product-months: %s", row.asDict())
    return table


def typed_tables_of(spark: SparkSession, typed_root: str) -> dict[str, DataFrame]:
    tables = {name: read_table(spark, typed_root, name) for name in TYPED_TABLES}
    tables[SCORED_TABLE] = read_table(spark, typed_root, SCORED_TABLE)
    return tables


def run_data_tests(spark: SparkSession, typed_root: str) -> DataFrame:
    """The 62 data tests over the written typed tables and the scored table."""
    return qa.run_data_tests(typed_tables_of(spark, typed_root))


def full_refresh(
    spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]], root: str
) -> DataFrame:
    """Run load, build, score and test in order; one status row per stage.

    A stage whose input stage failed is skipped. Failing data tests do not fail the
    test stage: they are its result.
    """
    raw_root, typed_root = f"{root}/raw", f"{root}/typed"
    stages: list[tuple[str, str, int | None]] = []

    try:
        report = load_raw_layer(spark, readers, raw_root).collect()
        loaded = sum(1 for r in report if r["status"] == "ok")
        ok = loaded == len(readers)
        stages.append(("load_raw_layer", "ok" if ok else "failed", loaded if ok else None))
    except Exception:
        log.exception("load_raw_layer failed")
        ok = False
        stages.append(("load_raw_layer", "failed", None))

    if ok:
        try:
            built = build_typed_tables(spark, raw_root, typed_root).count()
            stages.append(("build_typed_tables", "ok", built))
        except Exception:
            log.exception("build_typed_tables failed")
            ok = False
            stages.append(("build_typed_tables", "failed", None))
    else:
        stages.append(("build_typed_tables", "skipped", None))

    if ok:
        try:
            scored = score_slow_moving(spark, read_table(spark, typed_root, "monthly_movement"), typed_root).count()
            stages.append(("score_slow_moving", "ok", scored))
        except Exception:
            log.exception("score_slow_moving failed")
            ok = False
            stages.append(("score_slow_moving", "failed", None))
    else:
        stages.append(("score_slow_moving", "skipped", None))

    if ok:
        try:
            tests = run_data_tests(spark, typed_root).count()
            stages.append(("run_data_tests", "ok", tests))
        except Exception:
            log.exception("run_data_tests failed")
            stages.append(("run_data_tests", "failed", None))
    else:
        stages.append(("run_data_tests", "skipped", None))

    return spark.createDataFrame(stages, "stage string, status string, rows bigint")
