"""Delivery service of every completed delivery, from three streams in any order.

Transfers, moves and executed lines arrive as files. A line only names its move, and the move its
transfer, so lines and moves are joined as streams: Spark keeps both sides in its state, and a
line finds its move whichever comes first. Repeated lines are dropped before the join. What the
streams say about a transfer are sums and one header, which can be added up in any order.

Each micro-batch writes its sums to a folder of its own. A batch that is run again after a failure
replaces only that folder. When a run ends, the new folders are merged into one table of totals,
so later reads start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpflow.functions.parsing import normalised
from erpflow.sources.sinks import read_table, replace_table, shared_folder
from erpflow.sources.versions import file_system, version_numbers
from erpflow.streaming.monthly_tables import _prefer_rocksdb, file_stream, start_writing

FACTS = (
    "picking_id long, demanded double, delivered double, "
    "header struct<write_date: timestamp_ntz, partner_id: bigint, promised_at: timestamp_ntz, done_at: timestamp_ntz>"
)
TOTALS = "totals"
SLACK = 1e-6


def _facts(rows: DataFrame) -> DataFrame:
    """Rows with the columns of FACTS, those that they lack being null."""
    shape = StructType.fromDDL(FACTS)
    return rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in shape))


def service_facts(lines: DataFrame, moves: DataFrame, pickings: DataFrame, stock_picking_type: DataFrame) -> DataFrame:
    """What each row of the three streams says about its transfer."""
    done_lines = lines.dropDuplicates().where((normalised(F.col("state")) == "done") & F.col("move_id").isNotNull())
    planned = moves.where((F.col("state") != "cancel") & F.col("picking_id").isNotNull())
    delivered = done_lines.select("move_id", F.col("quantity").alias("delivered")).join(
        planned.select(F.col("id").alias("move_id"), "picking_id"), "move_id"
    )
    outgoing = stock_picking_type.where(normalised(F.col("code")) == "outgoing").select(F.col("id").alias("picking_type_id"))
    completed = pickings.where(normalised(F.col("state")) == "done").join(outgoing, "picking_type_id")
    header = F.struct(
        "write_date", "partner_id", F.coalesce("date_deadline", "scheduled_date").alias("promised_at"), F.col("date_done").alias("done_at")
    )
    return (
        _facts(delivered)
        .unionByName(_facts(planned.select("picking_id", F.col("product_uom_qty").alias("demanded"))))
        .unionByName(_facts(completed.select(F.col("id").alias("picking_id"), header.alias("header"))))
    )


def summed(facts: DataFrame) -> DataFrame:
    """One row of facts for each transfer; of several headers the last written one stays."""
    return facts.groupBy("picking_id").agg(
        F.sum("demanded").alias("demanded"), F.sum("delivered").alias("delivered"), F.max("header").alias("header")
    )


def totals(spark: SparkSession, output_path: str) -> tuple[DataFrame, int]:
    """The sums of all batches so far, and the number of the last one."""
    shape = StructType.fromDDL(FACTS)
    merged, through = spark.createDataFrame([], shape), -1
    if version_numbers(spark, f"{output_path}/{TOTALS}"):
        stored = read_table(spark, output_path, TOTALS)
        merged, through = stored.select(shape.names), stored.agg(F.max("through")).first()[0]
    fs, batches = file_system(spark, f"{output_path}/batches")
    numbers = [int(s.getPath().getName().removeprefix("batch=")) for s in fs.listStatus(batches)] if fs.exists(batches) else []
    new = [n for n in numbers if n > (-1 if through is None else through)]
    if new:
        merged = merged.unionByName(spark.read.schema(shape).parquet(*(f"{output_path}/batches/batch={n}" for n in new)))
    return summed(merged), max([*numbers, -1])


def delivery_service(facts: DataFrame) -> DataFrame:
    """One row for each completed delivery: promised and done, asked and delivered, on time and in full."""
    known = facts.where(F.col("header").isNotNull()).select(
        "picking_id", "header.partner_id", "header.promised_at", "header.done_at",
        F.coalesce("demanded", F.lit(0.0)).alias("demanded_qty"), F.coalesce("delivered", F.lit(0.0)).alias("delivered_qty"),
    )
    return known.withColumns({
        "on_time": F.to_date("done_at") <= F.to_date("promised_at"),
        "in_full": F.col("delivered_qty") >= F.col("demanded_qty") - SLACK,
    })


def run_delivery_stream(
    spark: SparkSession,
    paths: dict[str, str],
    schemas: dict[str, StructType],
    stock_picking_type: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all files of stock_move_line, stock_move and stock_picking available now; return the current table."""
    _prefer_rocksdb(spark)
    shared_folder(spark)
    lines, moves, pickings = (
        file_stream(spark, paths[t], schemas[t], max_files_per_trigger) for t in ("stock_move_line", "stock_move", "stock_picking")
    )
    facts = service_facts(lines, moves, pickings, stock_picking_type)
    start_writing(facts, f"{output_path}/batches", checkpoint_path, mode="append", combine=summed).awaitTermination()
    found, last = totals(spark, output_path)
    replace_table(found.withColumn("through", F.lit(last)), output_path, TOTALS)
    return delivery_service(read_table(spark, output_path, TOTALS))
