"""Keep the monthly tables current while new rows arrive as files.

Executed movement lines and valuation layers are read as file streams. The monthly
aggregation keeps one state entry per (product, month) and has no watermark, so a
late or back-dated row still updates the month it belongs to. Each micro-batch emits
only the (product, month) rows it changed (update mode), with their full current
values, and writes them to a folder named after the batch. A batch that is run again
after a failure replaces only its own folder, so nothing is lost or counted twice. The
table is the latest row of each product and month. Offsets and state live in the
checkpoint folder: a stopped job goes on from its last committed batch.

The state holds one entry per product and month, so it grows with the catalogue and
the calendar, not with the number of rows streamed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from erpflow.operators.movement import (
    MOVEMENT_COLUMNS,
    delivered_moves,
    done_lines_of_moves,
    monthly_movement_from_lines,
)
from erpflow.operators.stock_value import monthly_stock_value
from erpflow.operators.typed_tables import valuation_layers
from erpflow.sources.sinks import shared_folder
from erpflow.sources.versions import file_system

FILES_PER_BATCH = 4
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Keep aggregation state off the JVM heap unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_batches(output_path: str, combine: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = combine(batch) if combine else batch
        rows.repartition(FILES_PER_BATCH).write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    return write


def start_writing(
    result: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    mode: str = "update",
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the changed rows of `result` under `output_path`, each batch after `combine` if given."""
    writer = (
        result.writeStream.outputMode(mode)
        .foreachBatch(_write_batches(output_path, combine))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, output_path: str, schema: StructType) -> DataFrame:
    """The latest row of every product and month; without any batch yet, an empty table."""
    fs, path = file_system(spark, output_path)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(output_path)
    latest = rows.groupBy("product_id", "month").agg(F.max_by(F.struct(*schema.names), "batch").alias("row"))
    return latest.select("row.*")


def _versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of every file of a table."""
    fs, root = file_system(spark, path)
    found, files = {}, fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def resumed_folder(spark: SparkSession, root: str, streamed: str | list[str], static: list[str]) -> str:
    """The folder in which the stream over one or more tables goes on.

    It is the same for every start, so only new files are read. If a table in `static` or
    a file that was already there at an earlier start has changed, results built on it
    are no longer right, and the stream starts afresh in a new folder.
    """
    fixed = sorted(v for table in static for v in _versions(spark, table).items())
    digest = hashlib.sha256(repr(fixed).encode()).hexdigest()[:12]
    now = {f: v for table in ([streamed] if isinstance(streamed, str) else streamed) for f, v in _versions(spark, table).items()}
    for attempt in count():
        folder = f"{root}/{digest}-{attempt}"
        fs, seen = file_system(spark, f"{folder}/seen/_SUCCESS")
        before = {r["file"]: r["version"] for r in spark.read.parquet(f"{folder}/seen").collect()} if fs.exists(seen) else {}
        if all(now.get(file) == version for file, version in before.items()):
            spark.createDataFrame(sorted(now.items()), "file string, version string").write.mode("overwrite").parquet(f"{folder}/seen")
            return folder


def monthly_movement_stream(
    lines: DataFrame, stock_move: DataFrame, stock_picking: DataFrame, stock_picking_type: DataFrame
) -> DataFrame:
    """Streaming monthly movement: streamed lines joined to static moves and pickings.

    The static side (moves of done outgoing pickings) is computed once and stored in
    the checkpoint folder, so a micro-batch joins its new lines to that stored table
    instead of re-joining moves, pickings and transfer types every time.
    """
    shared_folder(lines.sparkSession)
    moves = delivered_moves(stock_move, stock_picking, stock_picking_type).checkpoint(eager=True)
    return monthly_movement_from_lines(done_lines_of_moves(lines, moves))


def monthly_stock_value_stream(layers: DataFrame) -> DataFrame:
    """Streaming monthly stock value: latest layer per product-month, floored at zero.

    A layer arriving after a later-created layer of the same product and month does
    not replace it, because the state keeps the maximum of (created_at, layer_id).
    """
    return monthly_stock_value(valuation_layers(layers))


def run_movement_stream(
    spark: SparkSession,
    lines_path: str,
    lines_schema: StructType,
    stock_move: DataFrame,
    stock_picking: DataFrame,
    stock_picking_type: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every line file available now, then return the current table."""
    _prefer_rocksdb(spark)
    lines = file_stream(spark, lines_path, lines_schema, max_files_per_trigger)
    shared_folder(spark)
    result = monthly_movement_stream(lines, stock_move, stock_picking, stock_picking_type).select(*MOVEMENT_COLUMNS)
    start_writing(result, output_path, checkpoint_path).awaitTermination()
    return current_table(spark, output_path, result.schema)


def run_stock_value_stream(
    spark: SparkSession,
    layers_path: str,
    layers_schema: StructType,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every valuation-layer file available now, then return the current table."""
    _prefer_rocksdb(spark)
    layers = file_stream(spark, layers_path, layers_schema, max_files_per_trigger)
    shared_folder(spark)
    result = monthly_stock_value_stream(layers).select("month", "product_id", "stock_value")
    start_writing(result, output_path, checkpoint_path).awaitTermination()
    return current_table(spark, output_path, result.schema)
