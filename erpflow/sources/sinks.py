"""Writing and reading layer tables.

A layer is a folder of tables, one sub-folder per table. Every write is a full replace, as the
data model is rebuilt in full on each run; it publishes a new version of the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from erpflow.sources.versions import file_system, publish, read_version, show_plainly, write_version


def ensure_layer(spark: SparkSession, root: str) -> str:
    """Create the layer folder if it does not exist yet and return its path."""
    fs, path = file_system(spark, root)
    if not fs.exists(path):
        fs.mkdirs(path)
    return root


def layer_table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def replace_table(df: DataFrame, root: str, name: str, order_by: list[str] | None = None) -> str:
    """Write `df` as the new version of table `name` of the layer.

    Readers see the old version until the new one is complete. If the source or the job
    fails, or the run stops at any point, the old version stays the current one.
    """
    path = layer_table(root, name)
    publish(df.sparkSession, path, write_version(df, path, order_by))
    return path


def replace_table_counted(df: DataFrame, root: str, name: str) -> int:
    """`replace_table`, returning the number of rows written.

    The count is observed while the rows are written, so it costs no second pass.
    """
    observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    replace_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), root, name)
    return int(observation.get["rows"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a layer's table."""
    return read_version(spark, layer_table(root, name))


def write_sorted(df: DataFrame, root: str, name: str, order_by: list[str]) -> str:
    """Replace a table stored in `order_by` order.

    Range partitioning on the sort keys makes the files globally ordered, so Parquet
    min/max statistics let later scans on those keys skip whole files. The table's path can
    also be read as plain Parquet.
    """
    path = replace_table(df, root, name, order_by)
    show_plainly(read_table(df.sparkSession, root, name), path, order_by)
    return path


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`. Only a local session without one (such as a
    test session) gets a fresh temporary folder; on a cluster a machine-local folder
    would not be visible to the executors, so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="erpflow-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/erpflow/{label}-{uuid.uuid4().hex[:12]}"


def tables_folder(spark: SparkSession) -> str:
    """The folder for finished tables: `spark.erpflow.tables.dir`, or the shared folder if unset."""
    return (spark.conf.get("spark.erpflow.tables.dir", None) or shared_folder(spark)).rstrip("/")
