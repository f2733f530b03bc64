"""The twelve ERP and planning sources and how to read them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

# ERP extracts and planning files, in load order.
SOURCE_TABLES = (
    "sale_order",
    "purchase_order",
    "stock_quant",
    "stock_picking",
    "stock_move",
    "stock_move_line",
    "product_product",
    "product_template",
    "stock_valuation_layer",
    "stock_picking_type",
    "target_sales",
    "purchase_budget",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table stored as Parquet under `folder`."""
    return spark.read.parquet(table_path(folder, name))


class SourceFolder(Mapping[str, DataFrame]):
    """Lazy mapping from source name to its DataFrame, read on first access."""

    def __init__(self, spark: SparkSession, folder: str, names=SOURCE_TABLES):
        self._spark = spark
        self._folder = folder
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self._spark, self._folder, name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """One deferred reader per source, so a failing read can be isolated."""
        return {n: (lambda n=n: read_source(self._spark, self._folder, n)) for n in self._names}


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path for a file stream over a source table.

    A table stored as a folder of files is streamed from the folder. A table stored
    as one file is streamed through a glob that matches exactly that file (a file
    stream needs a folder or a pattern, not a file).
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    base = path.rstrip("/")
    head, _, file_name = base.rpartition("/")
    return f"{head}/[{file_name[0]}]{file_name[1:]}"
