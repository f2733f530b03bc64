"""Tables that are published in versions.

Every version of a table is written once, to a folder of its own. A small file then names that
folder, and creating this file is what publishes the version: until then readers find the version
before, afterwards the new one, and never a part of either. No file of a published version is
changed later, so a reader that has started keeps its version, and earlier ones stay readable.

```
<table>/versions/00000002     names the folder and the columns of version 2
<table>/data/<unique name>    its rows as Parquet
<table>/*.parquet             for some tables, a copy of the current rows for plain readers
```

A write that is broken off leaves a folder that no version names. Such folders, and those of
versions that nobody reads any more, can be deleted by hand. One writer at a time may publish to a
table; on file systems whose rename never overwrites, such as HDFS, a second one fails.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Version(NamedTuple):
    """A version that is written, and published if it has a number."""

    number: int | None
    folder: str
    schema: StructType


def file_system(spark: SparkSession, path: str):
    """The file system of `path`, and the path as one of its own."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_version(df: DataFrame, table: str, order_by: list[str] | None = None) -> Version:
    """Write the rows of a new version of `table`, in `order_by` order if given, without publishing it."""
    folder = f"{table.rstrip('/')}/data/{uuid.uuid4().hex}"
    rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else df
    rows.write.parquet(folder)
    return Version(None, folder, df.schema)


def publish(spark: SparkSession, table: str, written: Version) -> Version:
    """Make a written version the current one."""
    number = max(version_numbers(spark, table), default=0) + 1
    text = json.dumps({"folder": written.folder.rsplit("/", 1)[1], "columns": written.schema.jsonValue()})
    fs, hidden = file_system(spark, f"{table.rstrip('/')}/versions/.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode()))
    out.close()
    _, name = file_system(spark, f"{table.rstrip('/')}/versions/{number:08d}")
    if fs.exists(name) or not fs.rename(hidden, name):
        raise RuntimeError(f"another writer published version {number} of {table}")
    return written._replace(number=number)


def show_plainly(df: DataFrame, table: str, order_by: list[str]) -> None:
    """Copy the rows straight into the table's folder, for readers that know only its path.

    The copy before is moved to a hidden folder. Plain readers can meet a part of the rows while
    files are moved; those who read a version never do.
    """
    table, unique = table.rstrip("/"), uuid.uuid4().hex
    df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).write.parquet(f"{table}/_next/{unique}")
    fs, folder = file_system(df.sparkSession, table)
    _, written = file_system(df.sparkSession, f"{table}/_next/{unique}")
    _, replaced = file_system(df.sparkSession, f"{table}/_replaced/{unique}")
    fs.mkdirs(replaced)
    for source, target in ((folder, replaced), (written, folder)):
        for file in fs.listStatus(source):
            name = file.getPath().getName()
            if name.endswith(".parquet") and not fs.rename(file.getPath(), file_system(df.sparkSession, f"{target}/{name}")[1]):
                raise RuntimeError(f"could not move {name} to {target}")


def version_numbers(spark: SparkSession, table: str) -> list[int]:
    """The numbers of all published versions, oldest first."""
    fs, folder = file_system(spark, f"{table.rstrip('/')}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n) for n in names if n.isdigit())


def find_version(spark: SparkSession, table: str, number: int | None = None) -> Version:
    """A published version, by default the current one."""
    number = number or max(version_numbers(spark, table), default=0)
    fs, name = file_system(spark, f"{table.rstrip('/')}/versions/{number:08d}")
    if not fs.exists(name):
        raise FileNotFoundError(f"{table} has no published version" + f" {number}" * bool(number))
    stream = fs.open(name)
    found = json.loads(bytes(stream.readAllBytes()).decode())
    stream.close()
    return Version(number, f"{table.rstrip('/')}/data/{found['folder']}", StructType.fromJson(found["columns"]))


def read_version(spark: SparkSession, table: str, number: int | None = None) -> DataFrame:
    """The rows of a published version, by default the current one."""
    version = find_version(spark, table, number)
    return spark.read.schema(version.schema).parquet(version.folder)
