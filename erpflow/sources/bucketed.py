"""Tables stored by a join key, so that joins on it need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from erpflow.sources.sinks import run_folder


def store_by_key(df: DataFrame, key: str, buckets: int, label: str) -> DataFrame:
    """Store `df` in `buckets` files, dealt by a hash of `key`, and return the stored table.

    Tables with the same number of buckets and a key of the same type join file by file. The
    table gets a new name in the session's catalog, so earlier ones stay readable. Each file
    is written as a stream of rows: a key with many rows makes its file longer, but takes no
    more memory. Rows without a key can match nothing and are left out.
    """
    spark, name = df.sparkSession, f"{label}_{uuid.uuid4().hex[:12]}"
    (
        df.where(df[key].isNotNull())
        .repartition(buckets, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .option("path", run_folder(spark, label))
        .saveAsTable(name)
    )
    return spark.table(name)
