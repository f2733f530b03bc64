"""Readers for the systems the sources come from: the ERP database and CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every row and column of an ERP table over JDBC.

    With `partition_column` (an integer key such as `id`), the bounds are fetched
    with one pushed-down aggregate query and the table is read by `num_partitions`
    parallel range queries, so no single connection streams the whole table.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated file with a header, every column as text.

    No type inference: values such as 'NA', ' 1620000 ' or '2024-02-30' are kept
    verbatim for the typed-table parsers to decide on; an empty field stays ''.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .csv(path)
    )
    # With null markers disabled, a null can only be an empty field: keep it as ''.
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])
