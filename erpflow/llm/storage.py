"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from erpflow.sources.sinks import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    every later use reads the finished rows.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """About `rows` rows drawn evenly from all of `df`, or all if it has no more."""
    total = df.count()
    return df if total <= rows else df.sample(rows / total, seed=11)
