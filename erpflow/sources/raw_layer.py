"""Load the sources into the raw layer: one all-text table per source.

Each source is read, every column turned into text (see
`erpflow.functions.rendering`), and written as a full replacement of its raw table.
Loads are independent: a source that cannot be read or written is reported as failed
and leaves its previous raw table in place, and the other sources still load. The
loads are submitted concurrently, so small tables share the cluster instead of
waiting for each other.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from erpflow.functions.rendering import stringify
from erpflow.sources.sinks import ensure_layer, replace_table_counted

log = logging.getLogger(__name__)

REPORT_SCHEMA = "source string, status string, rows bigint, error string"


def load_source(reader: Callable[[], DataFrame], raw_root: str, name: str) -> int:
    """Read one source, render it as text and replace its raw table; returns rows written.

    The new version is written beside the old table first, so a source that turns out
    unreadable, even half way through, leaves the previous raw table untouched.
    """
    raw = stringify(reader())
    return replace_table_counted(raw, raw_root, name)


def _attempt(reader: Callable[[], DataFrame], raw_root: str, name: str) -> tuple:
    try:
        return (name, "ok", load_source(reader, raw_root, name), None)
    except Exception as exc:  # one failing source must not stop the others
        log.exception("loading %s failed", name)
        return (name, "failed", None, f"{type(exc).__name__}: {exc}")


def load_raw_layer(
    spark: SparkSession,
    readers: Mapping[str, Callable[[], DataFrame]],
    raw_root: str,
    parallelism: int = 8,
) -> DataFrame:
    """Load every source into the raw layer and return one report row per source."""
    ensure_layer(spark, raw_root)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(_attempt, reader, raw_root, name) for name, reader in readers.items()]
        report = [f.result() for f in futures]
    return spark.createDataFrame(report, REPORT_SCHEMA)
