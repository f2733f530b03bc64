import math
import os
import datetime as dt
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("erpflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="erpflow-tests-"))
    yield session


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns):
    """Order-insensitive comparison with a float tolerance."""
    actual = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        for c, x, y in zip(columns, a, e):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\nactual {a}\nexpected {e}"
