"""Render typed columns as text for the raw layer.

The raw layer keeps every source column as a string so that loading never fails on
a type and every typed table is rebuilt from one uniform representation. Rules:

* null becomes ''
* booleans become 'True' or 'False'
* integers are written in plain decimal without a fraction
* doubles are written in any form that parses back to the same value
* timestamps become 'YYYY-MM-DD HH:MM:SS', followed by '.ffffff' only when the
  fraction of a second is not zero
* text is kept byte for byte
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from erpflow.functions.parsing import quoted


def _timestamp_text_sql(c: str) -> str:
    # Casting a timestamp without zone to text gives the wall-clock value with the
    # fraction's trailing zeros removed; pad the fraction back to six digits.
    s = f"CAST(CAST({c} AS TIMESTAMP_NTZ) AS STRING)"
    return (
        f"CASE WHEN contains({s}, '.') "
        f"THEN concat(substring_index({s}, '.', 1), '.', rpad(substring_index({s}, '.', -1), 6, '0')) "
        f"ELSE {s} END"
    )


def to_text_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        text = c
    elif isinstance(dtype, T.BooleanType):
        text = f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END"
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = _timestamp_text_sql(c)
    else:
        text = f"CAST({c} AS STRING)"
    return f"COALESCE({text}, '')"


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text, same names and order, one output row per input row."""
    return df.selectExpr(*[f"{to_text_sql(df, name)} AS {quoted(name)}" for name in df.columns])
