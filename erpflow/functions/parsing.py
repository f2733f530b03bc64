"""Type-aware column conversions shared by every typed-table builder.

Each converter takes the DataFrame and a column name and returns a Column. When the
column is text (the all-string raw layer, or a planning file read without inference)
it is parsed with a strict pattern; when it already carries a type it is converted
directly. The same table description therefore builds a typed table from the raw
layer or straight from typed sources, with identical results.

Converters are written as Spark SQL expressions (`*_sql` functions). They evaluate
as native expressions inside whole-stage code generation, none runs Python per row,
and a projection of many columns is sent to the JVM as one `selectExpr` call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole number, optionally followed by a zero fraction ("12", "-3", "12.0").
INTEGER_PATTERN = r"^([+-]?\d+)(\.0*)?\z"
# Decimal or scientific number with optional sign; rejects "nan", "inf", "1d", "1,000".
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Text starting with an ISO calendar date.
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def present_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    if is_text(df, name):
        return f"({c} IS NOT NULL AND {c} <> '')"
    return f"({c} IS NOT NULL)"


def long_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    if is_text(df, name):
        return f"TRY_CAST(regexp_extract(trim({c}), r'{INTEGER_PATTERN}', 1) AS BIGINT)"
    return f"TRY_CAST({c} AS BIGINT)"


def double_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    if is_text(df, name):
        value = f"TRY_CAST(trim({c}) AS DOUBLE)"
        return f"CASE WHEN trim({c}) RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('Infinity') THEN {value} END"
    return f"CAST({c} AS DOUBLE)"


def date_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    if is_text(df, name):
        return (
            f"CASE WHEN trim({c}) RLIKE r'{ISO_DATE_PREFIX}' "
            f"THEN TRY_CAST(substring(trim({c}), 1, 10) AS DATE) END"
        )
    return f"CAST({c} AS DATE)"


def truncate_ntz_sql(expr: str, digits: int) -> str:
    """Drop sub-second digits beyond `digits` (0 = whole seconds, 3 = milliseconds).

    Works on the wall-clock value of a timestamp without time zone, so the result
    does not depend on the session time zone.
    """
    unit = 10 ** (6 - digits)
    drop = f"(CAST(date_part('SECOND', {expr}) * 1000000 AS BIGINT) % {unit})"
    return f"timestampadd(MICROSECOND, -{drop}, {expr})"


def timestamp_sql(df: DataFrame, name: str, digits: int) -> str:
    c = quoted(name)
    if is_text(df, name):
        # The first 19 (or 19 + 1 + digits) characters hold exactly the wanted precision.
        width = 19 if digits == 0 else 20 + digits
        return (
            f"CASE WHEN trim({c}) RLIKE r'{ISO_DATE_PREFIX}' "
            f"THEN TRY_CAST(substring(trim({c}), 1, {width}) AS TIMESTAMP_NTZ) END"
        )
    value = c if isinstance(_dtype(df, name), T.TimestampNTZType) else f"CAST({c} AS TIMESTAMP_NTZ)"
    return truncate_ntz_sql(value, digits)


def text_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    value = c if is_text(df, name) else f"CAST({c} AS STRING)"
    return f"NULLIF({value}, '')"


def raw_text_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    value = c if is_text(df, name) else f"CAST({c} AS STRING)"
    return f"COALESCE({value}, '')"


def _flag_words_sql(df: DataFrame, name: str) -> str:
    c = quoted(name)
    if is_text(df, name):
        return c
    b = f"CAST({c} AS BOOLEAN)"
    return f"CASE WHEN {b} THEN 'True' WHEN NOT {b} THEN 'False' END"


def flag_raw_sql(df: DataFrame, name: str) -> str:
    return f"COALESCE({_flag_words_sql(df, name)}, '')"


def flag_or_null_sql(df: DataFrame, name: str) -> str:
    return f"NULLIF({_flag_words_sql(df, name)}, '')"


SQL_CONVERTERS = {
    "long": long_sql,
    "double": double_sql,
    "date": date_sql,
    "seconds": lambda df, name: timestamp_sql(df, name, 0),
    "millis": lambda df, name: timestamp_sql(df, name, 3),
    "text": text_sql,
    "raw": raw_text_sql,
    "flag_raw": flag_raw_sql,
    "flag_or_null": flag_or_null_sql,
}


def convert_sql(df: DataFrame, name: str, kind: str) -> str:
    return SQL_CONVERTERS[kind](df, name)


def convert(df: DataFrame, name: str, kind: str) -> Column:
    """Column converting `name` to `kind` (see SQL_CONVERTERS for the kinds)."""
    return F.expr(convert_sql(df, name, kind))


def valid_sql(df: DataFrame, name: str, kind: str) -> str:
    if is_text(df, name):
        return f"({convert_sql(df, name, kind)} IS NOT NULL)"
    return f"({quoted(name)} IS NOT NULL)"


def present(df: DataFrame, name: str) -> Column:
    """Value is given: not null and, for text, not the empty string."""
    return F.expr(present_sql(df, name))


def valid(df: DataFrame, name: str, kind: str) -> Column:
    """The converted value is not null (for typed input: the value is present)."""
    return F.expr(valid_sql(df, name, kind))


def as_long(df: DataFrame, name: str) -> Column:
    return convert(df, name, "long")


def as_double(df: DataFrame, name: str) -> Column:
    return convert(df, name, "double")


def as_date(df: DataFrame, name: str) -> Column:
    return convert(df, name, "date")


def as_seconds(df: DataFrame, name: str) -> Column:
    """Timestamp without zone, cut to whole seconds."""
    return convert(df, name, "seconds")


def as_millis(df: DataFrame, name: str) -> Column:
    """Timestamp without zone, cut to whole milliseconds (finer digits dropped)."""
    return convert(df, name, "millis")


def normalised(c: Column) -> Column:
    """Leading and trailing spaces removed (tabs kept), then lower case."""
    return F.lower(F.trim(c))
