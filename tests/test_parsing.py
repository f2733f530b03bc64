"""Text parsers and raw-text rendering on dirty input."""

import datetime as dt

from pyspark.sql import functions as F

from erpflow.functions import parsing as P
from erpflow.functions.rendering import stringify


def _parse(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(P.convert(df, "t", kind)).collect()]


def test_integer_parser(spark):
    got = _parse(spark, ["12", " 12 ", "12.0", "12.5", "2147483648", "1e3", "2024", "", None, "abc", "1d", "nan"], "long")
    assert got == [12, 12, 12, None, 2147483648, None, 2024, None, None, None, None, None]


def test_double_parser(spark):
    got = _parse(spark, ["12", " 12 ", "12.5", "1e3", "-25000", "1700000.0", "", None, "NA", "1,000", "nan", "inf", "1d"], "double")
    assert got == [12.0, 12.0, 12.5, 1000.0, -25000.0, 1700000.0, None, None, None, None, None, None, None]


def test_date_parser(spark):
    got = _parse(spark, ["2024-01-05", " 2024-01-05 ", "2024-01-05 10:11:12", "2025-13-01", "2024-02-30", "2024", "", None], "date")
    d = dt.date(2024, 1, 5)
    assert got == [d, d, d, None, None, None, None, None]


def test_timestamp_parsers_truncate(spark):
    got = _parse(spark, ["2024-01-05 10:11:12.345678", "2024-01-05", "x"], "seconds")
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5), None]
    got = _parse(spark, ["2024-01-05 10:11:12.345678"], "millis")
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12, 345000)]


def test_typed_timestamps_truncate_without_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30, 5, 987654),)], "t timestamp_ntz")
    row = df.select(P.as_seconds(df, "t").alias("s"), P.as_millis(df, "t").alias("m")).first()
    assert row["s"] == dt.datetime(2024, 3, 31, 2, 30, 5)
    assert row["m"] == dt.datetime(2024, 3, 31, 2, 30, 5, 987000)


def test_rendering_rules(spark):
    df = spark.createDataFrame(
        [(1, 12345678.9, True, dt.datetime(2024, 1, 5, 10, 11, 12, 500000), " Done "),
         (None, None, None, dt.datetime(2024, 1, 5, 10, 11, 12), None),
         (7, -0.5, False, None, "ä")],
        "i bigint, d double, b boolean, t timestamp_ntz, s string",
    )
    rows = [tuple(r) for r in stringify(df).collect()]
    assert rows[0][0] == "1" and float(rows[0][1]) == 12345678.9 and rows[0][2] == "True"
    assert rows[0][3] == "2024-01-05 10:11:12.500000" and rows[0][4] == " Done "
    assert rows[1] == ("", "", "", "2024-01-05 10:11:12", "")
    assert rows[2][2] == "False" and rows[2][3] == "" and rows[2][4] == "ä"


def test_normalised_keeps_tabs(spark):
    df = spark.createDataFrame([(" Done ",), ("\tdone",), ("DONE",)], "s string")
    assert [r[0] for r in df.select(P.normalised(F.col("s"))).collect()] == ["done", "\tdone", "done"]


def test_conversions_do_not_depend_on_the_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in Los Angeles (clocks jump forward).
    value = dt.datetime(2024, 3, 10, 2, 30, 5, 987654)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(value,)], "t timestamp_ntz")
            row = df.select(P.as_seconds(df, "t"), P.as_millis(df, "t"), P.as_date(df, "t")).first()
            seen.add((tuple(row), stringify(df).first()[0]))
        assert seen == {((dt.datetime(2024, 3, 10, 2, 30, 5), dt.datetime(2024, 3, 10, 2, 30, 5, 987000), dt.date(2024, 3, 10)), "2024-03-10 02:30:05.987654")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
