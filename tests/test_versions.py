"""Published versions stay whole whatever a writer does."""

import os

import pytest
from pyspark.sql import functions as F

from erpflow.sources import versions as vs
from erpflow.sources.sinks import read_table, replace_table, write_sorted


def values(df):
    return sorted(r[0] for r in df.collect())


def test_readers_keep_their_version(spark, tmp_path):
    table = replace_table(spark.range(5), str(tmp_path), "t")
    begun = read_table(spark, str(tmp_path), "t")
    written = vs.write_version(spark.range(7), table)
    assert values(read_table(spark, str(tmp_path), "t")) == list(range(5))  # written, not yet published
    assert vs.publish(spark, table, written).number == 2
    assert values(read_table(spark, str(tmp_path), "t")) == list(range(7))
    assert values(begun) == list(range(5)) == values(vs.read_version(spark, table, 1))


def test_a_write_that_breaks_off_leaves_the_table(spark, tmp_path):
    table = replace_table(spark.range(3), str(tmp_path), "t")
    broken = spark.range(100).select(F.raise_error(F.lit("source lost")).alias("id"))
    with pytest.raises(Exception, match="source lost"):
        replace_table(broken, str(tmp_path), "t")
    # A run that stopped while it wrote the rows, and one that stopped while it wrote the version's name.
    vs.write_version(spark.range(9), table)
    open(os.path.join(table, "versions", ".half"), "w").close()
    assert vs.version_numbers(spark, table) == [1] and values(vs.read_version(spark, table)) == [0, 1, 2]
    replace_table(spark.range(4), str(tmp_path), "t")
    assert vs.version_numbers(spark, table) == [1, 2] and values(vs.read_version(spark, table)) == [0, 1, 2, 3]


def test_a_table_can_be_rebuilt_from_itself(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path), "t")
    replace_table(read_table(spark, str(tmp_path), "t").select((F.col("id") + 1).alias("id")), str(tmp_path), "t")
    assert values(read_table(spark, str(tmp_path), "t")) == [1, 2, 3]


def test_rows_are_written_once_and_in_order(spark, tmp_path):
    replace_table(spark.range(1000).select((-F.col("id")).alias("n")), str(tmp_path), "t", ["n"])
    files = [f for _, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    rows = [r.n for r in read_table(spark, str(tmp_path), "t").coalesce(1).select("n").collect()]
    assert len(files) == len(set(files)) and len(rows) == 1000
    for file in os.scandir(vs.find_version(spark, str(tmp_path / "t")).folder):
        if file.name.endswith(".parquet"):
            part = [r.n for r in spark.read.parquet(file.path).collect()]
            assert part == sorted(part)


def test_plain_readers_of_a_sorted_table_see_its_current_rows(spark, tmp_path):
    for n in (5, 3, 0):
        table = write_sorted(spark.range(n), str(tmp_path), "t", ["id"])
        assert values(spark.read.parquet(table)) == values(read_table(spark, str(tmp_path), "t")) == list(range(n))


def test_empty_and_missing_tables(spark, tmp_path):
    table = replace_table(spark.range(0), str(tmp_path), "t")
    assert vs.read_version(spark, table).columns == ["id"] and vs.read_version(spark, table).count() == 0
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "none")
    with pytest.raises(FileNotFoundError):
        vs.read_version(spark, table, 5)
