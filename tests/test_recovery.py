"""Failed writes, stopped runs and resumed streams."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from erpflow.operators.demand import fit_kmeans
from erpflow.plans import jobs, layers
from erpflow.sources.raw_layer import load_raw_layer
from erpflow.sources.sinks import read_table
from erpflow.sources.tables import read_source
from erpflow.streaming import monthly_tables as st


def damage(folder):
    """Overwrite the data of a Parquet file and leave its footer valid."""
    name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    with open(f"{folder}/{name}", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 400)
    os.remove(f"{folder}/.{name}.crc")


def test_a_source_that_breaks_while_read_keeps_its_table(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "raw")
    spark.range(2000).coalesce(1).write.parquet(source)
    readers = {"numbers": lambda: spark.read.parquet(source)}
    assert load_raw_layer(spark, readers, root).first()["rows"] == 2000
    damage(source)
    report = load_raw_layer(spark, readers, root).first()
    assert report["status"] == "failed" and "parquet" in report["error"].lower() and "\n" in report["error"]
    assert read_table(spark, root, "numbers").count() == 2000


def test_a_step_limit_that_is_too_low_is_an_error(spark):
    data = spark.createDataFrame([(float(x * x),) for x in range(60)], "x double")
    with pytest.raises(RuntimeError):
        fit_kmeans(data, ["x"], max_steps=1)
    centers = [c[0] for c in fit_kmeans(data, ["x"])]
    nearest = [min(range(3), key=lambda i: abs(x * x - centers[i])) for x in range(60)]
    for i in range(3):
        own = [x * x for x in range(60) if nearest[x] == i]
        assert sum(own) / len(own) == pytest.approx(centers[i])


def test_scoring_writes_counts_that_add_up(spark, tmp_path):
    movement = jobs.monthly_movement_job(spark, data_dir("sf0.001"))
    rows = layers.score_slow_moving(spark, movement, str(tmp_path)).count()
    counts = read_table(spark, str(tmp_path), layers.COUNTS_TABLE).groupBy("dimension").agg(F.sum("rows")).collect()
    assert {r[0]: r[1] for r in counts} == {"flag": rows, "segment": rows}


def test_registered_stream_resumes_and_starts_afresh_when_a_file_changed(spark, tmp_path):
    layers_table = read_source(spark, data_dir("sf0.001"), "stock_valuation_layer")
    table = str(tmp_path / "src" / "stock_valuation_layer.parquet")
    layers_table.where("id % 2 = 0").coalesce(1).write.parquet(table)
    first = jobs.streaming_stock_value_job(spark, str(tmp_path / "src")).collect()
    layers_table.where("id % 2 = 1").coalesce(1).write.mode("append").parquet(table)
    folder = lambda: st.resumed_folder(spark, str(tmp_path / "state"), table, [])
    state = folder()
    expected = jobs.monthly_stock_value_job(spark, str(tmp_path / "src"))
    second = jobs.streaming_stock_value_job(spark, str(tmp_path / "src"))
    assert_same_rows([tuple(r) for r in second.select(expected.columns).collect()], [tuple(r) for r in expected.collect()], expected.columns)
    assert 0 < len(first) <= second.count() and folder() == state
    name = next(f for f in os.listdir(table) if f.endswith(".parquet"))
    os.utime(f"{table}/{name}", (1, 1))
    assert folder() != state


def test_batch_run_again_after_a_crash_replaces_its_own_rows(spark, tmp_path):
    out, shape = str(tmp_path / "out"), "month date, product_id long, stock_value double"
    write = st._write_batches(out)
    frame = lambda *rows: spark.createDataFrame(list(rows), shape).withColumn("month", F.lit("2025-01-01").cast("date"))
    write(frame((None, 1, 5.0), (None, 2, 6.0)), 0)
    write(frame((None, 1, 7.0)), 1)
    os.remove(f"{out}/batch=1/_SUCCESS")  # the first attempt stopped before it was committed
    write(frame((None, 1, 8.0)), 1)
    assert sorted((r.product_id, r.stock_value) for r in st.current_table(spark, out, frame().schema).collect()) == [(1, 8.0), (2, 6.0)]


def test_empty_source_gives_an_empty_table(spark, tmp_path):
    source = read_source(spark, data_dir("sf0.001"), "stock_valuation_layer")
    os.makedirs(tmp_path / "in")
    result = st.run_stock_value_stream(spark, str(tmp_path / "in"), source.schema, str(tmp_path / "out"), str(tmp_path / "cp"))
    assert result.collect() == [] and result.columns == ["month", "product_id", "stock_value"]
