"""Streaming jobs end equal to the batch tables, whatever the batching and restarts."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from erpflow.plans import jobs
from erpflow.sources.tables import read_source
from erpflow.streaming import delivery_service as ds
from erpflow.streaming import monthly_tables as st


def _split_into_files(spark, df, folder, parts=6):
    """Write `df` as several files in shuffled row order, so batches arrive out of order."""
    df.orderBy(F.rand(7)).repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_movement_stream_matches_batch_one_file_per_batch(spark):
    src = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    lines = read_source(spark, src, "stock_move_line")
    _split_into_files(spark, lines, f"{work}/lines")
    result = st.run_movement_stream(
        spark, f"{work}/lines", lines.schema,
        read_source(spark, src, "stock_move"), read_source(spark, src, "stock_picking"),
        read_source(spark, src, "stock_picking_type"),
        f"{work}/out", f"{work}/cp", max_files_per_trigger=1,
    )
    expected = jobs.monthly_movement_job(spark, src)
    assert_same_rows(_rows(result.select(expected.columns)), _rows(expected), expected.columns)


def test_movement_stream_restart_neither_loses_nor_double_counts(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    lines = read_source(spark, src, "stock_move_line")
    files = _split_into_files(spark, lines, f"{work}/all")
    os.makedirs(f"{work}/incoming")
    statics = [read_source(spark, src, t) for t in ("stock_move", "stock_picking", "stock_picking_type")]
    for f in files[:3]:
        shutil.copy(f"{work}/all/{f}", f"{work}/incoming/{f}")
    first = st.run_movement_stream(spark, f"{work}/incoming", lines.schema, *statics, f"{work}/out", f"{work}/cp")
    partial = first.agg(F.sum("txn_count")).first()[0]
    for f in files[3:]:
        shutil.copy(f"{work}/all/{f}", f"{work}/incoming/{f}")
    # Same checkpoint: the first three files must not be counted again.
    result = st.run_movement_stream(spark, f"{work}/incoming", lines.schema, *statics, f"{work}/out", f"{work}/cp")
    expected = jobs.monthly_movement_job(spark, src)
    assert partial < expected.agg(F.sum("txn_count")).first()[0]
    assert_same_rows(_rows(result.select(expected.columns)), _rows(expected), expected.columns)


def test_stock_value_stream_late_layers_do_not_replace_later_ones(spark):
    src = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    layers = read_source(spark, src, "stock_valuation_layer")
    _split_into_files(spark, layers, f"{work}/layers", parts=5)
    result = st.run_stock_value_stream(
        spark, f"{work}/layers", layers.schema, f"{work}/out", f"{work}/cp", max_files_per_trigger=1
    )
    expected = jobs.monthly_stock_value_job(spark, src)
    assert_same_rows(_rows(result.select(expected.columns)), _rows(expected), expected.columns)


def test_registered_streaming_jobs_equal_batch(spark):
    src = data_dir("sf0.001")
    a = jobs.streaming_monthly_movement_job(spark, src)
    b = jobs.monthly_movement_job(spark, src)
    assert_same_rows(_rows(a.select(b.columns)), _rows(b), b.columns)
    c = jobs.streaming_stock_value_job(spark, src)
    d = jobs.monthly_stock_value_job(spark, src)
    assert_same_rows(_rows(c.select(d.columns)), _rows(d), d.columns)


def test_delivery_service_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    """Lines come first, then moves, then transfers, with a restart after each."""
    src = data_dir("sf0.001")
    names = ("stock_move_line", "stock_move", "stock_picking")
    schemas = {t: read_source(spark, src, t).schema for t in names}
    paths = {t: str(tmp_path / t) for t in names}
    for path in paths.values():
        os.makedirs(path)
    counts = []
    for t in names:
        _split_into_files(spark, read_source(spark, src, t), str(tmp_path / "all" / t), parts=2)
        for file in os.listdir(tmp_path / "all" / t):
            if file.endswith(".parquet"):
                shutil.copy(tmp_path / "all" / t / file, paths[t])
        result = ds.run_delivery_stream(
            spark, paths, schemas, read_source(spark, src, "stock_picking_type"), str(tmp_path / "out"), str(tmp_path / "cp"), max_files_per_trigger=1
        )
        counts.append(result.count())
    expected = jobs.streaming_delivery_service_job(spark, src)
    assert counts[:2] == [0, 0] and counts[2] == expected.count()
    assert_same_rows(_rows(result), _rows(expected), expected.columns)
