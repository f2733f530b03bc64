"""Tables stored by their join key give the same rows without a shuffle."""

import pytest

from conftest import assert_same_rows, data_dir
from erpflow.operators.movement import delivered_lines_of_stored
from erpflow.plans import jobs
from erpflow.sources.bucketed import store_by_key


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_tables_join_without_a_shuffle(spark, no_broadcast):
    hot = [(1, 10, 1.0, None)] * 50 + [(2, 11, 2.0, None), (3, 12, 3.0, None), (None, 13, 4.0, None)]
    lines = spark.createDataFrame(hot, "move_id long, product_id long, quantity double, moved_at timestamp")
    moves = spark.createDataFrame([(1, 100), (2, 200), (3, None), (None, 100), (4, 100)], "move_id long, picking_id long")
    stored_lines, stored_moves = (store_by_key(df, "move_id", 4, "joined") for df in (lines, moves))
    joined = stored_lines.join(stored_moves, "move_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    pickings = spark.createDataFrame([(100,)], "picking_id long")
    found = delivered_lines_of_stored(stored_lines, stored_moves, pickings).collect()
    assert [tuple(r) for r in found] == [(10, 100, 1.0, None)] * 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_movement_equals_the_plain_join(spark, folder):
    expected = jobs.monthly_movement_job(spark, data_dir(folder))
    found = jobs.stored_movement_job(spark, data_dir(folder), buckets=3)
    assert found.columns == expected.columns
    assert_same_rows(found.collect(), expected.collect(), expected.columns)
