"""Report edge cases: ties, null keys, all-null amounts and zero totals."""

import datetime as dt

from erpflow.operators import reports

ORDER_SCHEMA = "id bigint, partner_id bigint, amount_total double, state string"


def test_top_groups_ties_nulls_and_all_null_amounts(spark):
    orders = spark.createDataFrame(
        [(1, 7, 10.0, "sale"), (2, 5, 10.0, "sale"), (3, None, 99.0, "sale"), (4, 9, None, "sale"), (5, 5, None, "sale")],
        ORDER_SCHEMA,
    )
    rows = [tuple(r) for r in reports.top_groups(orders, "partner_id", n=10).collect()]
    # 5 and 7 tie on amount: the smaller key ranks first; the null partner is left out;
    # partner 9 has only a null amount and counts as 0.
    assert rows == [(1, 5, 2, 10.0), (2, 7, 1, 10.0), (3, 9, 1, 0.0)]


def test_top_documents_ties_by_id_and_skips_null_amounts(spark):
    docs = spark.createDataFrame(
        [(3, 1, 50.0, "sale"), (1, 1, 50.0, "done"), (2, 1, None, "sale"), (4, 1, 70.0, "draft")], ORDER_SCHEMA
    )
    rows = reports.top_documents(docs, ("sale", "done"), [("order_id", "id"), ("amount_total", "amount_total")], n=2).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 50.0), (2, 3, 50.0)]


def test_share_of_total_null_group_and_zero_total(spark):
    orders = spark.createDataFrame([(1, None, 30.0, "sale"), (2, 4, 10.0, "sale")], ORDER_SCHEMA)
    shares = {r["partner_id"]: r["share"] for r in reports.share_of_total(orders, "partner_id").collect()}
    assert shares == {None: 0.75, 4: 0.25}
    zero = spark.createDataFrame([(1, 4, 0.0, "sale"), (2, 5, None, "sale")], ORDER_SCHEMA)
    assert {r["share"] for r in reports.share_of_total(zero, "partner_id").collect()} == {None}


def test_late_receipts_null_flag_and_deadline(spark):
    types = spark.createDataFrame([(1, "incoming"), (2, "outgoing")], "id bigint, code string")
    cutoff = dt.datetime(2026, 12, 1)
    pickings = spark.createDataFrame(
        [
            (10, 1, "assigned", None, None, cutoff + dt.timedelta(days=3)),  # not late: nothing before the cutoff
            (11, 1, "waiting", True, None, cutoff + dt.timedelta(days=9)),  # deadline issue
            (12, 1, "confirmed", None, cutoff - dt.timedelta(days=1), cutoff + dt.timedelta(days=2)),  # past deadline
            (13, 2, "assigned", True, None, cutoff - dt.timedelta(days=5)),  # outgoing
            (14, 1, "done", True, None, cutoff - dt.timedelta(days=5)),  # closed
        ],
        "id bigint, picking_type_id bigint, state string, has_deadline_issue boolean, date_deadline timestamp_ntz, scheduled_date timestamp_ntz",
    ).selectExpr("*", "'n' AS name", "'o' AS origin", "1L AS partner_id")
    got = [(r["rank"], r["picking_id"]) for r in reports.late_receipts(pickings, types).collect()]
    assert got == [(1, 12), (2, 11)]


def test_in_period_is_half_open_with_offset_and_filters(spark):
    as_of = "2026-12-01 00:00:00"
    rows = spark.createDataFrame(
        [
            (1, dt.datetime(2026, 11, 1), "sale"),  # first instant of the current 30 days
            (2, dt.datetime(2026, 12, 1), "sale"),  # as_of itself is outside
            (3, dt.datetime(2026, 10, 31, 23, 59, 59), "sale"),  # last instant of the period before
            (4, dt.datetime(2026, 10, 2), "draft"),  # first instant of the period before, other state
        ],
        "id bigint, date_order timestamp_ntz, state string",
    )
    current = {r["id"] for r in rows.where(reports.in_period("date_order", as_of, 30)).collect()}
    previous = {r["id"] for r in rows.where(reports.in_period("date_order", as_of, 30, offset=1)).collect()}
    confirmed = {r["id"] for r in rows.where(
        reports.in_period("date_order", as_of, 30, offset=1, filters={"state": ("sale",)})).collect()}
    assert (current, previous, confirmed) == ({1}, {3, 4}, {3})
