"""Hand-worked purchasing, product and panel cases."""

import datetime as dt

from erpflow.operators import kpis, quality, receipts, reports, slow_moving, typed_tables

JAN = dt.date(2025, 1, 1)


def _day(day, hour=0, month=1, year=2025):
    return dt.datetime(year, month, day, hour)


def _receipts(spark):
    orders = spark.createDataFrame(
        [
            (1, "P1", 7, "purchase", _day(1), _day(10)),
            (2, "P1", 8, "done", _day(2), _day(5)),  # shares its name with order 1
            (3, "P3 ", 7, "purchase", _day(1), _day(5)),  # the transfer says P3, without the space
            (4, "P4", 7, "purchase", _day(1), None),  # no planned date
            (5, None, 7, "purchase", _day(1), _day(5)),
            (6, "P6", None, "purchase", _day(18, 6), _day(20, 8)),  # received later on the planned day
            (7, "P7", 7, "cancel", _day(1), _day(5)),
        ],
        "id long, name string, partner_id long, state string, date_order timestamp_ntz, date_planned timestamp_ntz",
    )
    pickings = spark.createDataFrame(
        [("P1", _day(4), _day(9)), ("P1", _day(3), None), ("P3", _day(3), _day(3)), (None, _day(3), _day(3)),
         ("P4", _day(3), _day(3)), ("P6", _day(20), _day(20, 18)), ("P7", _day(3), _day(3))],
        "origin string, scheduled_date timestamp_ntz, date_done timestamp_ntz",
    )
    return receipts.purchase_receipts(orders, pickings)


def test_receipts_match_by_exact_order_name(spark):
    found = {r.order_id: (r.first_scheduled_at, r.last_received_at, r.receipt_count) for r in _receipts(spark).collect()}
    none = (None, None, 0)
    assert found == {
        1: (_day(3), _day(9), 2), 2: (_day(3), _day(9), 2), 3: none, 5: none, 6: (_day(20), _day(20, 18), 1), 7: (_day(3), _day(3), 1),
    }


def test_vendor_punctuality_and_lead_time(spark):
    table = _receipts(spark)
    total = kpis.vendor_on_time(table).first()
    assert (total.month, total.numerator, total.denominator, total.target_met) == (JAN, 2, 3, False)
    by_vendor = {r.vendor_id: (r.numerator, r.denominator, r.target_met) for r in kpis.vendor_on_time(table, by=["vendor_id"]).collect()}
    assert by_vendor == {7: (1, 1, True), 8: (0, 1, False), None: (1, 1, True)}
    lead = {r.vendor_id: tuple(r)[1:] for r in kpis.vendor_lead_time(table).collect()}
    assert lead == {7: (1, 8.0, 8, 1.0), 8: (1, 7.0, 7, 0.0), None: (1, 2.5, 3, 1.0)}


def test_budget_is_kept_up_to_nine_tenths(spark):
    orders = spark.createDataFrame(
        [(1, _day(3), 40.0, "purchase"), (2, _day(4), 50.0, "done"), (3, _day(5), 9.0, "draft"), (4, _day(3, month=2), 95.0, "done"), (5, _day(3, month=3), 1.0, "done")],
        "order_id long, ordered_at timestamp_ntz, amount_total double, state string",
    )
    budgets = spark.createDataFrame([(JAN, 100.0), (dt.date(2025, 2, 1), 100.0)], "month date, budget double")
    found = {r.month.month: (r.numerator, r.denominator, r.target_met) for r in kpis.budget_adherence(orders, budgets).collect()}
    assert found == {1: (90.0, 100.0, True), 2: (95.0, 100.0, False), 3: (1.0, None, None)}


def test_products_keep_variants_without_a_template(spark):
    variants = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id long, product_tmpl_id long").selectExpr(
        "*", "'' AS default_code", "'b' AS barcode", "timestamp_ntz'2025-01-01' AS create_date", "timestamp_ntz'2025-01-01' AS write_date"
    )
    templates = spark.createDataFrame([(10, "Chair ", 4)], "id long, name string, categ_id long").selectExpr(
        "*", "'product' AS detailed_type", "'product' AS type", "1L AS uom_id", "2.5D AS list_price", "true AS sale_ok",
        "true AS purchase_ok", "true AS active", "timestamp_ntz'2025-01-01' AS create_date", "timestamp_ntz'2025-01-01' AS write_date",
    )
    rows = typed_tables.products(variants, templates).collect()
    found = {r.product_id: (r.template_id, r.product_code, r.product_name, r.category_id) for r in rows}
    assert found == {1: (10, None, "Chair ", 4), 2: (99, None, None, None), 3: (None, None, None, None)}


def test_panel_counts_unsold_stock_as_slow(spark):
    movement = spark.createDataFrame(
        [(1, JAN, 2, 50.0, 5), (3, JAN, 1, 1.0, 5)], "product_id long, month date, txn_count long, total_qty double, gap_days int"
    )
    value = spark.createDataFrame([(1, JAN, 10.0), (2, JAN, 5.0)], "product_id long, month date, stock_value double")
    found = {r.product_id: (r.total_qty, r.stock_value, r.is_slow_moving) for r in slow_moving.product_month_panel(movement, value).collect()}
    assert found == {1: (50.0, 10.0, 0), 2: (None, 5.0, 1), 3: (1.0, None, 1)}


def test_best_seller_with_a_tie_and_a_product_without_category(spark):
    lines = spark.createDataFrame([(1, 5.0), (1, None), (2, 5.0), (3, 9.0)], "product_id long, quantity double")
    products = spark.createDataFrame([(1, 20), (2, 10), (3, None)], "product_id long, category_id long")
    assert sorted(tuple(r) for r in reports.best_seller(lines, products).collect()) == [("category", 10, 5.0), ("product", 3, 9.0)]


def test_relationships_count_rows_without_a_product(spark):
    tables = {
        "products": spark.createDataFrame([(1,), (None,)], "product_id long"),
        "moves": spark.createDataFrame([(1,), (9,), (9,), (None,)], "product_id long"),
    }
    assert [tuple(r) for r in quality.relationships(tables, children=["moves"]).collect()] == [("moves", 9, 2)]


def test_scorecards_compare_two_periods(spark):
    late, early = _day(10, month=11, year=2026), _day(10, month=10, year=2026)
    sales = spark.createDataFrame(
        [(late, "draft", 7.0), (late, "sale", 100.0), (late, "done", None), (early, "sale", 50.0), (early, "cancel", 9.0)],
        "date_order timestamp_ntz, state string, amount_total double",
    )
    found = {r.measure: tuple(r)[1:] for r in reports.sales_scorecard(sales).collect()}
    assert found == {"quotations": (1.0, 0.0, None), "orders": (2.0, 1.0, 1.0), "revenue": (100.0, 50.0, 1.0), "average_order": (50.0, 50.0, 0.0)}
    purchases = spark.createDataFrame(
        [(1, "P1", late, "purchase", 100.0), (2, "P2", early, "done", None), (3, "P3", _day(1), "done", 5.0)],
        "id long, name string, date_order timestamp_ntz, state string, amount_total double",
    ).selectExpr("*", "7L AS partner_id", "date_order AS date_planned")
    pickings = spark.createDataFrame(
        [("P1", late, _day(12, 12, 11, 2026)), ("P3", late, late)], "origin string, scheduled_date timestamp_ntz, date_done timestamp_ntz"
    )
    found = {r.measure: tuple(r)[1:] for r in reports.purchase_scorecard(purchases, pickings).collect()}
    assert found == {"orders": (1.0, 1.0, 0.0), "amount": (100.0, 0.0, None), "average_order": (100.0, 0.0, None), "lead_days": (3.0, None, None)}
