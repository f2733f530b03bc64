"""Hand-worked ledger reports, turnover, top lists and workbooks."""

import datetime as dt
import io
import zipfile

from conftest import data_dir
from erpflow.operators import accounting, reports, stock_value
from erpflow.plans import jobs
from erpflow.sources.workbooks import first_sheet_rows, workbook_rows

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def test_turnover_keeps_idle_products_and_leaves_adjustments_out(spark):
    value = spark.createDataFrame([(1, JAN, 100.0), (2, JAN, 50.0), (1, FEB, 70.0)], "product_id long, month date, stock_value double")
    layers = spark.createDataFrame(
        [(10, -30.0, dt.datetime(2025, 2, 3)), (None, -9.0, dt.datetime(2025, 2, 4)), (11, -5.0, dt.datetime(2025, 2, 4))],
        "stock_move_id long, value double, create_date timestamp_ntz",
    )
    delivered = spark.createDataFrame([(10,)], "move_id long")
    found = {r.month: (r.delivered_cost, r.delivery_layers, r.stock_value, r.turnover) for r in stock_value.stock_turnover(layers, delivered, value).collect()}
    assert found == {JAN: (0.0, 0, 150.0, 0.0), FEB: (30.0, 1, 120.0, 0.25)}


def test_margin_per_category_with_refund_and_unknown_product(spark):
    rows = [
        ("posted", "income", dt.datetime(2025, 1, 5), 1, -100.0), ("posted", "income", dt.datetime(2025, 1, 9), 1, 20.0),
        ("posted", "expense_direct_cost", dt.datetime(2025, 1, 5), 1, 60.0), ("draft", "income", dt.datetime(2025, 1, 5), 1, -7.0),
        ("posted", "income", dt.datetime(2025, 1, 5), None, -5.0), ("posted", "expense_direct_cost", dt.datetime(2025, 1, 7), 9, 2.0),
    ]
    lines = spark.createDataFrame(rows, "parent_state string, account_type string, date timestamp_ntz, product_id long, balance double")
    products = spark.createDataFrame([(1, 4)], "product_id long, category_id long")
    found = {r.category_id: tuple(r)[2:] for r in accounting.category_margin(lines, products).collect()}
    assert found == {4: (80.0, 60.0, 20.0, 0.25), None: (5.0, 2.0, 3.0, 0.6)}
    dso = accounting.days_sales_outstanding(accounting.posted_ledger(lines), 2025).first()
    assert (dso.income, dso.direct_cost, dso.receivables) == (85.0, 62.0, 0.0)


def test_top_categories_with_a_tie_and_a_missing_category(spark):
    lines = spark.createDataFrame([(1, 7, 5.0), (1, 7, None), (2, 8, 5.0), (3, 8, 99.0), (4, 8, 1.0)], "product_id long, picking_id long, quantity double")
    products = spark.createDataFrame([(1, 20), (2, 10), (3, None)], "product_id long, category_id long")
    found = [tuple(r) for r in reports.top_categories_delivered(lines, products).collect()]
    assert found == [(1, 10, 1, 5.0, 1), (2, 20, 2, 5.0, 1)]


def test_new_reports_return_their_columns(spark):
    source = data_dir("sf0.001")
    assert jobs.report_top_categories_received_job(spark, source).columns == ["rank", "category_id", "quantity", "moves", "receipts"]
    assert jobs.report_top_buyers_job(spark, source).columns == ["rank", "user_id", "orders", "amount_untaxed"]
    amounts = [r.amount_untaxed for r in jobs.report_top_purchase_requests_job(spark, source).collect()]
    assert amounts == sorted(amounts, reverse=True) and len(amounts) <= 10
    assert jobs.report_invoice_summary_job(spark, source).first().invoices > 0
    assert jobs.report_dso_job(spark, source).first().dso is not None


def test_cells_without_references_read_like_those_with_them(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/budget_workbook.parquet").collect()
    readable = 0
    for row in rows:
        try:
            with zipfile.ZipFile(io.BytesIO(row.content)) as book:
                parts = {name: book.read(name) for name in book.namelist()}
        except zipfile.BadZipFile:
            continue
        table = first_sheet_rows(row.content)
        assert sorted(table[0]) == ["budget", "category", "month", "notes"] and len(table) > 1 and parts
        readable += 1
    loaded = jobs.load_budget_workbooks_job(spark, data_dir("sf0.001")).collect()
    assert len({r.workbook for r in loaded if r.error is None}) == readable
    assert len([r for r in loaded if r.error]) == len(rows) - readable


def workbook(sheet, workbook_xml=None):
    """A small workbook made for the test."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    names = workbook_xml or f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="A" r:id="r1"/></sheets></workbook>'
    relations = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="s.xml"/></Relationships>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", names)
        book.writestr("xl/_rels/workbook.xml.rels", relations)
        book.writestr("xl/s.xml", f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>")
    return out.getvalue()


def test_unreadable_workbooks_give_an_error_row_each(spark):
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    good = f'<row r="3">{cell.format("month")}</row><row r="4">{cell.format("2025-01-01")}</row><row r="6">{cell.format("2025-02-01")}</row>'
    files = [
        ("good", workbook(good)),
        ("no sheet", workbook(good, '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"/>')),
        ("text index", workbook('<row r="1"><c t="s"><v>7</v></c></row>')),
        ("number", workbook('<row r="one"/>')),
        ("cut off", workbook(good)[:100]),
        ("empty", b""),
    ]
    rows = workbook_rows(spark.createDataFrame(files, "path string, content binary"), ["month"]).collect()
    assert [(r.sheet_row, r.month) for r in rows if r.workbook == "good"] == [(4, "2025-01-01"), (6, "2025-02-01")]
    assert sorted(r.workbook for r in rows if r.error) == sorted(name for name, _ in files[1:])
