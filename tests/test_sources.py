"""CSV planning files are read as text, verbatim."""

import tempfile

from erpflow.operators import typed_tables as tt
from erpflow.sources.external import read_csv_text


def test_csv_targets_read_as_text_and_parse(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # A made-up target file with the usual defects: a missing value, padding, a bad date.
    with open(f"{folder}/targets.csv", "w") as f:
        f.write("month,target_sales\n2024-01-01,1000\n2024-02-01,NA\n2024-03-01, 1700000 \n,5\n2024-02-30,7\n2024-04-01,\n")
    df = read_csv_text(spark, f"{folder}/targets.csv")
    assert df.dtypes == [("month", "string"), ("target_sales", "string")]
    raw = [tuple(r) for r in df.collect()]
    assert ("2024-02-01", "NA") in raw and ("2024-03-01", " 1700000 ") in raw and ("", "5") in raw
    parsed = [tuple(r) for r in tt.sales_targets(df).collect()]
    assert len(parsed) == 5
    assert parsed[2][1] == 1700000.0 and parsed[1][1] is None and parsed[3][0] is None
    problems = [r["problem"] for r in tt.plan_parse_failures(df).collect()]
    assert problems == ["target_invalid", "month_missing", "month_invalid", "target_invalid"]
