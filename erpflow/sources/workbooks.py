"""Read the first sheet of many XLSX workbooks as one text table.

Workbooks arrive as files (one per planning period or department). Spark lists and
reads them with the `binaryFile` source; each file is decoded inside a task with
`mapInPandas`, so many workbooks are read in parallel and no file passes through the
driver. The first row of the first sheet is the header. Every cell comes back as
text, in the same form as the raw layer (dates as 'YYYY-MM-DD HH:MM:SS'), so the
usual typed-table builders parse the result.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(tok in stripped for tok in ("yy", "dd", "mm", "hh", "ss")) or bool(re.search(r"[dmy]", stripped))


def _serial_to_text(value: float, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(days=value)
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(raw: str) -> str:
    try:
        v = float(raw)
    except ValueError:
        return raw
    return str(int(v)) if v.is_integer() and abs(v) < 1e15 else repr(v)


def first_sheet_rows(content: bytes) -> list[list[str]]:
    """All rows of the first sheet of an XLSX file, each cell as text ('' when empty)."""
    return first_sheet(content)[1]


def first_sheet(content: bytes) -> tuple[int, list[list[str]]]:
    """The number of the first row in use, and the rows from there on."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        pr = workbook.find("m:workbookPr", _NS)
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        sheet = workbook.find("m:sheets/m:sheet", _NS)
        rel_id = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))

        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))

        date_styles: set[int] = set()
        if "xl/styles.xml" in names:
            styles = ET.fromstring(z.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.findall("m:numFmts/m:numFmt", _NS)}
            for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_format(custom[fmt])):
                    date_styles.add(i)

        rows: dict[int, dict[int, str]] = {}
        line = 0
        for row in ET.fromstring(z.read(sheet_path)).iter(f"{{{_NS['m']}}}row"):
            # Rows and cells without a reference follow the one before them.
            line, col = int(row.get("r") or line + 1), -1
            for cell in row.findall("m:c", _NS):
                match = _CELL_REF.match(cell.get("r", ""))
                col = _column_index(match.group(1)) if match else col + 1
                kind = cell.get("t", "n")
                v = cell.find("m:v", _NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                elif v is None or v.text is None:
                    text = ""
                elif kind == "s":
                    text = shared[int(v.text)]
                elif kind == "b":
                    text = "True" if v.text.strip() == "1" else "False"
                elif kind in ("str", "e"):
                    text = v.text
                elif int(cell.get("s", "0")) in date_styles:
                    text = _serial_to_text(float(v.text), date1904)
                else:
                    text = _number_text(v.text)
                rows.setdefault(line, {})[col] = text
    if not rows:
        return 1, []
    width = max(max(cols) for cols in rows.values()) + 1
    return min(rows), [[rows.get(line, {}).get(c, "") for c in range(width)] for line in range(min(rows), max(rows) + 1)]


def _decode(columns: Sequence[str]):
    names = ["workbook", "sheet_row", *columns, "error"]

    def records(path: str, content: bytes) -> Iterator[dict]:
        try:
            first, rows = first_sheet(content)
        except Exception as exc:  # whatever is wrong with one file must not stop the others
            yield {"workbook": path, "error": f"{type(exc).__name__}: {exc}"}
            return
        header = [h.strip() for h in rows[0]] if rows else []
        position = {h: i for i, h in enumerate(header) if h}
        for number, row in enumerate(rows[1:], start=first + 1):
            if any(cell != "" for cell in row):
                yield {"workbook": path, "sheet_row": number} | {c: row[position[c]] if c in position else "" for c in columns}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(list(records(path, bytes(content))), columns=names, dtype=object)

    return decode


def workbook_rows(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of the first sheet of every workbook in `files` (path, content), as text.

    `columns` names the header cells to keep; a header that is missing gives ''. Output:
    workbook (path), sheet_row (row number in the sheet), `columns`, error. A file that
    cannot be opened gives one row with only its path and the error.
    """
    schema = "workbook string, sheet_row int, " + "".join(f"`{c}` string, " for c in columns) + "error string"
    return files.select("path", "content").mapInPandas(_decode(columns), schema)


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """`workbook_rows` of every workbook file under `path`."""
    return workbook_rows(spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path), columns)
