"""Landing workbooks as typed tables. All workbooks here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

import numpy as np
import pytest
from homelens.sources.workbooks import serial_times

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(rows: dict[int, list], from_1904: bool = False, sheets: tuple[str, ...] = ("Sheet1",)) -> bytes:
    """An .xlsx file with ``rows`` on the sheet ``Sheet1``; other sheets are empty.

    Numbers become numeric cells, texts inline ones, None no cell; ``("e", text)`` is an error cell.
    """

    def cell(name: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, tuple):
            return f'<c r="{name}" t="{value[0]}"><v>{value[1]}</v></c>'
        if isinstance(value, str):
            return f'<c r="{name}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{name}"><v>{value}</v></c>'

    data = "".join(f'<row r="{n}">{"".join(cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row))}</row>' for n, row in rows.items())
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        listed = "".join(f'<sheet name="{s}" sheetId="{i}" r:id="r{i}"/>' for i, s in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {LINKS}><workbookPr date1904="{int(from_1904)}"/><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        for i, name in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet {MAIN}><sheetData>{data if name == "Sheet1" else ""}</sheetData></worksheet>')
    return out.getvalue()


@pytest.fixture
def landed(spark, tmp_path):
    """Lands a dict of files with a job; returns its rows, quarantine and report."""

    def run(job, files: dict[str, bytes], times: int = 1):
        spark.createDataFrame(list(files.items()), "path string, content binary").write.parquet(str(tmp_path / "workbook_files.parquet"))
        paths = [str(tmp_path / name) for name in ("rows", "quarantine", "report")]
        for _ in range(times):
            rows = job(spark, str(tmp_path), *paths)
        report = {r.path: r.status for r in spark.read.parquet(paths[2]).collect()}
        return rows.collect(), spark.read.parquet(paths[1]).collect(), report

    return run


def test_serial_numbers_in_both_date_systems():
    serials = np.array([1, 59.5, 60, 60.9, 61, 45882.010416666664, 0.5, -1, np.nan, 1e12])
    from_1900 = serial_times(serials, from_1904=False).astype(str).tolist()
    assert from_1900 == [
        "1900-01-01T00:00:00.000000", "1900-02-28T12:00:00.000000", "NaT", "NaT", "1900-03-01T00:00:00.000000",
        "2025-08-13T00:15:00.000000", "NaT", "NaT", "NaT", "NaT",
    ]
    from_1904 = serial_times(serials[[0, 6, 7]], from_1904=True).astype(str).tolist()
    assert from_1904 == ["1904-01-02T00:00:00.000000", "1904-01-01T12:00:00.000000", "NaT"]
