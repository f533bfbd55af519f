"""Bulk ingestion of spreadsheet workbooks (.xlsx) from many homes.

The files come as binary records, from a folder or from a table with their path and
content; each is decoded on an executor (an .xlsx file is a zip archive of XML parts)
into long landing rows
``(path, home_id, seq, column, value)``: one row per non-empty cell of the chosen
sheet, with the header row giving the column names (a blank header becomes
``Unnamed: N``, as pandas names it) and ``seq`` the 1-based data row number. Date cells
hold serial numbers that only their style tells from other numbers; they become
``yyyy-MM-dd HH:mm:ss`` text, by the date system of their workbook. A file without data
cells yields a single row without a cell, and one that cannot be decoded a single row
with ``error`` set, so every file is reported and none fails the load. Parallelism is one
task per file batch; no file passes through the driver.

:func:`decode_sheet_rows` keeps what kind a cell is instead: one record per sheet row, whose
cells carry their text, their number and the time that number stands for.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.ids import home_id_from
from homelens.functions.timeparse import full_timestamp

CELL_SCHEMA = "path string, sheet string, seq bigint, column string, value string, error string"

ROW_SCHEMA = (
    "path string, row_no long, cells array<struct<column: string, text: string, number: double, time: timestamp_ntz>>, "
    "status string, error string"
)

# What became of a file.
LOADED, HEADER_ONLY, UNREADABLE = "loaded", "header only", "unreadable"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Number formats that every workbook knows without defining them and that show dates or times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a number format that are shown as they stand, and colours, conditions and locales.
_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE | re.DOTALL)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _string(item: ElementTree.Element) -> str:
    """The text of a shared or inline string, plain or in formatted runs, without phonetic hints.

    Characters that XML cannot hold are written as ``_xHHHH_``.
    """
    text = "".join(t.text or "" for t in item.findall("m:t", _NS) + item.findall("m:r/m:t", _NS))
    if "_x" not in text:
        return text
    unescaped = _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_string(si) for si in root.findall("m:si", _NS)]


def _sheet_part(archive: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheets = workbook.findall("m:sheets/m:sheet", _NS)
    if not sheets:
        raise ValueError("workbook has no sheets")
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"no sheet named {sheet!r}")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == chosen.get(_REL_NS))
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return chosen.get("name"), part


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Cell styles whose number format shows a date or a time."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", _NS)}

    def shows_date(number_format: int) -> bool:
        if number_format not in own:
            return number_format in _DATE_FORMATS
        code = _LITERALS.sub("", own[number_format]).split(";")[0]
        return code.lower() != "general" and re.search("[dmyhs]", code, re.IGNORECASE) is not None

    styles = root.findall("m:cellXfs/m:xf", _NS)
    return {i for i, style in enumerate(styles) if shows_date(int(style.get("numFmtId", 0)))}


def _counts_from_1904(archive: zipfile.ZipFile) -> bool:
    properties = ElementTree.fromstring(archive.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return properties is not None and properties.get("date1904") in ("1", "true")


def date_text(serial: str, from_1904: bool) -> str:
    """A date cell's serial number (days) as a time, rounded to the second.

    Numbers below one day are a time of day. What stands for no date stays as it is.
    """
    try:
        seconds = round(float(serial) * 86400)
        if 0 <= seconds < 86400:
            return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
        day = seconds // 86400
        # The 1900 system counts a 29 February 1900, day 60, that never was.
        if day < 0 or day == 60 and not from_1904:
            return serial
        start = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 31 if day < 60 else 30)
        return (start + timedelta(seconds=seconds)).isoformat(" ")
    except (ValueError, OverflowError):
        return serial


class Cell(NamedTuple):
    """A cell that is not empty: its text, its style and whether it holds a number."""

    text: str
    style: int
    numeric: bool


def _cell(element: ElementTree.Element, strings: list[str]) -> Cell | None:
    kind = element.get("t", "n")
    if kind == "inlineStr":
        return Cell(_string(element.find("m:is", _NS)), 0, False)
    v = element.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return Cell(strings[int(v.text)], 0, False)
    if kind == "b":
        return Cell("True" if v.text == "1" else "False", 0, False)
    return Cell(v.text, int(element.get("s", 0)), kind == "n")


def _sheet_rows(archive: zipfile.ZipFile, part: str) -> Iterator[tuple[int, dict[int, Cell]]]:
    """``(row number, {column index: cell})`` of a sheet's rows, read one at a time."""
    strings = _shared_strings(archive)
    last, data = 0, None
    with archive.open(part) as sheet:
        for event, element in ElementTree.iterparse(sheet, ("start", "end")):
            if event == "start":
                if element.tag == f"{{{_NS['m']}}}sheetData":
                    data = element
            elif element.tag == f"{{{_NS['m']}}}row":
                cells: dict[int, Cell] = {}
                column = -1
                for c in element.findall("m:c", _NS):
                    ref = c.get("r")
                    column = _column_index(_CELL_REF.match(ref).group(1)) if ref else column + 1
                    cell = _cell(c, strings)
                    if cell is not None:
                        cells[column] = cell
                last = int(element.get("r", last + 1))
                yield last, cells
                data.clear()


def decode_workbook(content: bytes, sheet: str | None = None) -> tuple[str, list[tuple[int, str, str]]]:
    """``(sheet_name, [(seq, column, value), ...])`` of one workbook's sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        date_styles, from_1904 = _date_styles(archive), _counts_from_1904(archive)
        name, part = _sheet_part(archive, sheet)
        rows = sorted(_sheet_rows(archive, part), key=lambda row: row[0])
    if not rows:
        return name, []
    width = max([max(c.keys(), default=-1) for _, c in rows] + [-1]) + 1
    header = [rows[0][1][i].text if i in rows[0][1] else f"Unnamed: {i}" for i in range(width)]
    out = []
    for seq, (_, cells) in enumerate(rows[1:], start=1):
        for col, cell in cells.items():
            is_date = cell.numeric and cell.style in date_styles
            out.append((seq, header[col], date_text(cell.text, from_1904) if is_date else cell.text))
    return name, out


def serial_times(serials: np.ndarray, from_1904: bool) -> np.ndarray:
    """The instants that numbers of days stand for, rounded to the second; NaT for none."""
    with np.errstate(invalid="ignore"):
        seconds = np.rint(serials * 86400)
        valid = (seconds >= (0 if from_1904 else 86400)) & (seconds < 2958466 * 86400)
        if not from_1904:
            # The 1900 system counts a 29 February 1900, day 60, that never was.
            valid &= (seconds < 60 * 86400) | (seconds >= 61 * 86400)
            seconds = np.where(seconds < 60 * 86400, seconds + 86400, seconds)
    start = np.datetime64("1904-01-01" if from_1904 else "1899-12-30", "us")
    times = start + np.where(valid, seconds, 0).astype("timedelta64[s]")
    return np.where(valid, times, np.datetime64("NaT"))


def _number(cell: Cell | None) -> float | None:
    return float(cell.text) if cell is not None and cell.numeric else None


def sheet_records(content: bytes, sheet: str, required: Sequence[str], block_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Blocks of ``(row_no, cells)`` of the rows below the header that have any cell.

    Each row lists all columns with a header, empty cells too.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        from_1904 = _counts_from_1904(archive)
        rows = _sheet_rows(archive, _sheet_part(archive, sheet)[1])
        first, header_cells = next(rows, (1, {}))
        header = {i: c.text for i, c in header_cells.items() if c.text} if first == 1 else {}
        missing = [name for name in required if name not in header.values()]
        if missing:
            raise ValueError(f"no column {', '.join(missing)}")
        names = pa.array(header.values(), pa.string())
        filled = (row for row in rows if row[1])
        while block := list(islice(filled, block_rows)):
            cells = [row.get(i) for _, row in block for i in header]
            numbers = pa.array([_number(c) for c in cells], pa.float64())
            fields = {
                "column": names.take(pa.array(np.tile(np.arange(len(header)), len(block)))),
                "text": pa.array([c and c.text for c in cells], pa.string()),
                "number": numbers,
                "time": pa.array(serial_times(numbers.to_numpy(zero_copy_only=False), from_1904), pa.timestamp("us")),
            }
            offsets = pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(header))
            structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in block], pa.int64()), pa.ListArray.from_arrays(offsets, structs)], names=["row_no", "cells"]
            )


def read_workbooks(spark: SparkSession, paths: str | list[str], sheet: str | None = None) -> DataFrame:
    """``decode_workbooks`` of every workbook under ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return decode_workbooks(files, sheet)


def decode_workbooks(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Long cells of every workbook in ``files(path, content)``.

    Returns ``(path, home_id, sheet, seq, column, value, error)``, with one row for each
    file that has no data cells (``seq`` null) or cannot be read (``error`` set).
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    name, cells = decode_workbook(bytes(content), sheet)
                    records = [(path, name, seq, col, value, None) for seq, col, value in cells or [(None, None, None)]]
                except Exception as exc:
                    records = [(path, None, None, None, None, f"{type(exc).__name__}: {exc}")]
                yield pd.DataFrame.from_records(records, columns=["path", "sheet", "seq", "column", "value", "error"])

    cells = files.select("path", "content").mapInPandas(decode, CELL_SCHEMA)
    return cells.select("path", home_id_from("path").alias("home_id"), "sheet", "seq", "column", "value", "error")


def decode_sheet_rows(files: DataFrame, sheet: str, required: Sequence[str]) -> DataFrame:
    """Typed rows of one sheet of every workbook in ``files(path, content)``, and each file's outcome.

    Returns ``(path, row_no, cells, status, error)``. Records with a ``row_no`` (the sheet's
    own row number, the header being row 1) hold a row's cells under all columns with a
    header: ``text`` as stored, ``number`` for numeric cells only, and ``time``, the instant
    that number stands for in the workbook's date system. One more record per file has its
    ``status``: loaded, header only, or unreadable with the ``error``. Files without the sheet
    or without the ``required`` columns in its first row count as unreadable and give no rows.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records(rows: int, path: str, row_no=None, cells=None, status=None, error=None) -> pa.RecordBatch:
            given = [pa.array([v] * rows, pa.string()) for v in (path, status, error)]
            nothing = pa.nulls(rows, cells_type) if cells is None else cells
            return pa.RecordBatch.from_arrays(
                [given[0], pa.nulls(rows, pa.int64()) if row_no is None else row_no, nothing, *given[1:]],
                names=["path", "row_no", "cells", "status", "error"],
            )

        cell = {"column": pa.string(), "text": pa.string(), "number": pa.float64(), "time": pa.timestamp("us")}
        cells_type = pa.list_(pa.struct(list(cell.items())))
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    # All blocks first: a file that breaks off gives no rows at all.
                    blocks = list(sheet_records(content.as_py(), sheet, required))
                except Exception as exc:
                    yield records(1, path, status=UNREADABLE, error=f"{type(exc).__name__}: {exc}")
                    continue
                for block in blocks:
                    yield records(block.num_rows, path, block["row_no"], block["cells"].cast(cells_type))
                yield records(1, path, status=LOADED if blocks else HEADER_ONLY)

    return files.select("path", "content").mapInArrow(decode, ROW_SCHEMA)


def cell_of(column: str, cells: Column | str = "cells") -> Column:
    """The cell under a header (null without one) in records of :func:`decode_sheet_rows`."""
    return F.get(F.filter(cells, lambda c: c["column"] == column), F.lit(0))


def cell_time(cell: Column) -> Column:
    """The time a cell gives: a number by the date system, a text strictly as ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(cell["number"].isNotNull(), cell["time"]).otherwise(full_timestamp(cell["text"]))


def file_report(cells: DataFrame) -> DataFrame:
    """Per file: home id, data rows, columns and the decoding error, if any."""
    return cells.groupBy("path", "home_id").agg(
        F.when(F.max("error").isNull(), F.coalesce(F.max("seq"), F.lit(0))).alias("n_rows"),
        F.count_distinct("column").alias("n_columns"),
        F.max("error").alias("error"),
    )


def wide_rows(cells: DataFrame, columns: list[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Pivot landing cells back to one row per file and ``seq`` over known columns."""
    rename = rename or {}
    good = cells.filter(F.col("seq").isNotNull())
    wide = good.groupBy("path", "home_id", "seq").pivot("column", columns).agg(F.first("value"))
    return wide.select("path", "home_id", "seq", *[F.col(f"`{c}`").alias(rename.get(c, c)) for c in columns])
