"""Export files to landed rows, and results to CSV.

Shop and channel exports arrive as CSV (some named ``.xls``) or ``.xlsx``
files with different headers per platform, so one Spark schema cannot read
them by position.  Files are read with the ``binaryFile`` source and decoded
on the executors, one file per task slot, into the landed-row shapes the
loads consume:

* :func:`decode_exports` and :func:`read_csv_exports` -> ``row_number, cells
  map<string,string>, error`` (the export-line shape; the header maps to each
  cell, blanks are "");
* :func:`read_excel_rows` and :func:`read_csv_rows` -> ``file_name,
  row_number, cells array<string>`` (the sheet-row shape, header rows
  included, 0-based).

Python runs only to decode file bytes; every later step is Spark SQL.  A
file must fit in one task's memory, which the upload size limit bounds.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tasks that uploads are dealt to, and rows that a task sends on at once.
DECODING_TASKS = 64
ROWS_AT_ONCE = 2000
SHEET_ROWS_SCHEMA = "file_name string, row_number int, cells array<string>"


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def decode_csv(data: bytes) -> list[list[str]]:
    """CSV bytes (UTF-8, optional byte-order mark, quoted newlines) to rows of text; other bytes are an error."""
    csv.field_size_limit(len(data) + 1)
    return list(csv.reader(io.StringIO(data.decode("utf-8-sig"), newline="")))


def _rows_of(is_workbook: bool, data: bytes) -> list[list[str]]:
    """All rows of a workbook's first sheet, or of comma-separated text; a text row wider than the header is an error."""
    if is_workbook:
        return decode_xlsx(data)
    rows = decode_csv(data)
    width = len(rows[0]) if rows else 0
    for number, row in enumerate(rows[1:], start=1):
        if len(row) > width:
            raise ValueError(f"Line {number} has {len(row)} cells under {width} headers")
    return rows


def _cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each file in bounded batches, or one row with the error of a file that can't be read."""
    names, text = ["file_id", "row_number", "header", "cells", "error"], pa.list_(pa.string())
    for batch in batches:
        for file_id, is_workbook, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            try:
                rows, error = _rows_of(is_workbook, content or b"") or [[]], None
            except Exception as problem:
                # Damaged bytes fail in many ways; the file fails as a whole and the others go on.
                rows, error = [None], f"{type(problem).__name__}: {problem}"
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[at : at + ROWS_AT_ONCE]
                numbers = [None if error else at + place for place in range(len(part))]
                columns = [pa.array([file_id] * len(part), pa.int64()), pa.array(numbers, pa.int32()), pa.array([rows[0]] * len(part), text), pa.array(part, text), pa.array([error] * len(part), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)


def decode_cells(files: DataFrame, is_workbook: Column) -> DataFrame:
    """Rows (file_id, row_number, header, cells, error) of files given as (file_id, content), from row 0 on.

    Files are workbooks or comma-separated text.  ``header`` is the file's
    first row.  A file that can't be decoded, or is text with a line wider than
    its first, gives a single row with its error; an empty one a row without
    cells.  Files are dealt over the tasks by their ids.
    """
    dealt = files.select("file_id", is_workbook.alias("is_workbook"), "content").repartition(DECODING_TASKS, "file_id")
    return dealt.mapInArrow(_cell_batches, "file_id bigint, row_number int, header array<string>, cells array<string>, error string")


def decode_exports(files: DataFrame) -> DataFrame:
    """Lines (file_id, row_number, cells, error) of export files (file_id, file_name, content), keyed by header.

    Names that end in ``.xlsx`` are workbooks.  ``row_number`` is the 1-based
    data line; of a repeated header the first column counts, and missing cells
    are "".  Every file also has a row without a number: it holds the headers
    alone, or the ``error`` of a file that can't be decoded.
    """
    rows = decode_cells(files, F.lower(F.coalesce("file_name", F.lit(""))).endswith(".xlsx"))
    number = F.when(F.col("row_number") > 0, F.col("row_number")).alias("row_number")

    def entry(title: Column) -> Column:
        place = (F.array_position("header", title) - 1).cast("int")
        return F.struct(title, F.when(F.col("row_number") > 0, F.coalesce(F.get("cells", place), F.lit(""))).otherwise(""))

    return rows.select("file_id", number, F.map_from_entries(F.transform(F.array_distinct("header"), entry)).alias("cells"), "error")


def read_csv_exports(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Lines (file_name, row_number, cells, error) of the export files below ``path``, as by :func:`decode_exports`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    named = files.select(F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    return decode_exports(named).join(named.select("file_id", "file_name"), "file_id").select("file_name", "row_number", "cells", "error")


def _csv_row_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"file_name": [], "row_number": [], "cells": []}
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for i, row in enumerate(decode_csv(bytes(content))):
                out["file_name"].append(_file_name(path))
                out["row_number"].append(i)
                out["cells"].append(row)
        yield pd.DataFrame(out)


def read_csv_rows(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """CSV files below ``path`` as sheet rows (header row included, 0-based).

    Zhihu exports are CSV with a byte-order mark even when named ``.xls``;
    this gives them the same shape as decoded workbooks.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")
    return files.mapInPandas(_csv_row_batches, SHEET_ROWS_SCHEMA)


# Spreadsheet XML namespaces used by .xlsx parts.
_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "ymdhs")
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            styles.add(i)
    return styles


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _serial_to_text(value: float) -> str:
    """An Excel date serial (1900 system) as yyyy-MM-dd HH:mm:ss."""
    stamp = pd.Timestamp("1899-12-30") + pd.to_timedelta(round(value * 86400), unit="s")
    return stamp.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(raw: str) -> str:
    """A number as plain decimal text, without an exponent or a fraction of zeros."""
    value = Decimal(raw)
    return format(value.quantize(1) if value == value.to_integral_value() else value.normalize(), "f")


def decode_xlsx(data: bytes) -> list[list[str]]:
    """Rows of cell text of the first worksheet; missing cells are ""."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows: dict[int, dict[int, str]] = {}
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        for cell in row.findall("m:c", _NS):
            ref = _CELL_REF.match(cell.get("r", ""))
            if ref is None:
                continue
            col, line = _column_index(ref.group(1)), int(ref.group(2)) - 1
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                text = ""
            elif kind == "s":
                text = strings[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                text = v.text
            elif int(cell.get("s", "0")) in dates:
                text = _serial_to_text(float(v.text))
            else:
                text = _number_text(v.text)
            rows.setdefault(line, {})[col] = text
    if not rows:
        return []
    width = max(max(r) for r in rows.values()) + 1
    return [[rows.get(i, {}).get(j, "") for j in range(width)] for i in range(max(rows) + 1)]


def _xlsx_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"file_name": [], "row_number": [], "cells": []}
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for i, row in enumerate(decode_xlsx(bytes(content))):
                out["file_name"].append(_file_name(path))
                out["row_number"].append(i)
                out["cells"].append(row)
        yield pd.DataFrame(out)


def read_excel_rows(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` workbook below ``path`` (0-based)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")
    return files.mapInPandas(_xlsx_batches, SHEET_ROWS_SCHEMA)


def export_lines_from_sheet(rows: DataFrame, header_row: int = 0) -> DataFrame:
    """Sheet rows of order workbooks to export lines keyed by the header row."""
    header = (
        rows.filter(F.col("row_number") == header_row)
        .select("file_name", F.col("cells").alias("header"))
        .dropDuplicates(["file_name"])
    )
    # a repeated header name gets a ".k" suffix (name, name.1, name.2) so keys stay unique
    def earlier(h, i):
        return F.size(F.filter(F.slice("header", 1, i), lambda x: x == h))

    header = header.withColumn(
        "header",
        F.transform(
            "header",
            lambda h, i: F.when(earlier(h, i) > 0, F.concat(h, F.lit("."), earlier(h, i).cast("string"))).otherwise(h),
        ),
    )
    data = rows.filter(F.col("row_number") > header_row).join(header, "file_name")
    width = F.size("header")
    padded = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.coalesce(F.get(F.col("cells"), i), F.lit("")))
    return data.select(
        "file_name",
        (F.col("row_number") - header_row).cast("int").alias("row_number"),
        F.map_from_arrays("header", padded).alias("cells"),
    )


def write_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Write ``df`` as CSV with a header line; nested columns become JSON text.

    With ``bom``, every part file starts with a UTF-8 byte-order mark (on its
    header line) so spreadsheet tools detect the encoding.
    """
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() in ("struct", "array", "map")
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    if bom and flat.columns:
        first = flat.columns[0]
        flat = flat.withColumnRenamed(first, "\ufeff" + first)
    # quotes inside a field are doubled, as spreadsheet tools expect
    writer = flat.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
