"""Reading a folder of fare workbooks (``.xlsx``) into the raw fare table.

Spark has no workbook source, and one workbook cannot be split, so the unit of parallelism is
the file: ``binaryFile`` lists the folder, the file contents are spread over tasks by path, and
each task decodes its workbooks with the standard library (``zipfile`` and an incremental XML
parser) inside ``mapInPandas``. Only cell values are read: shared and inline strings, numbers,
booleans, blanks and date serials (cells whose style is a date format). The first sheet is used,
its first row is the header, and each data row keeps its file name and sheet row number.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import os
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare import schemas
from aerofare.operators.ordering import number_rows
from aerofare.session import path_exists, scratch_path, ship_package
from aerofare.sources.tables import table_path

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == _M + "si":
            out.append("".join(t.text or "" for t in el.iter(_M + "t")))
            el.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in styles.findall("m:numFmts/m:numFmt", _NS)
              if any(k in (f.get("formatCode") or "").lower() for k in ("d", "y")) and
              "h" not in (f.get("formatCode") or "").lower()}
    out = set()
    for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or fid in custom:
            out.add(i)
    return out


def _cell_value(c, strings, date_styles):
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(_M + "is")
        return "".join(x.text or "" for x in is_.iter(_M + "t")) if is_ is not None else None
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return strings[int(v.text)]
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return v.text == "1"
    num = float(v.text)
    if int(c.get("s", "0")) in date_styles:
        return dt.date(1899, 12, 30) + dt.timedelta(days=int(num))
    return num


def read_workbook(name: str, data: bytes) -> Iterator[tuple[int, dict]]:
    """(sheet row, {header: value}) for each data row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        date_styles = _date_styles(z)
        header: dict[int, str] = {}
        for _, el in ET.iterparse(io.BytesIO(z.read(_first_sheet_path(z)))):
            if el.tag != _M + "row":
                continue
            r = int(el.get("r"))
            values = {}
            for c in el.findall(_M + "c"):
                m = _CELL_REF.fullmatch(c.get("r", ""))
                idx = _column_index(m.group(1)) if m else len(values)
                values[idx] = _cell_value(c, strings, date_styles)
            el.clear()
            if not header:
                header = {i: str(v) for i, v in values.items() if v is not None}
                continue
            yield r, {header[i]: v for i, v in values.items() if i in header}


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, dt.date):
        return f"{v.day}/{v.month:02d}/{v.year}"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return v if v != "" else None


def _as_integer(v):
    if v is None or v == "":
        return None
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


#: Sheet rows that a task holds at a time.
CHUNK_ROWS = 10_000


def _decoder(schema: T.StructType):
    fields = [(f.name, isinstance(f.dataType, (T.LongType, T.IntegerType))) for f in schema.fields]
    columns = ["workbook", "sheet_row", *(name for name, _ in fields)]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=columns)
        for col, integer in fields:
            if integer:
                found[col] = found[col].astype("Int64")
        return found.astype({"sheet_row": "int32"})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = os.path.basename(path.rstrip("/"))
                rows = ((name, number, *((_as_integer if integer else _as_text)(values.get(col)) for col, integer in fields))
                        for number, values in read_workbook(name, bytes(content)))
                while chunk := list(itertools.islice(rows, CHUNK_ROWS)):
                    yield frame(chunk)

    return decode


def ingest_workbooks(spark: SparkSession, folder: str,
                     schema: T.StructType = schemas.RAW_SHEET_SCHEMA,
                     files_per_task: int = 1) -> DataFrame:
    """All workbooks of ``folder`` as rows: workbook, sheet_row and the declared columns.

    Fails when the folder is missing. Files are spread by path so about ``files_per_task``
    workbooks are decoded per task; the result does not depend on that grouping.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"workbook folder not found: {folder}")
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    n_files = files.select("path").count()
    if n_files == 0:
        raise FileNotFoundError(f"no workbooks in {folder}")
    tasks = max(1, -(-n_files // max(1, files_per_task)))
    spread = files.select("path", "content").repartition(tasks, F.col("path"))
    out_schema = T.StructType(
        [T.StructField("workbook", T.StringType()), T.StructField("sheet_row", T.IntegerType())]
        + [T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spread.mapInPandas(_decoder(schema), out_schema)


def stored_sheets(spark: SparkSession, folder: str, files_per_task: int = 1) -> DataFrame:
    """The rows of ``ingest_workbooks``, decoded once and stored for jobs that read them several times."""
    path = scratch_path(spark, "decoded-sheets")
    rows = ingest_workbooks(spark, folder, files_per_task=files_per_task)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_fares(spark: SparkSession, folder: str, root: str) -> None:
    """Write the workbooks of ``folder`` as the ``fares`` table under ``root``.

    Rows are numbered by file name and sheet row, so the same workbooks always give the same ids.
    """
    rows = number_rows(stored_sheets(spark, folder), ["workbook", "sheet_row"], "row_id")
    rows.select(schemas.RAW_FARE_SCHEMA.names).write.parquet(table_path(root, "fares"))


#: Row ids of sheets: the place of the workbook's name in order, then the sheet row in these low bits.
SHEET_ROW_BITS = 32


def number_sheet_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a unique ``row_id`` that grows by workbook name (in code-point order), then sheet row.

    The workbooks' names are numbered, one row each, and the sheet row is packed behind that number. So
    the sheets aren't sorted, and a row id leads back to its place by ``sheet_places`` even after rows
    were dropped. Returns the rows and the numbered names.
    """
    books = number_rows(rows.select("workbook").distinct(), "workbook", "book")
    packed = F.shiftleft("book", SHEET_ROW_BITS) + F.col("sheet_row")
    return rows.join(books, "workbook").withColumn("row_id", packed).drop("book"), books


def sheet_places(rows: DataFrame, books: DataFrame) -> DataFrame:
    """Replace ``row_id`` by the ``workbook`` and ``sheet_row`` that ``number_sheet_rows`` packed in it."""
    low = F.lit((1 << SHEET_ROW_BITS) - 1)
    placed = rows.withColumns({"book": F.shiftright("row_id", SHEET_ROW_BITS),
                               "sheet_row": F.col("row_id").bitwiseAND(low).cast("int")})
    return placed.join(books, "book").select("workbook", "sheet_row", *[c for c in rows.columns if c != "row_id"])
