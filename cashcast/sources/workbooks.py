"""Bulk reading of agents' spreadsheet statements (.xlsx, first tab only).

An .xlsx file is a zip of XML parts, read here with the standard library. One file
holds a month of one agent's lines, so each is parsed whole inside ``mapInPandas``
and Spark spreads the files. Cells become the texts that other statements carry:
dates as ISO text, numbers as plain decimals.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.schema import DATE_COLUMN_ALIASES, RAW_REQUIRED, STATEMENT_TEXT_COLUMNS

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Number formats that show dates or times without being defined in the file.
BUILT_IN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError,
              ValueError, ArithmeticError, NotImplementedError)
WORKBOOK_COLUMNS = ["workbook_id", "agent_id", "file_name"]
PARSED_SCHEMA = ("workbook_id bigint, agent_id bigint, file_name string, row_seq bigint, "
                 + ", ".join(f"{c} string" for c in STATEMENT_TEXT_COLUMNS) + ", problem string")


def _texts(node) -> str:
    """The text of a string item, its formatted runs joined (phonetic hints left out)."""
    return "".join(t.text or "" for part in node for t in ([part] if part.tag == MAIN + "t" else
                                                           part.findall(MAIN + "t") if part.tag == MAIN + "r" else []))


def _first_tab(book: zipfile.ZipFile) -> str:
    first = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{MAIN}sheets/{MAIN}sheet")
    if first is None:
        raise ValueError("no tab")
    for relation in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        if relation.get("Id") == first.get(RELATION_ID):
            return posixpath.normpath(posixpath.join("/xl", relation.get("Target"))).lstrip("/")
    raise ValueError("first tab is missing")


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Positions of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ElementTree.fromstring(book.read("xl/styles.xml"))
    dates = set(BUILT_IN_DATE_FORMATS)
    for f in styles.iter(MAIN + "numFmt"):
        pattern = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", ""))
        if re.search("[ymdhs]", pattern, re.IGNORECASE):
            dates.add(int(f.get("numFmtId")))
    formats = styles.findall(f"{MAIN}cellXfs/{MAIN}xf")
    return {i for i, x in enumerate(formats) if int(x.get("numFmtId", 0)) in dates}


def date_text(serial: float) -> str:
    """ISO text of a date number (1900 system): a day, a day and time, or below 1 a time."""
    seconds = round(serial * 86400)
    # The 1900 system counts a 29 February 1900 that never was.
    moment = dt.datetime(1899, 12, 30 if seconds >= 60 * 86400 else 31) + dt.timedelta(seconds=seconds)
    if seconds < 86400:
        return f"{moment:%H:%M:%S}"
    return moment.isoformat(" ") if seconds % 86400 else moment.date().isoformat()


def number_text(value: str) -> str:
    """A stored number as a plain decimal, with the 15 digits that spreadsheets keep."""
    return format(Decimal(format(float(value), ".15g")), "f")


def _column(reference: str) -> int:
    n = 0
    for letter in re.match("[A-Z]+", reference).group():
        n = n * 26 + ord(letter) - 64
    return n - 1


def sheet_rows(content: bytes):
    """Yield (sheet row number, {column: text}) of the first tab; error cells are absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_texts(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        dates = _date_styles(book)
        sheet = ElementTree.fromstring(book.read(_first_tab(book)))
    number = 0
    for row in sheet.iter(MAIN + "row"):
        number = int(row.get("r", number + 1))
        cells, column = {}, -1
        for cell in row.findall(MAIN + "c"):
            column = _column(cell.get("r")) if cell.get("r") else column + 1
            kind, value = cell.get("t", "n"), cell.findtext(MAIN + "v")
            if kind == "inlineStr":
                inline = cell.find(MAIN + "is")
                value = None if inline is None else _texts(inline)
            elif kind == "e" or not value:
                value = None
            elif kind == "s":
                value = shared[int(value)]
            elif kind == "n":
                value = date_text(float(value)) if int(cell.get("s", 0)) in dates else number_text(value)
            if value is not None:
                cells[column] = value
        yield number, cells


def statement_rows(content: bytes) -> list[tuple]:
    """(sheet row number, the seven statement texts) of each row with any of them."""
    rows = sheet_rows(content)
    number, header = next(rows, (1, {}))
    names = {name.strip().lower(): column for column, name in header.items()}
    day = next((names[a.lower()] for a in DATE_COLUMN_ALIASES if a.lower() in names), None)
    if number != 1 or day is None or any(c.lower() not in names for c in RAW_REQUIRED):
        raise ValueError("no statement header in row 1")
    columns = [day, *(names.get(c.lower()) for c in STATEMENT_TEXT_COLUMNS[1:])]
    lines = [(n, *map(cells.get, columns)) for n, cells in rows]
    return [line for line in lines if any(v is not None for v in line[1:])]


def _parse(batches):
    blank = (None,) * (1 + len(STATEMENT_TEXT_COLUMNS))
    names = [*WORKBOOK_COLUMNS, "row_seq", *STATEMENT_TEXT_COLUMNS, "problem"]
    for books in batches:
        for *book, content in books[[*WORKBOOK_COLUMNS, "content"]].itertuples(index=False, name=None):
            try:
                lines = [(*book, *line, None) for line in statement_rows(content)]
            except UNREADABLE as problem:
                lines = [(*book, *blank, f"{type(problem).__name__}: {problem}")]
            yield pd.DataFrame(lines, columns=names).astype({"row_seq": "Int64"})


def parsed_workbooks(workbooks: DataFrame) -> DataFrame:
    """The statement lines of readable workbooks, and one row with its ``problem`` for each other one."""
    return workbooks.select(*WORKBOOK_COLUMNS, "content").mapInPandas(_parse, PARSED_SCHEMA)


def read_statement_workbooks(workbooks: DataFrame) -> DataFrame:
    """Statement lines of workbooks (workbook_id, agent_id, file_name, content).

    ``row_seq`` is the row number in the sheet, so statement order is sheet order.
    Files that cannot be read give no lines; :func:`unreadable_workbooks` lists them.
    """
    return parsed_workbooks(workbooks).where(F.col("problem").isNull()).drop("problem")


def unreadable_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks that hold no readable statement, with the reason, to ask their senders again."""
    return parsed_workbooks(workbooks).where(F.col("problem").isNotNull()).select(*WORKBOOK_COLUMNS, "problem")


def workbooks_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The .xlsx files of a folder as workbooks; their agents are not known."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select(F.xxhash64("path").alias("workbook_id"), F.lit(None).cast("bigint").alias("agent_id"),
                        F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
