"""Reading Excel workbooks (.xlsx) as Spark rows.

Spark has no Excel source, so workbooks come as binary values, from a table or
from a folder read with the ``binaryFile`` source, and each is decoded by a
pandas function on the executors: a workbook is a zip of XML parts and cannot be split, so the unit
of parallelism is the file. Only the first sheet in tab order is read; its first row is the
header. Every cell is returned as text, the way a user would read it: shared
and inline strings as written, numbers as plain decimals, booleans as TRUE/FALSE,
error cells as their code (``#VALUE!``), and numbers in a date format as
``YYYY-MM-DD HH:MM:SS``. Typing and validation happen afterwards with the
same strict rules as for any other input.

A workbook that lacks one of the expected columns fails the job, which names
the file and every missing header.

Each line keeps its file and its sheet row number, and is stamped with the time
its workbook was loaded. For a folder these are the path below it and the
file's modification time.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.schemas import ABSENCE_REQUIRED_COLUMNS

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
TEXT = f"{MAIN_NS}t"

# Built-in number formats that show dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
# Day zero of the two date systems, as spreadsheet programs count it.
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

# Workbook headers of the attendance export and their engine column names.
ABSENCE_HEADERS = {
    "DATA": "work_date",
    "CHAPA": "badge",
    "NOME": "name",
    "CODIGO": "code",
    "SECAO": "section",
    "EVENTO": "event",
    "HAUSENTES": "absent_hours",
    "HBASE": "base_hours",
}
# Workbook headers of the HR export of employment spells and their engine names.
SPELL_HEADERS = {
    "CHAPA": "badge",
    "NOME": "name",
    "SECAO": "section",
    "CODSITUACAO": "status",
    "MOTIVO_DEMISSAO": "exit_reason",
    "DATAADMISSAO": "hired_at",
    "DATADEMISSAO": "exited_at",
}


def _column_index(ref: str) -> int:
    return _letters_index(re.match(r"[A-Z]+", ref).group(0))


@cache
def _letters_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Plain text, or the runs of rich text; reading aids for Asian scripts are not part of it."""
    if len(node) == 1 and node[0].tag == TEXT:
        return node[0].text or ""
    parts = [*node.findall(f"{MAIN_NS}t"), *node.findall(f"{MAIN_NS}r/{MAIN_NS}t")]
    return "".join(t.text or "" for t in parts)


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = wb.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet").get(f"{REL_NS}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{MAIN_NS}si")]


def _is_date_code(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", plain)) and "general" not in plain


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter(f"{MAIN_NS}numFmt")}
    xfs = styles.find(f"{MAIN_NS}cellXfs")
    out = set()
    for i, xf in enumerate([] if xfs is None else xfs.findall(f"{MAIN_NS}xf")):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_code(custom[fmt])):
            out.add(i)
    return out


def _epoch(z: zipfile.ZipFile) -> dt.datetime:
    settings = ET.fromstring(z.read("xl/workbook.xml")).find(f"{MAIN_NS}workbookPr")
    uses_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return EPOCH_1904 if uses_1904 else EPOCH_1900


def _serial_text(value: str, epoch: dt.datetime) -> str:
    moment = epoch + dt.timedelta(seconds=round(float(value) * 86400))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(value: str) -> str:
    """A stored number without exponent or the noise of its 17th digit (``5.0000000000000003E-2`` is 0.05)."""
    if re.fullmatch(r"-?\d+", value):
        return value
    return format(Decimal(repr(float(value))), "f").removesuffix(".0")


def _cell(c, strings: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{MAIN_NS}is")
        return None if node is None else _text(node)
    v = c.find(f"{MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind == "n":
        try:
            is_date = int(c.get("s", "0")) in date_styles
            return _serial_text(v.text, epoch) if is_date else _number_text(v.text)
        except (ValueError, OverflowError):
            return v.text
    return v.text


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: text}) for every row of the first sheet.

    A row or cell that doesn't say where it is follows the one before it.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates, epoch = _date_styles(z), _epoch(z)
        with z.open(_first_sheet(z)) as sheet:
            number = 0
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{MAIN_NS}row":
                    continue
                number = int(row.get("r", number + 1))
                cells, column = {}, -1
                for c in row.findall(f"{MAIN_NS}c"):
                    column = _column_index(c.get("r")) if c.get("r") else column + 1
                    cells[column] = _cell(c, strings, dates, epoch)
                yield number, cells
                row.clear()


def decode_workbook(
    content: bytes, headers: Mapping[str, str], columns: Sequence[str], source: str = "workbook"
) -> list[tuple]:
    """Lines below the header as (sheet_row, *columns); unknown headers are ignored, missing ones refused."""
    rows = iter(sheet_rows(content))
    _, titles = next(rows, (0, {}))
    position = {}
    for idx, title in titles.items():
        name = headers.get((title or "").strip(), (title or "").strip())
        if name in columns and name not in position:
            position[name] = idx
    written = {name: title for title, name in headers.items()}
    missing = [written.get(c, c) for c in columns if c not in position]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")
    out = []
    for number, cells in rows:
        out.append((number, *[cells.get(position[c]) for c in columns]))
    return out


def workbook_lines(files: DataFrame, headers: Mapping[str, str], columns: Sequence[str]) -> DataFrame:
    """Lines of workbooks given as ``source_file``, ``loaded_at`` and ``content``: the two, ``sheet_row`` and ``columns`` as text.

    ``source_file`` is unique. Rows without any filled cell are left out.
    """
    cols = list(columns)
    schema = ", ".join(["source_file string", "sheet_row int", *[f"`{c}` string" for c in cols], "loaded_at timestamp_ntz"])

    def decode(name: str, loaded: dt.datetime, content: bytes) -> pd.DataFrame:
        lines = decode_workbook(bytes(content), headers, cols, name)
        frame = pd.DataFrame([x for x in lines if any(c is not None for c in x[1:])], columns=["sheet_row", *cols])
        frame.insert(0, "source_file", name)
        frame["loaded_at"] = loaded
        return frame

    def decode_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for workbook in batch.itertuples(index=False):
                yield decode(*workbook)

    # Small files decode slowly, so they are spread by number, not by size; a task holds the lines of one at a time.
    tasks = max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism))
    spread = files.select("source_file", "loaded_at", "content").repartition(tasks, "source_file")
    return spread.mapInPandas(decode_all, schema)


def read_workbooks(
    spark: SparkSession, folder: str, headers: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Lines of every ``.xlsx`` file below ``folder``: source_file, sheet_row, ``columns`` as text, loaded_at."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
        .load(folder)
    )
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "", folder.rstrip("/"))
    root = re.sub(r"^file:", "", root)
    start = F.locate(root + "/", F.col("path")) + F.lit(len(root) + 1)
    named = files.select(
        F.col("path").substr(start, F.lit(1 << 20)).alias("source_file"),
        F.col("modificationTime").cast("timestamp_ntz").alias("loaded_at"),
        "content",
    )
    return workbook_lines(named, headers, columns)


def absence_workbook_lines(files: DataFrame) -> DataFrame:
    """Attendance workbooks (``source_file``, ``loaded_at``, ``content``) as absence lines (the ``absence_events`` layout)."""
    lines = workbook_lines(files, ABSENCE_HEADERS, ABSENCE_REQUIRED_COLUMNS)
    return lines.select(*ABSENCE_REQUIRED_COLUMNS, "source_file", "sheet_row", "loaded_at")


def spell_workbook_lines(files: DataFrame) -> DataFrame:
    """HR-export workbooks (``source_file``, ``loaded_at``, ``content``) as spell rows (the ``employment_spells`` layout)."""
    columns = list(SPELL_HEADERS.values())
    return workbook_lines(files, SPELL_HEADERS, columns).select(*columns, "loaded_at")


def read_absence_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance workbooks below ``folder`` as absence lines (the ``absence_events`` layout)."""
    lines = read_workbooks(spark, folder, ABSENCE_HEADERS, ABSENCE_REQUIRED_COLUMNS)
    return lines.select(*ABSENCE_REQUIRED_COLUMNS, "source_file", "sheet_row", "loaded_at")


def read_spell_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """HR-export workbooks below ``folder`` as spell rows (the ``employment_spells`` layout)."""
    columns = list(SPELL_HEADERS.values())
    return read_workbooks(spark, folder, SPELL_HEADERS, columns).select(*columns, "loaded_at")
