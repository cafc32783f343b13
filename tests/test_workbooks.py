"""Decoding .xlsx workbooks: shared strings, inline strings, date-formatted numbers, gaps."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import tempfile
import zipfile

import pytest

from workforce.sources.workbooks import SPELL_HEADERS, decode_workbook, read_absence_workbooks, read_spell_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

# A small attendance workbook made up for the test, written the way spreadsheet
# programs write them: shared strings, a date style, a numeric badge, an error
# cell and a line with a skipped cell.
SHEET = f"""<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="{MAIN}"><sheetData>
<row r="1">
  <c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c>
  <c r="E1" t="s"><v>4</v></c><c r="F1" t="s"><v>5</v></c><c r="G1" t="s"><v>6</v></c><c r="H1" t="s"><v>7</v></c>
</row>
<row r="2">
  <c r="A2" s="1"><v>45301</v></c><c r="B2"><v>1000123</v></c><c r="C2" t="s"><v>8</v></c><c r="D2" t="inlineStr"><is><t>002</t></is></c>
  <c r="E2" t="s"><v>9</v></c><c r="F2" t="inlineStr"><is><t> Falta </t></is></c><c r="G2"><v>1.5</v></c><c r="H2"><v>8</v></c>
</row>
<row r="4">
  <c r="A4" t="inlineStr"><is><t>10/01/2024</t></is></c><c r="B4" t="inlineStr"><is><t>0000777</t></is></c>
  <c r="C4" t="inlineStr"><is><r><t>EQUIPE </t></r><r><t>TERCEIRIZADA</t></r></is></c>
  <c r="E4" t="s"><v>9</v></c><c r="G4" t="e"><v>#VALUE!</v></c><c r="H4" t="b"><v>1</v></c>
</row>
</sheetData></worksheet>"""
STRINGS = ["DATA", "CHAPA", "NOME", "CODIGO", "SECAO", "EVENTO", "HAUSENTES", "HBASE", "Bia Souza", "Montagem"]


def made_up_workbook(sheet: str = SHEET, settings: str = "") -> bytes:
    sst = "".join(f"<si><t>{s}</t></si>" for s in STRINGS)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{settings}<sheets><sheet name="P" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/worksheets/data.xml", sheet)
    return buf.getvalue()


COLUMNS = ["work_date", "badge", "name", "code", "section", "event", "absent_hours", "base_hours"]
HEADERS = dict(zip(STRINGS[:8], COLUMNS))


def test_decode_reads_every_cell_kind():
    rows = decode_workbook(made_up_workbook(), HEADERS, COLUMNS)
    assert rows == [
        (2, "2024-01-10 00:00:00", "1000123", "Bia Souza", "002", "Montagem", " Falta ", "1.5", "8"),
        (4, "10/01/2024", "0000777", "EQUIPE TERCEIRIZADA", None, "Montagem", None, "#VALUE!", "TRUE"),
    ]


def test_read_workbooks_keeps_file_and_row(spark, scratch):
    folder = tempfile.mkdtemp(prefix="workbooks-", dir=scratch)
    os.makedirs(os.path.join(folder, "plant1", "2024"))
    path = os.path.join(folder, "plant1", "2024", "absence_2024_01.xlsx")
    with open(path, "wb") as f:
        f.write(made_up_workbook())
    stamp = dt.datetime(2024, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    lines = read_absence_workbooks(spark, folder).collect()
    assert [(r.source_file, r.sheet_row, r.badge) for r in lines] == [
        ("plant1/2024/absence_2024_01.xlsx", 2, "1000123"),
        ("plant1/2024/absence_2024_01.xlsx", 4, "0000777"),
    ]
    assert lines[0].loaded_at == dt.datetime(2024, 2, 3, 4, 5, 6)


def _sheet(*rows: list) -> str:
    """A sheet of inline strings, and of numbers given as (stored value, style)."""

    def cell(ref: str, value) -> str:
        if isinstance(value, tuple):
            return f'<c r="{ref}" s="{value[1]}"><v>{value[0]}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'

    lines = (
        f'<row r="{n}">' + "".join(cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row)) + "</row>"
        for n, row in enumerate(rows, 1)
    )
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>'


def test_numbers_are_read_as_plain_decimals():
    stored = ["5.0000000000000003E-2", "0.10000000000000001", "1E3", "-2.5", "12345678901234567890"]
    book = made_up_workbook(_sheet(["a"], *[[(v, 0)] for v in stored]))
    assert [r[1] for r in decode_workbook(book, {}, ["a"])] == ["0.05", "0.1", "1000", "-2.5", "12345678901234567890"]


def test_both_date_systems_and_whole_seconds():
    sheet = _sheet(["a"], [("43839.520833333299", 1)])
    assert decode_workbook(made_up_workbook(sheet), {}, ["a"]) == [(2, "2020-01-09 12:30:00")]
    later = made_up_workbook(sheet, '<workbookPr date1904="1"/>')
    assert decode_workbook(later, {}, ["a"]) == [(2, "2024-01-10 12:30:00")]


def test_rows_and_cells_without_references_follow_each_other():
    sheet = re.sub(r' r="[A-Z]?\d+"', "", _sheet(["a", "b"], ["1", "2"], ["3"]))
    gap = sheet.replace("<row><c t=\"inlineStr\"><is><t>3", '<row r="7"><c r="B7" t="inlineStr"><is><t>3')
    assert decode_workbook(made_up_workbook(sheet), {}, ["a", "b"]) == [(2, "1", "2"), (3, "3", None)]
    assert decode_workbook(made_up_workbook(gap), {}, ["a", "b"]) == [(2, "1", "2"), (7, None, "3")]


def test_missing_columns_are_named_with_their_file():
    book = made_up_workbook(_sheet(["DATA", "CHAPA", "NOME", "CODIGO", "SECAO", "EVENTO"]))
    with pytest.raises(ValueError, match="plant.xlsx lacks the columns HAUSENTES, HBASE"):
        decode_workbook(book, HEADERS, COLUMNS, "plant.xlsx")


def test_read_spell_workbooks(spark, scratch):
    folder = tempfile.mkdtemp(prefix="workbooks-", dir=scratch)
    # one person made up for the test, hired on a date cell and still employed
    row = ["0001", "Bia Souza", "Montagem", "A", "", ("45301", 1)]
    with open(os.path.join(folder, "staff.xlsx"), "wb") as f:
        f.write(made_up_workbook(_sheet(list(SPELL_HEADERS), row)))
    found = read_spell_workbooks(spark, folder).drop("loaded_at").collect()
    assert [tuple(r) for r in found] == [("0001", "Bia Souza", "Montagem", "A", "", "2024-01-10 00:00:00", None)]
