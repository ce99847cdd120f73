"""The .xlsx reader: a workbook written here, read back as raw cells and decoded."""

import os
import zipfile
from sellthrough.sources.workbooks import read_workbook_cells

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _sheet_xml(rows):
    out = []
    for r, cells in rows:
        cs = "".join(cells)
        out.append(f'<row r="{r}">{cs}</row>')
    return f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(out)}</sheetData></worksheet>'


def _write_book(path, sheets, shared):
    """A minimal workbook; all contents are made up for the test."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        sis = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sis}<si><r><t>Ri</t></r><r><t>ch</t></r></si></sst>")
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet_xml(rows))


def test_reads_cells_of_all_sheets(spark, tmp_path):
    shared = ["Cod_Cliente", "Tipología / Segmento 3"]
    sheets = [
        ("AC - Compras", [
            (1, ['<c r="A1" t="s"><v>0</v></c>', '<c r="C1" t="s"><v>1</v></c>']),
            (2, ['<c r="A2"><v>00123</v></c>', '<c r="C2" t="inlineStr"><is><t>Tienda</t></is></c>']),
            (3, ['<c r="A3" t="e"><v>#N/A</v></c>', '<c r="B3" s="1"/>', '<c r="C3" t="s"><v>2</v></c>']),
        ]),
        ("Resumen", [(1, ['<c r="AB1"><v>1e+12</v></c>'])]),
    ]
    _write_book(os.path.join(tmp_path, "wb.xlsx"), sheets, shared)
    _write_book(os.path.join(tmp_path, "~$wb.xlsx"), sheets, shared)
    (tmp_path / "notes.txt").write_text("not a workbook")
    got = sorted(tuple(r) for r in read_workbook_cells(spark, str(tmp_path)).collect())
    assert got == sorted([
        ("wb.xlsx", "AC - Compras", 1, 1, "s", "Cod_Cliente"),
        ("wb.xlsx", "AC - Compras", 1, 3, "s", "Tipología / Segmento 3"),
        ("wb.xlsx", "AC - Compras", 2, 1, "n", "00123"),
        ("wb.xlsx", "AC - Compras", 2, 3, "s", "Tienda"),
        ("wb.xlsx", "AC - Compras", 3, 1, "e", "#N/A"),
        ("wb.xlsx", "AC - Compras", 3, 2, "s", None),
        ("wb.xlsx", "AC - Compras", 3, 3, "s", "Rich"),
        ("wb.xlsx", "Resumen", 1, 28, "n", "1e+12"),
    ])


def _col(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def test_lookup_sheet_as_table(spark, tmp_path):
    from sellthrough.operators.lookup import scan_lookup
    from sellthrough.sources.workbooks import sheet_table
    shared = ["TIPOLOGIA", "CANAL", "SUB_CANAL", "Panadería", "Tradicional", "Panaderías"]
    rows = [(1, ['<c t="s"><v>0</v></c>', '<c t="s"><v>1</v></c>', '<c t="s"><v>2</v></c>']),
            (2, ['<c t="s"><v>3</v></c>', '<c t="s"><v>4</v></c>', '<c t="s"><v>5</v></c>'])]
    _write_book(os.path.join(tmp_path, "lookup.xlsx"), [("Hoja1", rows)], shared)
    table = sheet_table(read_workbook_cells(spark, str(tmp_path)))
    assert [tuple(r) for r in scan_lookup(table).collect()] == [("Panaderia", "Tradicional", "Panaderias")]
