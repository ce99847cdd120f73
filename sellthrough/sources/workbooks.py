"""Read ``.xlsx`` workbooks into raw cells, on the executors.

The folder is listed with Spark's ``binaryFile`` source (one row per file,
Office lock files ``~$...`` skipped).  ``mapInPandas`` then decodes every
workbook in the task that holds it: the file is a zip of XML parts, read with
``zipfile`` and streamed with ``xml.etree.iterparse`` so a large sheet is never
held as a tree.  The output has the raw-cell schema that
``sellthrough.sources.cells`` validates and decodes: ``source_id`` (file
name), ``sheet``, ``row_no``, ``col_no`` (both 1-based), ``kind`` (``s`` text,
``n`` number, ``e`` error) and ``value`` as written (null for a formatted
blank cell).  A workbook is not splittable, so parallelism is one task per
file; the decoded cells are spread again by the row decoding that follows.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellthrough.functions.shipping import ship_by_value

ship_by_value(__name__)

CELL_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CHUNK = 50_000


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _split_ref(ref: str) -> tuple[int, int]:
    i = 0
    while i < len(ref) and ref[i].isalpha():
        i += 1
    return int(ref[i:]), _column_number(ref[:i])


def _text(node) -> str:
    """Concatenated text of a string item (plain ``<t>`` or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        t = target[s.get(f"{_REL}id")]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    with book.open("xl/sharedStrings.xml") as f:
        return [_text(si) for _, si in ElementTree.iterparse(f) if si.tag == f"{_MAIN}si"]


def workbook_cells(name: str, content: bytes) -> Iterator[pd.DataFrame]:
    """Cells of every sheet of one workbook, in chunks."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(book)
    rows: list[tuple] = []
    for sheet, part in _sheets(book):
        row_no = col_no = 0
        with book.open(part) as f:
            for event, el in ElementTree.iterparse(f, events=("start", "end")):
                if el.tag == f"{_MAIN}row":
                    if event == "start":
                        r = el.get("r")
                        row_no, col_no = (int(r) if r else row_no + 1), 0
                    else:
                        el.clear()
                    continue
                if el.tag != f"{_MAIN}c" or event != "end":
                    continue
                ref = el.get("r")
                if ref:
                    row_no, col_no = _split_ref(ref)
                else:
                    col_no += 1
                t = el.get("t", "n")
                v = el.find(f"{_MAIN}v")
                if t == "inlineStr":
                    node = el.find(f"{_MAIN}is")
                    kind, value = "s", (_text(node) if node is not None else None)
                elif v is None or v.text is None:
                    kind, value = "s", None
                elif t == "s":
                    kind, value = "s", shared[int(v.text)]
                elif t in ("str", "d"):
                    kind, value = "s", v.text
                elif t == "e":
                    kind, value = "e", v.text
                else:  # numbers and booleans keep the text they were stored with
                    kind, value = "n", v.text
                rows.append((name, sheet, row_no, col_no, kind, value))
                if len(rows) >= _CHUNK:
                    yield pd.DataFrame(rows, columns=[f.name for f in CELL_SCHEMA.fields])
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=[f.name for f in CELL_SCHEMA.fields])


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["source_id"], batch["content"]):
            yield from workbook_cells(name, content)


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.xlsx`` files of a folder (not recursive), lock files skipped."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .load(folder)
        .withColumn("source_id", F.regexp_extract("path", r"([^/]+)$", 1))
    )
    return files.where(~F.col("source_id").startswith("~$"))


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cells of every workbook in ``folder``, decoded on the executors."""
    files = list_workbooks(spark, folder).select("source_id", "content")
    return files.mapInPandas(_decode, CELL_SCHEMA)


def sheet_table(cells: DataFrame, sheet: str | None = None) -> DataFrame:
    """One sheet of raw cells as a table whose columns are its header texts.

    With ``sheet`` unset, the first sheet in name order of each workbook is
    used.  Header names are few (one per column), so they are read to build
    the projection; the rows themselves are rebuilt by a grouped aggregation.
    """
    if sheet is not None:
        cells = cells.where(F.col("sheet") == sheet)
    headers = cells.where(F.col("row_no") == 1).select("col_no", F.col("value").alias("header"))
    names = [(r["col_no"], r["header"]) for r in headers.distinct().orderBy("col_no").collect()
             if r["header"] is not None]
    text = F.when(F.col("kind") != "e", F.col("value"))
    return cells.where(F.col("row_no") > 1).groupBy("source_id", "sheet", "row_no").agg(
        *[F.max(F.when(F.col("col_no") == c, text)).alias(h) for c, h in names]
    ).drop("source_id", "sheet", "row_no")
