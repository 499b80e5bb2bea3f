"""Read one sheet from each of many .xlsx workbooks in parallel across the cluster.

Python only unzips a workbook and extracts its cells; Spark does all casting and validation.
The format limits a sheet to about a million rows, which bounds memory use per task.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from cardsentry.sources.files import for_each_file

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt workbook.
_CORRUPT_WORKBOOK_ERRORS = (
    ArithmeticError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)
_VALID_ROW_NUMBERS = range(1, 2**31)
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")


def read_sheets(
    workbooks: DataFrame, sheet: str, width: int, keep: Sequence[str]
) -> DataFrame:
    """Read the first `width` columns of the named sheet from each row's `content`.

    Returns the `keep` columns, `row_no`, the `cells` as strings (null if empty) and a `numeric`
    flag per cell. Blank rows are skipped. A workbook that is corrupt or missing the sheet produces
    a single row with a null `row_no`.
    """
    return_ddl = "row_no long, cells array<string>, numeric array<boolean>"
    return for_each_file(
        workbooks, partial(sheet_rows, sheet, width), ["content"], return_ddl, keep
    )


def sheet_rows(sheet: str, width: int, content: bytes) -> list[tuple]:
    """Parse one workbook into the rows described in `read_sheets`."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            return list(_iter_rows(book, sheet, width))
    except _CORRUPT_WORKBOOK_ERRORS:
        return [(None, None, None)]


def _iter_rows(book: zipfile.ZipFile, sheet: str, width: int) -> Iterator[tuple]:
    parts_by_id, shared_strings = {}, []
    for rel in _iter_elements(book, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(book, part, "si")
            ]
    sheet_rel_ids = {
        entry.get("name"): rel_id
        for entry in _iter_elements(book, "xl/workbook.xml", "sheet")
        for attribute, rel_id in entry.items()
        if attribute.endswith("}id")
    }

    row_no = 0
    for row in _iter_elements(book, parts_by_id[sheet_rel_ids[sheet]], "row"):
        row_no = int(row.get("r", row_no + 1))
        if row_no not in _VALID_ROW_NUMBERS:
            raise ValueError(f"impossible row number {row_no}")
        cells = [None] * width
        numeric = [False] * width
        col_index = -1
        for cell in _find_children(row, "c"):
            col_index = _column_index(cell.get("r")) if cell.get("r") else col_index + 1
            if col_index < width:
                cells[col_index] = _parse_cell_value(cell, shared_strings) or None
                numeric[col_index] = cell.get("t", "n") == "n"
        if any(cells):
            yield row_no, cells, numeric


def _iter_elements(
    book: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with book.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_children(parent: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    """Find children like `findall("{*}tag")`, without the XPath overhead for every cell."""
    return [child for child in parent if child.tag.rpartition("}")[2] == tag]


def _column_index(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _extract_text(item: ElementTree.Element) -> str:
    nodes = (
        node
        for run in (item, *_find_children(item, "r"))
        for node in _find_children(run, "t")
    )
    text = "".join(node.text or "" for node in nodes)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in _find_children(cell, "is"))
    values = _find_children(cell, "v")
    raw_value = values[0].text if values else None
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "d":
        return raw_value.partition("T")[0]
    if raw_value and cell_type == "n" and float(raw_value).is_integer():
        return str(int(Decimal(raw_value)))
    return raw_value
