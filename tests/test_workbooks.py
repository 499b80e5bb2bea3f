"""The workbook parser must handle varying cell layouts and never raise on corrupt input.

All workbooks, including the deliberately corrupted ones, are synthetic test data.
"""

from xml.etree import ElementPath

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.sources.workbooks import sheet_rows
from tests.support.builders import make_workbook, make_workbook_from_xml, make_zip

UNREADABLE_ROWS = [(None, None, None)]
CELLS = st.none() | st.integers(-(10**15), 10**15) | st.text("aЯ <>&\"';\r\n\t😀")


def read_cell_texts(content, width=3):
    return [(row_no, cells) for row_no, cells, _ in sheet_rows("data", width, content)]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(CELLS, CELLS, CELLS, CELLS), max_size=6), st.booleans())
def test_cell_values_round_trip(rows, use_shared_strings):
    content = make_workbook({"cover": [("title",)], "data": rows}, use_shared_strings)
    cells = [
        [None if cell in (None, "") else str(cell) for cell in row[:3]] for row in rows
    ]
    assert read_cell_texts(content) == [
        (n, row) for n, row in enumerate(cells, 1) if any(row)
    ]


def test_parses_rich_text_formulas_dates_and_cells_without_a_reference():
    shared_strings = (
        "<si><r><t>Ma</t></r><r><t>in_x000D_</t></r><rPh><t>sound</t></rPh></si>"
    )
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>007</v></c></row>'
        '<row r="5"><c r="B5"><v>1.2345E+9</v></c><c><v>2.50</v></c><c r="AA5"><v>1</v></c></row>'
        '<row><c t="d"><v>2024-02-29T10:00:00</v></c></row>'
    )
    assert read_cell_texts(
        make_workbook_from_xml({"data": rows_xml}, shared_strings)
    ) == [
        (1, ["Main\r", None, "007"]),
        (5, [None, "1234500000", "2.50"]),
        (6, ["2024-02-29", None, None]),
    ]


def test_parser_avoids_per_cell_xpath_searches(monkeypatch):
    searched_paths = []
    original_iterfind = ElementPath.iterfind

    def spy_iterfind(element, path, namespaces=None):
        searched_paths.append(path)
        return original_iterfind(element, path, namespaces)

    monkeypatch.setattr(ElementPath, "iterfind", spy_iterfind)
    for use_shared_strings in (False, True):
        content = make_workbook(
            {"data": [("a", n) for n in range(100)]}, use_shared_strings
        )
        assert read_cell_texts(content, 2) == [
            (n + 1, ["a", str(n)]) for n in range(100)
        ]
    assert len(searched_paths) < 10


def test_invalid_workbook_returns_only_the_unreadable_marker():
    valid_row = '<row><c t="inlineStr"><is><t>kept?</t></is></c></row>'
    for content in (
        b"",
        make_zip({"other.txt": "no workbook"}),
        make_workbook_from_xml({"Data": valid_row}),
        make_workbook_from_xml({"data": valid_row + "<row><c>"}),
        make_workbook_from_xml(
            {"data": valid_row + f'<row r="{10**30}"><c><v>1</v></c></row>'}
        ),
        make_workbook_from_xml(
            {"data": valid_row + '<row><c t="s"><v>9</v></c></row>'}
        ),
    ):
        assert sheet_rows("data", 3, content) == UNREADABLE_ROWS


@settings(deadline=None, derandomize=True)
@given(st.data())
def test_single_byte_corruption_never_raises(data):
    content = bytearray(make_workbook({"data": [("a", 1)]}, shared=True))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    assert read_cell_texts(bytes(content), 2) in ([(1, ["a", "1"])], [(None, None)])
