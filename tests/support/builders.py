"""Build small test tables and files. All names, cards and passports here are synthetic."""

import io
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from cardsentry import schemas
from cardsentry.functions.versions import OPEN_END

INPUT_TABLES = [
    schemas.TRANSACTIONS,
    schemas.BLACKLIST,
    schemas.LANDING_FILES,
    schemas.SRC_ACCOUNTS,
    schemas.SRC_CARDS,
    schemas.SRC_CLIENTS,
    schemas.SRC_TERMINALS,
    schemas.ACCOUNTS_HIST,
    schemas.CARDS_HIST,
    schemas.CLIENTS_HIST,
    schemas.TERMINALS_HIST,
    schemas.LOAD_MARKS,
    schemas.PUBLISHED_REPORT,
]

START = datetime(2024, 2, 10)
ALWAYS_VALID = (datetime(2020, 1, 1), OPEN_END, "N")
HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    schemas.TIME: pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(18, 2),
}


def write_rows(path, table, rows):
    """Write tuples as one Parquet file with the table's schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, rows_by_table):
    """Write every input table, empty unless rows are provided for it, and return the folder."""
    for table in INPUT_TABLES:
        write_rows(
            Path(folder, f"{table.name}.parquet"), table, rows_by_table.get(table, [])
        )
    return str(folder)


def make_transaction(
    name,
    offset_seconds,
    amount=100,
    card="card",
    kind="WITHDRAW",
    result="SUCCESS",
    at="north",
):
    """Build a transaction row `offset_seconds` after `START`, delivered on the transaction date."""
    event_time = START + timedelta(seconds=offset_seconds)
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        name,
        event_time,
        decimal_amount,
        card,
        kind,
        result,
        at,
        event_time.date(),
        None,
    )


def holders(cards, passport_end=OPEN_END.date(), account_end=None):
    """Build history tables with an account and client per card, and two terminals in two cities."""
    person = ("Doe", "Sam", None, date(1990, 1, 1))
    return {
        schemas.CARDS_HIST: [
            (card, f"account {card}", *ALWAYS_VALID) for card in cards
        ],
        schemas.ACCOUNTS_HIST: [
            (f"account {card}", account_end, f"client {card}", *ALWAYS_VALID)
            for card in cards
        ],
        schemas.CLIENTS_HIST: [
            (
                f"client {card}",
                *person,
                f"passport {card}",
                passport_end,
                "phone",
                *ALWAYS_VALID,
            )
            for card in cards
        ],
        schemas.TERMINALS_HIST: [
            ("north", "ATM", "Northtown", None, *ALWAYS_VALID),
            ("south", "ATM", "Southtown", None, *ALWAYS_VALID),
        ],
    }


def make_zip(entries):
    """Build ZIP archive bytes from a mapping of file names to text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in entries.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook_from_xml(sheets, shared_strings=""):
    """Build an .xlsx file from each sheet's `<row>` elements and shared-string `<si>` elements."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    rels = f'<Relationship Id="s" Type="{rel_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    entries = ""
    parts = {"xl/sharedStrings.xml": f"<sst {xmlns}>{shared_strings}</sst>"}
    for n, (name, rows) in enumerate(sheets.items(), 1):
        entries += f'<sheet name="{name}" sheetId="{n}" r:id="w{n}"/>'
        target = f"worksheets/sheet{n}.xml"
        rels += f'<Relationship Id="w{n}" Type="{rel_ns}/worksheet" Target="{target}"/>'
        parts[f"xl/{target}"] = (
            f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    sheets_xml = f"<sheets>{entries}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook {xmlns} xmlns:r="{rel_ns}">{sheets_xml}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels}</Relationships>"
    return make_zip(parts)


def make_workbook(sheets, shared=False):
    """Build an .xlsx file from lists of rows. Numbers become numeric cells, and None is omitted."""
    shared_strings = []

    def render_cell(address, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(n, values):
        cells = "".join(
            render_cell(f"{col}{n}", value) for col, value in zip("ABCDEFG", values)
        )
        return f'<row r="{n}">{cells}</row>'

    xml = {
        name: "".join(render_row(*r) for r in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return make_workbook_from_xml(xml, "".join(shared_strings))


def write_tree(folder, files):
    """Write bytes to relative paths under `folder`, and return the folder."""
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def read_tree(folder):
    """Return the bytes of each file under `folder`, keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
