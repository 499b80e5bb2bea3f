"""Pure-Python reference parsers for the three feeds, sharing no code with the library."""

import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from fnmatch import fnmatchcase
from typing import NamedTuple

FILE_PATTERNS = {
    "transactions": "transactions_*.txt",
    "terminals": "terminals_*.xlsx",
    "blacklist": "passport_b*.xlsx",
}


class FeedFile(NamedTuple):
    """A parsed feed file. Rejected rows are stored as None."""

    path: str
    feed: str
    day: date | None
    status: str
    rows: list

    @property
    def valid(self):
        return [row for row in self.rows if row]


def read_feed_files(connection):
    """Parse the feed files in DuckDB's `landing_files`, in precedence order (date, then path)."""
    files = []
    for path, content in connection.sql(
        "SELECT file_path, content FROM landing_files"
    ).fetchall():
        file_name = path.split("/")[-1]
        file_ts = _parse_datetime_strict(
            file_name.rsplit(".", 1)[0].split("_")[-1], "%d%m%Y"
        )
        for feed in (
            feed
            for feed, pattern in FILE_PATTERNS.items()
            if fnmatchcase(file_name, pattern)
        ):
            file_date = file_ts and file_ts.date()
            files.append(
                FeedFile(
                    path, feed, file_date, *_parse_feed_file(feed, file_ts, content)
                )
            )
    return sorted(files, key=lambda file: (file.day or date.min, file.path))


def get_new_rows(files, feed, existing_rows):
    """Return the feed's first valid row per key, excluding keys already in `existing_rows`."""

    def get_dedup_key(row):
        return row[0] if feed == "transactions" else row

    existing_keys = set(map(get_dedup_key, existing_rows))
    first_by_key = {}
    for row in (row for file in files if file.feed == feed for row in file.valid):
        first_by_key.setdefault(get_dedup_key(row), row)
    return [row for key, row in first_by_key.items() if key not in existing_keys]


def _parse_feed_file(feed, file_ts, content):
    if file_ts is None and feed != "blacklist":
        return "undated", []
    if feed == "transactions":
        lines = content.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")[1:]
        return "loaded", [
            _parse_transaction(line.split(";"), file_ts) for line in lines if line
        ]
    rows = _read_sheet(content, feed, "ABCD" if feed == "terminals" else "AB")
    if rows is None:
        return "unreadable", []
    if feed == "terminals":
        return "loaded", [
            row[0] and (*map(_cell_to_text, row), file_ts, None) for row in rows
        ]
    return "loaded", [
        _cell_to_date(entry_dt)
        and passport
        and (_cell_to_date(entry_dt), _cell_to_text(passport))
        for entry_dt, passport in rows
    ]


def _parse_datetime_strict(text, pattern):
    try:
        value = datetime.strptime(text, pattern)
    except ValueError:
        return None
    return value if value.strftime(pattern) == text else None


def _parse_transaction(fields, file_ts):
    if len(fields) != 7 or not re.fullmatch(
        r"(-?[0-9]{1,16}(,[0-9]{1,2})?)?", fields[2]
    ):
        return None
    txn_id, timestamp, amount, *text_fields = (field or None for field in fields)
    timestamp = timestamp and _parse_datetime_strict(timestamp, "%Y-%m-%d %H:%M:%S")
    amount = amount and Decimal(amount.replace(",", "."))
    return (
        txn_id
        and timestamp
        and (txn_id, timestamp, amount, *text_fields, file_ts.date(), None)
    )


def _cell_to_text(cell):
    return str(int(cell)) if isinstance(cell, float) else cell


def _cell_to_date(cell):
    if isinstance(cell, float):
        return date(1899, 12, 30) + timedelta(days=int(cell)) if cell < 1e6 else None
    parsed = cell and _parse_datetime_strict(cell, "%Y-%m-%d")
    return parsed and parsed.date()


def _read_sheet(content, sheet_name, columns):
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        parts = {part: workbook.read(part).decode() for part in workbook.namelist()}
    sheet_names = re.findall(r'<sheet name="(.*?)"', parts["xl/workbook.xml"])
    if sheet_name not in sheet_names:
        return None

    def extract_text(xml):
        return html.unescape(re.sub(r"<[^>]*>", "", xml))

    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    sheet = parts[f"xl/worksheets/sheet{sheet_names.index(sheet_name) + 1}.xml"]
    rows = {}
    for column, row_no, attrs, xml in re.findall(
        r'<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>', sheet, re.S
    ):
        value = extract_text(
            shared_strings[int(extract_text(xml))] if 't="s"' in attrs else xml
        )
        if value and row_no != "1" and column in columns:
            rows.setdefault(row_no, {})[column] = (
                value if " t=" in attrs else float(value)
            )
    return [[cells.get(column) for column in columns] for cells in rows.values()]
