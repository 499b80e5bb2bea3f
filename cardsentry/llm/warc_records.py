"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records for HTML pages."""

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, string.punctuation) if url else DEFAULT_TARGET_URI


def _build_record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _serialize_record(headers: dict, block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def build_page_record(page: dict, warc_date: str) -> bytes:
    """Build a WARC record from a page's `page_id`, `url`, `payload` and hex SHA-1 `digest`.

    If `original` is set (with `page_id` and `url`), the record is a revisit of that page. Revisits
    omit the payload but keep the HTTP headers, which include its length.
    """
    headers = {
        "WARC-Type": REVISIT if page["original"] else RESPONSE,
        "WARC-Record-ID": _build_record_id(
            page["page_id"], page["url"], page["digest"], warc_date
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(page["payload"]) + _BLANK_LINE
    if not (original := page["original"]):
        return _serialize_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(
            original["page_id"], original["url"], page["digest"], warc_date
        ),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_header)


def parse_record(record: bytes) -> dict:
    """Parse a record written by `build_page_record`.

    Raises ValueError if a response's payload does not match its digest.
    """
    warc_header, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(warc_header)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} fails its digest")
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(_parse_headers(http_header)["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:])
