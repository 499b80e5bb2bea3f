"""Test that archives round-trip exactly, conform to WARC, and support lookups without full scans."""

import gzip
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import col

from cardsentry.llm import queries, sql
from cardsentry.llm.archive_files import ArchiveFolder, MemberWriter
from cardsentry.llm.capture_index import url_key
from cardsentry.llm.warc import WebArchive, restore_payloads
from cardsentry.llm.warc_records import build_page_record, parse_record
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_rows_equal, to_tuples

TIME = datetime(2024, 3, 2, 12)
SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "."
# Synthetic pages: duplicate payloads at and below the dedup threshold, edge-case URLs, a hot URL.
PAGES = [
    *((n, f"https://copies.example.org/{n}", LARGE) for n in (0, 1, 2, 2, None)),
    *((n, "https://copies.example.org/small", SMALL) for n in (3, 4)),
    (5, None, None),
    (6, "", ""),
    (
        7,
        "http://example.com/a b\r\nWARC-Type: x\u2028é",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (8, "http://example.com/" + "long/" * 500, "<p>" * 900_000),
    *((n, "http://hot.example.net/", f"version {n}") for n in range(100, 200)),
    *((n, f"http://site{n % 9}.example.com/{n}", f"page {n}") for n in range(200, 400)),
]


def written(spark, folder, rows):
    archive = WebArchive(spark, str(folder), LocalFileSystem())
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "digest", "payload", "original"
    )
    archive.write(pages, TIME, file_bytes=9000, block_lines=7)
    return archive


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("web") / "an archive", PAGES)


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/pages.parquet").create("pages")
    assert_rows_equal(
        queries.archived_pages(spark, medium_dir), connection.sql(sql.ARCHIVED_PAGES)
    )


def test_pages_round_trip_exactly(spark, archive):
    records = archive.fetch(spark.createDataFrame(PAGES, SCHEMA))
    restored = restore_payloads(records).select(
        "page_id", "url", "payload", "payload_bytes"
    )
    payloads = [(page_id, url, (html or "").encode()) for page_id, url, html in PAGES]
    assert_rows_equal(restored, [(*page, len(page[2])) for page in payloads])
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload"
    )
    assert_rows_equal(revisits, [(0, 2, None), (1, 2, None), (None, 2, None)])
    with pytest.raises(FileExistsError):
        archive.write(spark.createDataFrame([], SCHEMA), TIME)


def test_sequential_read_yields_well_formed_records(archive):
    headers = []
    for path in Path(archive.folder, "records").iterdir():
        with gzip.open(path) as file:
            while version := file.readline():
                assert version == b"WARC/1.1\r\n"
                lines = iter(file.readline, b"\r\n")
                headers.append(
                    dict(line.decode("ascii").strip().split(": ", 1) for line in lines)
                )
                assert file.read(int(headers[-1]["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert file.read(4) == b"\r\n\r\n"
    assert len(headers) == len(PAGES)
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    (referenced_id,) = {
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    }
    assert referenced_id in response_ids
    assert all(
        re.fullmatch("sha1:[A-Z2-7]{32}", h["WARC-Payload-Digest"]) for h in headers
    )


def test_fetch_returns_all_records_for_hot_url_spanning_files(spark, archive):
    directory = spark.read.parquet(f"{archive.folder}/directory")
    blocks = directory.where("first_key = 'net,example,hot)/'")
    assert len(set(to_tuples(blocks.select("filename")))) > 1
    records = archive.fetch(
        make_urls_df(spark, "HTTPS://www.hot.example.net:443#top", "http://absent.org/")
    )
    assert_rows_equal(records.select("page_id"), [(n,) for n in range(100, 200)])


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive = written(spark, tmp_path, PAGES[-200:])
    for block in spark.read.parquet(f"{tmp_path}/directory").collect():
        if not block.first_key <= "com,example,site3)/300" <= block.last_key:
            # Corrupt all other blocks to verify that the lookup skips them.
            with open(tmp_path / "index" / block.filename, "r+b") as file:
                file.seek(block.offset)
                file.write(bytes(block.length))
    records = archive.fetch(make_urls_df(spark, "http://site3.example.com/300"))
    assert_rows_equal(records.select("payload"), [(b"page 300",)])


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    keys = {
        "https://me@WWW.Blog.Example.com:443/A?y=2&x=1#top": "com,example,blog)/a?x=1&y=2",
        "http://example.com:8080": "com,example:8080)/",
        "example.com/a b": "com,example)/a%20b",
        None: ")/",
    }
    assert_rows_equal(
        make_urls_df(spark, *keys).select("url", url_key(col("url"))),
        list(keys.items()),
    )


def test_empty_archive_has_no_records(spark, tmp_path):
    assert (
        written(spark, tmp_path, [])
        .fetch(make_urls_df(spark, "http://example.com/"))
        .isEmpty()
    )


def test_member_writer_is_atomic_and_idempotent(tmp_path):
    folder = ArchiveFolder(LocalFileSystem(), str(tmp_path))
    with pytest.raises(OSError), MemberWriter(folder, ".gz") as writer:
        writer.add(b"half")
        raise OSError("executor lost")
    for _ in range(2):
        with MemberWriter(folder, ".gz") as writer:
            byte_ranges = [writer.add(b"first"), writer.add(b"second")]
    assert [path.name for path in tmp_path.glob("*.gz")] == [writer.name]
    assert list(folder.read_ranges([(writer.name, *byte_ranges[1])])) == [b"second"]


def test_rejects_payload_with_digest_mismatch():
    page = {
        "page_id": 1,
        "url": None,
        "payload": b"text",
        "digest": "00" * 20,
        "original": None,
    }
    with pytest.raises(ValueError, match="digest"):
        parse_record(build_page_record(page, "2024-03-02T12:00:00Z"))
