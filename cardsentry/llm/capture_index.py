"""A two-level index that maps URLs to the locations of their archive records.

The lower level has one CDXJ line per capture, sorted by reversed-host URL key and compressed in
blocks. The upper level is a sparse directory with one row per block, grouped by index file. A
lookup binary-searches the directory, reads only the blocks that can contain its key, and
binary-searches their lines. Lookup keys are co-partitioned with the directory by index file, so no
machine has to load the full directory.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
)

from cardsentry.llm.archive_files import ArchiveFolder, MemberWriter
from cardsentry.session import get_shuffle_partitions

CAPTURE_SCHEMA = (
    "url_key string, url string, filename string, offset bigint, length bigint"
)
DIRECTORY_SCHEMA = (
    "filename string, first_key string, last_key string, offset bigint, length bigint"
)
# Every task receives the key ranges of all index files; these limits bound the size of that list.
MAX_INDEX_FILES = 20_000
MAX_KEY_CHARS = 512

_CAPTURE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["url_key", "url", "filename"], pa.string())
    | dict.fromkeys(["offset", "length"], pa.int64())
)
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """The key under which a site's pages sort together, such as `com,example,blog)/a?x=1&y=2`.

    It ignores case, scheme, user, `www`, default ports, the order of parameters and the fragment.
    Very long addresses share a key if they start alike. Null counts as the empty address.
    """
    normalized = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, rest, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    reversed_host = concat_ws(",", reverse(split(host, r"\.")))
    port_and_path = regexp_replace(rest, r"^(?::(?:80|443)(?=/|$))?([^/]*)/?", "$1)/")
    parameters = concat_ws("&", sort_array(split(query, "&")))
    key = concat_ws(
        "?", concat(reversed_host, port_and_path), nullif(parameters, lit(""))
    )
    return left(key, lit(MAX_KEY_CHARS))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting each batch in small slices."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def write_index(
    captures: DataFrame, folder: ArchiveFolder, timestamp: str, block_lines: int
) -> DataFrame:
    """Index `CAPTURE_SCHEMA` rows and return the block directory as `DIRECTORY_SCHEMA` rows.

    Evaluating the result writes the blocks as a side effect, so persist it immediately.
    Captures are also sorted by location, so the captures for one key may span several files.
    """

    def format_line(capture: dict) -> str:
        payload = {name: value for name, value in capture.items() if name != "url_key"}
        return f"{capture['url_key']} {timestamp} {json.dumps(payload)}\n"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, blocks = iter_rows(batches), []
        if (first_row := next(rows, None)) is None:
            return
        rows = chain([first_row], rows)
        with MemberWriter(folder, ".cdxj.gz") as writer:
            while block := list(islice(rows, block_lines)):
                byte_range = writer.add("".join(map(format_line, block)).encode())
                blocks.append((block[0]["url_key"], block[-1]["url_key"], *byte_range))
        columns = [[writer.name] * len(blocks), *map(list, zip(*blocks))]
        yield pa.record_batch(
            columns, ["filename", "first_key", "last_key", "offset", "length"]
        )

    sort_cols = "url_key", "filename", "offset"
    num_files = min(get_shuffle_partitions(captures.sparkSession), MAX_INDEX_FILES)
    sorted_captures = captures.repartitionByRange(
        num_files, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_captures.mapInArrow(write_partition, DIRECTORY_SCHEMA)


def search_index(
    directory: DataFrame, folder: ArchiveFolder, keys: DataFrame
) -> DataFrame:
    """Return the `CAPTURE_SCHEMA` rows for each distinct `url_key` in `keys`."""
    key_ranges = directory.groupBy("filename").agg(
        F.min("first_key"), F.max("last_key")
    )
    key_ranges = sorted(
        (first, last, filename) for filename, first, last in key_ranges.collect()
    )
    first_keys, last_keys, filenames = (
        [key_range[i] for key_range in key_ranges] for i in range(3)
    )

    def route_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routed = [
                {"filename": filename, "url_key": key}
                for key in batch["url_key"].to_pylist()
                for filename in filenames[
                    bisect_left(last_keys, key) : bisect_right(first_keys, key)
                ]
            ]
            if routed:
                yield pa.RecordBatch.from_pylist(routed)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_by_file = groupby(iter_rows(batches), itemgetter("filename"))
        matches = (
            capture
            for _, rows in rows_by_file
            for capture in _search_file(folder, rows)
        )
        while chunk := list(islice(matches, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, _CAPTURE_ARROW_SCHEMA)

    lookup_keys = (
        keys.select("url_key")
        .distinct()
        .mapInArrow(route_keys, "filename string, url_key string")
    )
    combined = directory.unionByName(lookup_keys, allowMissingColumns=True).repartition(
        "filename"
    )
    return combined.sortWithinPartitions("filename", "url_key", "offset").mapInArrow(
        search_partition, CAPTURE_SCHEMA
    )


def _search_file(folder: ArchiveFolder, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield the matching captures from one index file, reading each block at most once.

    `rows` must contain the file's sorted directory entries followed by its sorted lookup keys.
    """
    blocks, cached_block, lines = [], None, []
    for row in rows:
        if (key := row["url_key"]) is None:
            blocks.append(row)
            continue
        start = bisect_left(blocks, key, key=itemgetter("last_key"))
        for block in blocks[
            start : bisect_right(blocks, key, key=itemgetter("first_key"))
        ]:
            if block is not cached_block:
                (content,) = folder.read_ranges(
                    [itemgetter("filename", "offset", "length")(block)]
                )
                cached_block = block
                lines = content.decode().split("\n")[:-1]
            # Keys contain no characters below "!", so full lines sort in key order.
            for line in lines[
                bisect_left(lines, f"{key} ") : bisect_left(lines, f"{key}!")
            ]:
                yield {"url_key": key, **json.loads(line.split(" ", 2)[2])}
