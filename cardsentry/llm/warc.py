"""Write and index web archives from Spark tasks, and read records back by byte range.

Archive layout:

    records/*.warc.gz    one gzip member per WARC record
    index/*.cdxj.gz      sorted captures, in compressed blocks
    directory/           key range of each index block, as Parquet

Spark commits `directory/` last, so archive creation is atomic and files left by failed attempts
are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardsentry.llm.archive_files import ArchiveFolder, MemberWriter
from cardsentry.llm.capture_index import (
    DIRECTORY_SCHEMA,
    iter_rows,
    search_index,
    url_key,
    write_index,
)
from cardsentry.llm.warc_records import RESPONSE, build_page_record, parse_record
from cardsentry.operators.joins import lookup
from cardsentry.session import materialize, get_shuffle_partitions
from cardsentry.sources import paths

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Size of the byte ranges used to partition reads, and the approximate size of each output batch.
_RANGE_BYTES = 1 << 20
# Limits memory use, since captures are buffered until their file's name is known.
_RECORDS_PER_FILE = 100_000


@dataclass(frozen=True)
class WebArchive:
    """A web archive stored in `folder`, which must be accessible from all executors.

    Tasks open files through Arrow. Pass `filesystem` if the storage needs credentials or an
    endpoint that cannot be inferred from its URI.
    """

    spark: SparkSession
    folder: str
    filesystem: FileSystem | None = None

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
    ) -> None:
        """Create the archive with one record per (`page_id`, `url`, `html`) row.

        The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
        `min_revisit_bytes` are deduplicated: the pages with the highest ID store the payload and
        the rest become revisit records. Null IDs sort lowest. Null URLs and duplicate rows are
        kept. `captured_at` is in UTC.
        """
        if paths.exists(self.spark, f"{self.folder}/directory"):
            raise FileExistsError(f"{self.folder} already holds an archive")
        records_folder = self._part("records")
        warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = iter_rows(batches)
            for first_row in rows:
                captures = []
                with MemberWriter(records_folder, ".warc.gz") as writer:
                    for page in chain([first_row], rows):
                        captures.append(
                            (
                                page["url"],
                                *writer.add(build_page_record(page, warc_date)),
                            )
                        )
                        if (
                            writer.size >= file_bytes
                            or len(captures) == _RECORDS_PER_FILE
                        ):
                            break
                urls, offsets, lengths = map(list, zip(*captures))
                columns = [
                    pa.array(urls, pa.string()),
                    [writer.name] * len(urls),
                    offsets,
                    lengths,
                ]
                yield pa.record_batch(columns, ["url", "filename", "offset", "length"])

        schema = "url string, filename string, offset bigint, length bigint"
        captures = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
            write_files, schema
        )
        captures = materialize(
            captures.select(url_key(col("url")).alias("url_key"), "*")
        )
        timestamp = captured_at.strftime("%Y%m%d%H%M%S")
        directory = write_index(captures, self._part("index"), timestamp, block_lines)
        directory.write.parquet(f"{self.folder}/directory")

    def locate(self, urls: DataFrame) -> DataFrame:
        """Return the file and byte range of every capture matching the `url` column by URL key."""
        directory = self.spark.read.schema(DIRECTORY_SCHEMA).parquet(
            f"{self.folder}/directory"
        )
        keys = urls.select(url_key(col("url")).alias("url_key"))
        return search_index(directory, self._part("index"), keys)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Read each record found by `locate` once.

        Returns `page_id`, `url`, `record_type`, `refers_to`, the full payload's `payload_bytes` and
        hex SHA-1 `payload_digest`, and, for response records, the verified `payload`.
        """
        records_folder = self._part("records")

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_urls, *location_columns = (
                    column.to_pylist() for column in batch.columns
                )
                rows, buffered_bytes = [], 0
                for record, url in zip(
                    records_folder.read_ranges(zip(*location_columns)), batch_urls
                ):
                    rows.append({"url": url, **parse_record(record)})
                    if (buffered_bytes := buffered_bytes + len(record)) >= _RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

        locations = self.locate(urls).select("url", "filename", "offset", "length")
        range_id = expr(f"offset DIV {_RANGE_BYTES}")
        partitioned = locations.repartition(
            get_shuffle_partitions(self.spark), "filename", range_id
        )
        sorted_locations = partitioned.sortWithinPartitions("filename", "offset")
        return sorted_locations.mapInArrow(
            read_records, from_arrow_schema(_RECORD_SCHEMA)
        )

    def _part(self, name: str) -> ArchiveFolder:
        return ArchiveFolder(
            *paths.resolve_arrow_path(
                self.spark, f"{self.folder}/{name}", self.filesystem
            )
        )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` from its response record, or null if that was not fetched."""
    responses = records.where(col("record_type") == RESPONSE).dropDuplicates(
        ["payload_digest"]
    )
    payloads = responses.select("payload_digest", "payload")
    return lookup(records.drop("payload"), payloads, "payload_digest", "left")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with `payload`, `digest` and, for revisits, the `original` page."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha1("payload"))
    page_ref = struct("page_id", "url")
    duplicates = pages.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = duplicates.agg(
        F.max(page_ref).alias("original"), count("*").alias("copies")
    )
    duplicates = materialize(duplicates.where("copies > 1").drop("copies"))
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    joined = lookup(pages, duplicates, "digest", "left")
    return joined.withColumn("original", when(is_revisit, col("original")))
