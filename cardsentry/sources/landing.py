"""The landing zone for the branches' daily files, backed by a folder or a table of files."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Self

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    split,
    substring_index,
    try_to_date,
    when,
    xxhash64,
)

from cardsentry.session import materialize, new_scratch_folder
from cardsentry.sources.files import BLOCK_BYTES, Folder, spread

# File name prefix and suffix for each feed.
FEED_NAMES = {
    "transactions": ("transactions_", ".txt"),
    "terminals": ("terminals_", ".xlsx"),
    "blacklist": ("passport_b", ".xlsx"),
}
ARCHIVE_SUFFIX = ".backup"

_SOURCE_FILE_COLUMNS = ["file_path", "file_date"]


def filter_feed_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose `file_path` matches a feed, and add `feed` and `file_date`.

    The date is parsed from the DDMMYYYY after the name's last underscore, and is null if invalid.
    """
    name = substring_index("file_path", "/", -1)
    feed = coalesce(
        *(
            when(name.startswith(prefix) & name.endswith(suffix), feed)
            for feed, (prefix, suffix) in FEED_NAMES.items()
        )
    )
    date_str = regexp_extract(name, r"_(\d{4}(?!0000)\d{4})\.(txt|xlsx)\z", 1)
    parsed = files.withColumns(
        {"feed": feed, "file_date": try_to_date(date_str, "ddMMyyyy")}
    )
    return parsed.where("feed IS NOT NULL")


@dataclass(frozen=True)
class Landing(ABC):
    """A fixed set of feed files; `files` has file_path, feed, file_date and size_bytes."""

    files: DataFrame

    def where(self, condition: Column | str) -> Self:
        """Return a copy with only the files that match `condition`."""
        return replace(self, files=self.files.where(condition))

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return file_path, file_date and `content` for each file, distributed across tasks."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return file_path, file_date, `line_no` and `line` for each non-empty line."""


@dataclass(frozen=True)
class LandingTable(Landing):
    """Files delivered as the rows of a table, with their bytes in `content`."""

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        return cls(
            filter_feed_files(files).withColumn(
                "size_bytes", length("content").cast("long")
            )
        )

    def contents(self) -> DataFrame:
        return spread(self.files.select(*_SOURCE_FILE_COLUMNS, "content"))

    def lines(self) -> DataFrame:
        # A binary value isn't splittable, so rebalance to distribute a large file's lines.
        return _split_lines(self.contents().withColumn("first_line", lit(1))).hint(
            "rebalance"
        )


@dataclass(frozen=True)
class LandingFolder(Landing):
    """Files in a folder and all its subfolders."""

    folder: Folder
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, filesystem: FileSystem | None = None
    ) -> Self:
        """Snapshot the folder listing. Files that arrive later are neither read nor archived."""
        folder = Folder(spark, path, filesystem)
        return cls(materialize(filter_feed_files(folder.listing())), folder)

    def contents(self) -> DataFrame:
        return self.folder.contents(self.files, _SOURCE_FILE_COLUMNS)

    def lines(self) -> DataFrame:
        return _split_lines(
            self.folder.text_blocks(self.files, _SOURCE_FILE_COLUMNS, self.block_bytes)
        )

    def fingerprint(self) -> str:
        """Return a hash of the listing that changes when a file is added, removed or rewritten."""
        digest = bit_xor(xxhash64("file_path", "size_bytes", "modified_s"))
        return self.files.agg(F.hex(coalesce(digest, lit(0)))).first()[0]

    def archive(self, path: str) -> int:
        """Archive the files to `path` so later runs skip them, and return the number moved."""
        archive = Folder(self.folder.spark, path, self.folder.filesystem)
        if self.folder.contains(archive):
            raise ValueError(
                f"the archive {archive.path} must lie outside the landing folder"
            )
        return self.folder.move(self.files, archive, ARCHIVE_SUFFIX)


def unpack_files(files: DataFrame) -> str:
    """Write a table of files to a new folder in shared scratch space and return its path."""
    path = new_scratch_folder(files.sparkSession)
    Folder(files.sparkSession, path).write(files)
    return path


def _split_lines(blocks: DataFrame) -> DataFrame:
    text = make_valid_utf8(col("content").cast("string"))
    lines = posexplode(split(text, "\r?\n")).alias("offset", "line")
    return (
        blocks.select(*_SOURCE_FILE_COLUMNS, "first_line", lines)
        .where("line <> ''")
        .selectExpr(
            *_SOURCE_FILE_COLUMNS,
            "CAST(first_line + offset AS BIGINT) AS line_no",
            "line",
        )
    )
