"""Multi-member gzip files that tasks write once and later read by byte range."""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyarrow.fs import FileSystem

_GZIP_WBITS = 31


@dataclass(frozen=True)
class ArchiveFolder:
    """A directory on an Arrow file system that is accessible to all executors."""

    filesystem: FileSystem
    path: str
    compression_level: int = 1

    def read_ranges(self, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
        """Yield the decompressed member at each (file name, offset, length), verifying its CRC."""
        for file_name, file_ranges in groupby(ranges, itemgetter(0)):
            with self.filesystem.open_input_file(f"{self.path}/{file_name}") as file:
                for _, offset, length in file_ranges:
                    yield zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


class MemberWriter:
    """Writes gzip members to a unique temporary file, renamed to its content hash on success.

    A failed task leaves only an `.open` file. A retry produces either an identical file or one with
    a different name, so it can't invalidate the offsets reported by the first attempt.
    """

    def __init__(self, folder: ArchiveFolder, suffix: str):
        self.folder, self.suffix = folder, suffix
        self.size = 0
        self.name = None
        self._digest = hashlib.sha1()
        self._draft = f"{folder.path}/{uuid.uuid4().hex}.open"

    def __enter__(self) -> "MemberWriter":
        self.folder.filesystem.create_dir(self.folder.path)
        self._file = self.folder.filesystem.open_output_stream(
            self._draft, None, 1 << 20
        )
        return self

    def add(self, content: bytes) -> tuple[int, int]:
        """Append `content` as one gzip member and return the member's offset and length."""
        member = zlib.compress(content, self.folder.compression_level, _GZIP_WBITS)
        self._file.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def __exit__(self, exc_type, *_) -> None:
        self._file.close()
        if exc_type is None:
            self.name = self._digest.hexdigest() + self.suffix
            self.folder.filesystem.move(self._draft, f"{self.folder.path}/{self.name}")
