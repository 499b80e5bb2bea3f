"""List, read, write and move files inside Spark tasks.

Spark's built-in file sources skip empty files and folders that start with `_` or `.`, and they
can't number lines or move a file. Every file in a landing folder must be accounted for, so the
listing is a DataFrame and each task opens the files in its partition through Arrow.
"""

import hashlib
import itertools
import posixpath
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, lit, sequence, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsentry.session import is_local, get_shuffle_partitions
from cardsentry.sources import paths

BLOCK_BYTES = 32 * 1024 * 1024


def for_each_file(
    files: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    return_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call `func` with each row's `input_cols` and return the yielded rows as a DataFrame.

    The result has the input row's `keep` columns, followed by the columns in `return_ddl`.
    """
    return_schema = StructType.fromDDL(return_ddl)
    schema = StructType([files.schema[name] for name in keep] + return_schema.fields)
    arrow_types = to_arrow_schema(return_schema).types

    def map_batches(batches):
        for batch in batches:
            for row_index in range(batch.num_rows):
                rows = list(
                    func(*(batch[name][row_index].as_py() for name in input_cols))
                )
                if rows:
                    passthrough = [
                        pa.repeat(batch[name][row_index], len(rows)) for name in keep
                    ]
                    outputs = [
                        pa.array(col, dtype)
                        for col, dtype in zip(zip(*rows), arrow_types)
                    ]
                    yield pa.record_batch(passthrough + outputs, names=schema.names)

    return files.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        map_batches, schema
    )


def spread(files: DataFrame) -> DataFrame:
    """Repartition rows evenly: they are few and small, but each is expensive to process."""
    spark = files.sparkSession
    # A cluster may still be scaling up, so its current core count is unreliable.
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_shuffle_partitions(spark)
    )
    return files.repartition(num_partitions)


class Folder:
    """A folder on any file system that all executors can access. Paths are relative to it.

    Arrow ignores `spark.hadoop.*` settings. Pass a `filesystem` if the store needs them.
    """

    def __init__(
        self, spark: SparkSession, path: str, filesystem: fs.FileSystem | None = None
    ):
        self.spark, self.filesystem = spark, filesystem
        self.path = paths.qualify_path(spark, path)
        filesystem, root = paths.resolve_arrow_path(spark, path, filesystem)
        self._tree = fs.SubTreeFileSystem(root, filesystem)

    def contains(self, other: "Folder") -> bool:
        """Return whether `other` is this folder or is nested under it."""
        return f"{other.path}/".startswith(f"{self.path}/")

    def relative(self, path: Column) -> Column:
        """Make a full path, as reported by Spark's file sources, relative to this folder."""
        return substr(path, lit(len(self.path) + 2))

    def listing(self) -> DataFrame:
        """List files recursively, in parallel by subfolder: file_path, size_bytes, modified_s."""
        root_df = self.spark.range(1, numPartitions=1).select(lit("").alias("path"))
        entries = for_each_file(
            root_df, partial(_list_entries, self._tree), ["path"], "path string"
        )
        return_ddl = "file_path string, size_bytes long, modified_s long"
        return for_each_file(
            spread(entries), partial(_walk, self._tree), ["path"], return_ddl
        )

    def contents(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns of `files`, plus each file's bytes as `content`."""
        read = partial(_read_file, self._tree)
        return for_each_file(spread(files), read, ["file_path"], "content binary", keep)

    def digests(self, files: DataFrame) -> DataFrame:
        """Return `files` with each file's SHA-256 checksum added as `sha256`."""
        digest = partial(_digest, self._tree)
        return for_each_file(
            spread(files), digest, ["file_path"], "sha256 string", files.columns
        )

    def text_blocks(
        self, files: DataFrame, keep: Sequence[str], block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Read text files in line-aligned blocks, so that a large file is split across tasks.

        Returns the `keep` columns, the block's bytes as `content` and its starting line number as
        `first_line`. Line numbering costs an extra pass, but only over multi-block files.
        """
        last_byte = greatest(F.col("size_bytes") - 1, lit(0))
        offsets = sequence(
            lit(0).cast("long"), last_byte, lit(block_bytes).cast("long")
        )
        blocks = files.withColumn("start", explode(offsets))
        block_key = ["file_path", "start"]

        count = partial(_count_lines_before, self._tree, block_bytes)
        later_blocks = spread(blocks.where("start > 0"))
        line_counts = for_each_file(
            later_blocks, count, block_key, "lines long", blocks.columns
        )
        lines_before = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("start")
        )
        numbered = (
            blocks.where("start = 0")
            .withColumn("first_line", lit(1))
            .unionByName(
                line_counts.withColumn("first_line", lines_before + 1).drop("lines")
            )
        )
        read = partial(_read_block, self._tree, block_bytes)
        return for_each_file(
            spread(numbered), read, block_key, "content binary", [*keep, "first_line"]
        )

    def write(self, files: DataFrame) -> int:
        """Write each row's `content` to its `file_path` and return the number of files."""
        self._tree.base_fs.create_dir(self._tree.base_path)
        write = partial(_write, self._tree)
        return for_each_file(
            files, write, ["file_path", "content"], "path string"
        ).count()

    def move(self, files: DataFrame, target: "Folder", suffix: str) -> int:
        """Move `files` to the same paths plus `suffix` under `target` and return the number moved.

        Missing files are treated as already moved, so tasks and whole jobs are safe to retry. No
        file is overwritten: on a name collision, a number is inserted before the suffix.
        """
        if not self._tree.base_fs.equals(target._tree.base_fs):
            raise ValueError(
                f"{target.path} is not on the same file system as {self.path}"
            )
        move = partial(_move, self._tree, target._tree, suffix)
        return for_each_file(spread(files), move, ["file_path"], "path string").count()


def _list_entries(tree: fs.FileSystem, folder: str):
    for entry in tree.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        yield (entry.path,)


def _walk(tree: fs.FileSystem, path: str):
    entries = [tree.get_file_info(path)]
    if entries[0].type == fs.FileType.Directory:
        entries = tree.get_file_info(fs.FileSelector(path, recursive=True))
    return (
        (entry.path, entry.size, entry.mtime_ns // 10**9)
        for entry in entries
        if entry.is_file
    )


def _read_file(tree: fs.FileSystem, path: str):
    with tree.open_input_file(path) as file:
        yield (file.read(),)


def _digest(tree: fs.FileSystem, path: str):
    with tree.open_input_file(path) as file:
        yield (hashlib.file_digest(file, "sha256").hexdigest(),)


def _read_lines_in_range(tree: fs.FileSystem, path: str, start: int, end: int) -> bytes:
    with BufferedReader(tree.open_input_file(path)) as file:
        if start > 0:
            file.seek(start - 1)
            start += len(file.readline()) - 1
        content = file.read(max(end - start, 0))
        return (
            content
            if not content or content.endswith(b"\n")
            else content + file.readline()
        )


def _read_block(tree: fs.FileSystem, block_bytes: int, path: str, start: int):
    yield (_read_lines_in_range(tree, path, start, start + block_bytes),)


def _count_lines_before(tree: fs.FileSystem, block_bytes: int, path: str, start: int):
    yield (_read_lines_in_range(tree, path, start - block_bytes, start).count(b"\n"),)


def _make_parent(tree: fs.SubTreeFileSystem, path: str) -> None:
    tree.base_fs.create_dir(posixpath.dirname(tree.base_path + path))


def _write(tree: fs.SubTreeFileSystem, path: str, content: bytes):
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"not a plain relative path: {path!r}")
    _make_parent(tree, path)
    with tree.open_output_stream(path, compression=None) as file:
        file.write(content)
    yield (path,)


def _move(
    source: fs.SubTreeFileSystem, target: fs.SubTreeFileSystem, suffix: str, path: str
):
    if not source.get_file_info(path).is_file:
        return
    names = itertools.chain(
        [path + suffix], (f"{path}.{n}{suffix}" for n in itertools.count(2))
    )
    dest = next(
        name
        for name in names
        if target.get_file_info(name).type == fs.FileType.NotFound
    )
    _make_parent(target, dest)
    source.base_fs.move(source.base_path + path, target.base_path + dest)
    yield (dest,)
