"""Path utilities that use the session's Hadoop configuration, exactly as Spark's readers do."""

import re
from urllib.parse import quote, unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly inside `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Join the names in the JVM to avoid one Py4J call per entry.
    jvm = spark.sparkContext._jvm
    entries = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    joined_paths = jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, which resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(
    spark: SparkSession, path: str, filesystem: FileSystem | None = None
) -> tuple[FileSystem, str]:
    """Return the Arrow file system that tasks use to access `path`, and the path within it.

    Arrow ignores `spark.hadoop.*` settings. Pass `filesystem` if the store needs credentials or an
    endpoint that can't be inferred from the URI or the environment.
    """
    uri = re.sub(r"^s3[an]:", "s3:", quote(qualify_path(spark, path), safe="/:@"))
    if filesystem is None:
        return FileSystem.from_uri(uri)
    parsed = urlsplit(uri)
    # On object stores, Arrow's paths start with the bucket or container.
    bucket = (
        ""
        if parsed.scheme in ("file", "hdfs", "viewfs")
        else parsed.netloc.split("@")[0]
    )
    return filesystem, unquote(bucket + parsed.path)
