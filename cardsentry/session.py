"""Spark session settings, shared scratch space and small helpers for running jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.cardsentry.taskRows"
DEFAULT_TASK_ROWS = 500_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The four history loads, and all micro-batches of a stream, generate largely the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying `settings` on top of the project defaults."""
    builder = SparkSession.builder.appName("cardsentry")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return a partition count that meets `get_rows_per_task`, or None if the default suffices.

    Spark never exceeds `spark.sql.shuffle.partitions`, and AQE coalesces partitions by compressed
    size down to one per core, so task size would otherwise grow with the input.
    """
    n_required = math.ceil(n_rows / get_rows_per_task(spark))
    n_configured = get_shuffle_partitions(spark)
    if n_required <= min(n_configured, spark.sparkContext.defaultParallelism):
        return None
    return math.ceil(n_required / n_configured) * n_configured


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def new_scratch_folder(spark: SparkSession) -> str:
    """Name a new folder below the shared folder that the cluster sets in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.mkdtemp(prefix="cardsentry-")
        spark.sparkContext.setCheckpointDir(base_dir)
    return f"{base_dir.rstrip('/')}/cardsentry-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache `frames` for reuse across actions within the context. Lost blocks are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Run `job` for each item concurrently, so that small independent jobs share the cluster.

    With one thread, the jobs run sequentially and stop at the first failure.
    """
    if threads == 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
