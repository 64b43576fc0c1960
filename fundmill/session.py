"""Spark session setup and helpers for partitioning, concurrency and caching."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundmill.sources.filesystem import get_size_bytes

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Prices expand to about 50x their on-disk size in a task that sorts and groups them several times.
STORED_BYTES_PER_TASK = 4 << 20

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs start with the same stages. These two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Prices compress so well that even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}
# On a single machine, more tasks than this only add overhead.
_LOCAL_TASKS_PER_CORE = 2
_FILE_SAMPLE_SIZE = 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("fundmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _default_partition_count(spark: SparkSession) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if is_local(spark):
        shuffle_partitions = min(shuffle_partitions, _LOCAL_TASKS_PER_CORE * n_cores)
    return max(shuffle_partitions, n_cores)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a CPU-bound step.

    An explicit partition count prevents adaptive execution from coalescing small partitions.
    """
    return df.repartition(_default_partition_count(df.sparkSession), *keys)


def estimate_partition_count(df: DataFrame, expansion_factor: int = 1) -> int:
    """Estimate a partition count that bounds the bytes per task, from input file size times ``expansion_factor``.

    If ``df`` has many input files, their total size is estimated from a sample.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sample_sizes = [
        get_size_bytes(spark, unquote(file))
        for file in files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    ]
    n_bytes = sum(sample_sizes) * len(files) // max(len(sample_sizes), 1)
    return max(
        _default_partition_count(spark),
        n_bytes * expansion_factor // STORED_BYTES_PER_TASK + 1,
    )


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    Adaptive execution sizes partitions by compressed bytes and ignores downstream sorts and aggregations.
    """
    return df.repartition(estimate_partition_count(df), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
