"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundmill.session import is_local, run_concurrently
from fundmill.sources.filesystem import staging_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_RUN_DIR_SETTING = "fundmill.run.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="fundmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Isolate the block's scratch files in a new directory, and delete it if the block succeeds.

    Results are lazy and may read scratch files, so they must be written or shown inside the block.
    """
    previous_run_dir = spark.conf.get(_RUN_DIR_SETTING, "")
    with staging_folder(spark, f"{get_checkpoint_dir(spark)}/run-") as run_dir:
        spark.conf.set(_RUN_DIR_SETTING, run_dir)
        try:
            yield
        finally:
            spark.conf.set(_RUN_DIR_SETTING, previous_run_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    scratch_dir = spark.conf.get(_RUN_DIR_SETTING, "") or get_checkpoint_dir(spark)
    return f"{scratch_dir}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the scratch directory and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for deciding whether to broadcast the result.
    """
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, "step"))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data once the block completes successfully."""
    spark = frame.sparkSession
    with staging_folder(spark, f"{get_checkpoint_dir(spark)}/step-") as staging_dir:
        yield _write_and_read(frame, f"{staging_dir}/rows")


def write_results(output_dir: str, **results: DataFrame) -> DataFrame:
    """Write each result to a new table at ``output_dir/<name>``, and return the first one read back."""
    write_actions = [
        partial(_write_and_read, frame, f"{output_dir}/{name}")
        for name, frame in results.items()
    ]
    return run_concurrently(next(iter(results.values())).sparkSession, *write_actions)[
        0
    ]


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
