"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from schemewatch.storage.files import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="schemewatch-")
            )
    return configured_dir or context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder for a job step and delete it on exit."""
    folder = new_scratch_path(spark, prefix)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
