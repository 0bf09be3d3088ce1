"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wakeline.runtime.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_allocated_paths: ContextVar[list[str]] = ContextVar("paths_given")
_scratch_dir_lock = threading.Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_scratch_root(spark).rstrip('/')}/wakeline-{app_id}/{prefix}-{uuid.uuid4().hex}"
    _allocated_paths.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, to truncate its lineage and get accurate size statistics."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tidy_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit. DataFrames backed by them must be consumed inside the block."""
    paths = []
    token = _allocated_paths.set(paths)
    try:
        yield
    finally:
        _allocated_paths.reset(token)
        for path in paths:
            Location(spark, path).remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    with _scratch_dir_lock:
        return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="wakeline-", ignore_cleanup_errors=True)
