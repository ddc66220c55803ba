"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.folder import Folder

# Hadoop's _SUCCESS markers are never read: a write is considered complete once the call returns.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_roots_by_application: dict[str, str] = {}
_roots_lock = Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors.

    It is cleaned up when the innermost `scratch_scope` exits, or on application exit if unscoped.
    """
    return f"{_scope.get() or _application_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables created inside the block when it exits."""
    with Folder(spark, _application_root(spark)).passing_child("scope") as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, using `spark` if given.

    The result survives executor loss. Spark also knows its actual size, so a join broadcasts
    it only if it is below `spark.sql.autoBroadcastJoinThreshold`. Otherwise both sides are
    plain shuffles, which lets adaptive query execution split skewed partitions.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(spark, df, scratch_path(spark, "step"))


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `job` and clean up its intermediate scratch tables."""
    path = scratch_path(spark, "outcome")
    with scratch_scope(spark):
        return _write_and_read_back(spark, job(), path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _application_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _roots_lock:
        if app_id not in _roots_by_application:
            checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
            _roots_by_application[app_id] = checkpoint_folder.temporary_child(
                "offerlake"
            )
    return _roots_by_application[app_id]
