"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_single_machine
from tillhouse.storage.files import Folder

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_FINISHED_MARKER = "_tillhouse_finished"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A session on a single machine may leave the setting out, and gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None)
            if not checkpoint_dir and not is_single_machine(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillhouse-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def mark_scratch_finished(spark: SparkSession) -> None:
    """Mark this application's results as delivered and its scratch directory as safe to delete."""
    if path := spark.sparkContext.getCheckpointDir():
        (Folder(spark, path) / _FINISHED_MARKER).create()


def list_finished_scratch_folders(spark: SparkSession) -> list[str]:
    """List other applications' finished scratch directories, for a retention job to expire."""
    if not (checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_CONF, None)):
        return []
    shared_root = Folder(spark, checkpoint_dir)
    app_root = Folder(spark, get_scratch_root(spark))
    folders = (shared_root / name for name in shared_root.names())
    return [
        folder.path
        for folder in folders
        if folder.path != app_root.path and folder.has(_FINISHED_MARKER)
    ]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory to avoid recomputing a reused result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for iteration state or an intermediate step of a long job.

    Unlike ``checkpoint``, this replaces the plan's size estimate with the actual size. Every join
    multiplies the estimate, and after a dozen iterations it has so many digits that planning
    stalls. Shuffle cleanup is enabled because the upstream shuffle files are no longer needed.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only the thread that enabled it disables it."""
    with _scratch_root_lock:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _scratch_root_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
