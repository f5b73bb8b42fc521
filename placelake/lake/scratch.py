"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from placelake.lake.folders import Folder
from placelake.lake.raw_content import read_parquet, get_write_options

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_folders", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` exits, or else on shutdown."""
    folder = (
        Folder(spark, _get_shared_root(spark))
        / f"placelake-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        folder.file_system.deleteOnExit(folder.path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in a long-running stream."""
    tracked_folders: list[Folder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.file_system.delete(folder.path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read them back, truncating the lineage and giving the planner their actual size."""
    return store_in(create_scratch_folder(rows.sparkSession, "rows"), rows)


def store_in(folder: Folder, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an empty scratch folder and read them back using the folder's session."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        **get_write_options(rows.schema),
    }
    rows.write.mode("append").options(**options).parquet(folder.uri)
    return read_parquet(folder.spark, rows.schema, folder.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of the block. Lost cache blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_get_local_root().name).as_uri()


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch root for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="placelake-", ignore_cleanup_errors=True)
