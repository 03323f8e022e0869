"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results and the steps of iterative jobs are materialized to storage instead of cached.
This protects them from executor loss, truncates their lineage, and lets Spark plan downstream
joins from their actual size instead of an estimate.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.files import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_roots: dict[str, ManagedFolder] = {}
_roots_lock = threading.Lock()
_scratch_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)

# Per-session stack of the original cleanup setting, with one entry per active override.
_cleanups: dict[SparkSession, list[str]] = {}
_cleanups_lock = threading.Lock()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new scratch folder accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    with _roots_lock:
        if app_id not in _roots:
            _roots[app_id] = ManagedFolder(
                Location(spark, _get_shared_folder(spark)), "reelrank"
            )
        return ManagedFolder(_scratch_scope.get() or _roots[app_id], purpose)


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[ManagedFolder]:
    """Place scratch tables created in this context under one folder so they can be deleted together."""
    token = _scratch_scope.set(create_scratch_folder(spark, purpose))
    try:
        yield _scratch_scope.get()
    finally:
        _scratch_scope.reset(token)


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back."""
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "table"), partition_by, options
    )


def materialize_step(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate shuffle files and scratch tables."""
    folder = create_scratch_folder(spark, "table")
    with short_lived_work(spark):
        return _write_and_reload(compute(), folder)


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files and scratch tables created in this context. They must not be read after exit."""
    with short_lived_shuffles(spark), scratch_scope(spark, "work") as folder:
        yield
    folder.discard()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files after each action in this context.

    Otherwise they remain until the driver runs garbage collection, and accumulate in long-running jobs.
    """
    with _cleanups_lock:
        saved_settings = _cleanups.setdefault(spark, [])
        saved_settings.append(
            saved_settings[0]
            if saved_settings
            else spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanups_lock:
            original = saved_settings.pop()
            if not saved_settings:
                del _cleanups[spark]
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables, invalidating any DataFrames that read them."""
    with _roots_lock:
        root = _roots.pop(spark.sparkContext.applicationId, None)
    if root:
        root.discard()


def _write_and_reload(
    rows: DataFrame,
    folder: ManagedFolder,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(folder.path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
