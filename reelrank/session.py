"""SparkSession setup, plus partitioning and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Keep streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let streaming queries reuse generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum tasks per stage for block matrix operations; extra blocks run sequentially within tasks.
MAX_BLOCK_TASKS = 50_000

SCANNED_BYTES_PER_TASK = 32 * 2**20


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Results never depend on these settings."""
    builder = SparkSession.builder.appName("reelrank")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_for_fanout(
    df: DataFrame, *keys: str, task_bytes: int | None = None
) -> DataFrame:
    """Repartition across all cores, by key or round-robin, before a fan-out step.

    Adaptive query execution (AQE) sizes partitions by input bytes and would coalesce these into very
    few. It cannot split them either, so the partition count scales with the source file size. Steps
    that hold all their rows in memory should pass a smaller ``task_bytes`` (source bytes per task).
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    partitions_by_size = min(
        _get_input_bytes(df) // (task_bytes or SCANNED_BYTES_PER_TASK), MAX_BLOCK_TASKS
    )
    return df.repartition(
        max(get_parallelism(spark), shuffle_partitions, partitions_by_size), *keys
    )


def group_by_block(df: DataFrame, n_blocks: int, column: str = "block") -> GroupedData:
    """Group rows by a zero-based block id, with one partition per block.

    Hash partitioning would cause collisions between blocks, and AQE would coalesce them by byte
    size, which is a poor proxy for their compute cost.
    """
    return df.repartitionById(min(n_blocks, MAX_BLOCK_TASKS), column).groupBy(column)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_input_bytes(df: DataFrame) -> int:
    """Return the total size of a plan's source files. Unlike Spark's join estimates, this is exact."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    sizes = (scan.relation().sizeInBytes() for scan in scans)
    # Connectors report Long.MaxValue when the size is unknown.
    return sum(size for size in sizes if size < 2**63 - 1)
