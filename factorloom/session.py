"""SparkSession defaults and concurrency helpers. The library also works with any other session."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Bars compress to a few bytes each, so even a small shuffle is worth spreading over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streams accept arbitrarily late data (no watermark), so their state may outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "factorloom",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage, whose data size understates its cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def map_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply `func` to the items in a thread pool, so independent Spark jobs use idle task slots."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results.

    All steps finish before the first failure is raised.
    """
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def in_background[R](spark: SparkSession, step: Callable[[], R]) -> Iterator[Future[R]]:
    """Run a step speculatively in a background thread, cancelling its remaining jobs on exit."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_with_job_tag() -> R:
        sc.addJobTag(job_tag)
        return step()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_with_job_tag))
        try:
            yield future
        finally:
            # Retry, because a cancellation issued between two of the step's jobs has no effect.
            while wait([future], timeout=0.05).not_done:
                sc.cancelJobsWithTag(job_tag)
