"""Shared scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from genoledger.storage.filesystem import FileSystem, escape_glob, generate_unique_name

log = logging.getLogger(__name__)

_CONCURRENT_ACTIONS = 8

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if configured_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="genoledger-")
        )
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def make_output_path(spark: SparkSession, job_name: str) -> str:
    """Generate a unique path in the shared directory for a job with no configured output path."""
    folder = f"{get_shared_folder(spark)}/{generate_unique_name(job_name)}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and truncate the DataFrame's lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, Callable[[], list]]:
    """Observe aggregate ``metrics`` on ``rows`` without running an extra job.

    Return the observed DataFrame and a function that retrieves the metric values after it has been written.
    """
    observation = Observation()
    names = [f"metric_{i}" for i in range(len(metrics))]
    observed_df = rows.observe(
        observation, *(metric.alias(name) for metric, name in zip(metrics, names))
    )
    return observed_df, lambda: list(map(observation.get.__getitem__, names))


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Return a :func:`checkpoint` of ``rows`` and the aggregate metrics collected while writing it."""
    observed_df, get_metrics = measured(rows, *metrics)
    return checkpoint(observed_df), get_metrics()


def write_scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet to allow column and partition pruning."""
    spark = rows.sparkSession
    shared_dir = get_shared_folder(spark)
    path = (
        FileSystem(spark, shared_dir).session_folder(
            _scratch_scope.get() or shared_dir, "scratch"
        )
        + "/rows"
    )
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created by this thread within the block on exit, rather than at application shutdown."""
    shared_dir = get_shared_folder(spark)
    with FileSystem(spark, shared_dir).staging_folder(shared_dir) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions asynchronously so they can use idle task slots.

    On exit, wait for all actions and re-raise the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
