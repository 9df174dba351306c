"""Spark session configuration, shared scratch space and concurrent actions."""

import os
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from codemill.storage import TemporaryFolder

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Environment variable that sets the scratch directory for local sessions without a checkpoint directory.
LOCAL_SCRATCH = "CODEMILL_LOCAL_SCRATCH"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the full plan description after every stage, which is slow for 47-column tables.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A release generates more classes than the default cache size of 100, so many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. Jobs also run on any session with a checkpoint directory.

    Local sessions default to one shuffle partition per core and use the system temp directory for scratch space.
    """
    builder = SparkSession.builder.appName("codemill").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        os.environ.setdefault(LOCAL_SCRATCH, tempfile.gettempdir())
        if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
            spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared checkpoint directory. It is deleted when the application exits."""
    return str(TemporaryFolder(spark, _get_checkpoint_root(spark), purpose))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _materialize(
        rows.sparkSession, rows, create_scratch_dir(rows.sparkSession, "checkpoint")
    )


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Checkpoint a DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy bound to ``spark`` and delete it when the context exits.

    Use this instead of ``checkpoint`` in jobs that run indefinitely.
    """
    with TemporaryFolder(spark, _get_checkpoint_root(spark), "copy") as directory:
        yield _materialize(spark, rows, directory)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _materialize(spark: SparkSession, rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return spark.read.schema(rows.schema).parquet(f"{directory}/rows")


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root and _is_local(spark):
        root = os.environ.get(LOCAL_SCRATCH)
    if not root:
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return root


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
