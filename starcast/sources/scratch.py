"""Scratch storage for intermediate results in the shared ``spark.checkpoint.dir`` folder.

Nothing is stored on executors, so completed steps survive executor loss. Each run uses its own
uniquely named subfolder, and cleanup is limited to that subfolder.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.sources.filesystem import get_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="starcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_run_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/starcast-{uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str, *, scoped: bool = True) -> str:
    """Return a unique path, deleted when the application or, if ``scoped``, the current scope exits."""
    parent = (scoped and _scope_folder.get()) or _get_run_folder(
        spark, get_checkpoint_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose staged data is deleted on exit."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def stage(
    rows: DataFrame, spark: SparkSession | None = None, *, scoped: bool = True
) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame that reads the copy.

    This truncates lineage and gives the optimizer accurate size statistics. A staged table is
    broadcast in a join only if it is actually small. Otherwise Spark uses a plain shuffle join,
    whose skewed partitions adaptive query execution can split.

    Pass ``spark`` to read it in another session. With ``scoped=False``, it outlives scratch scopes.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "stage", scoped=scoped)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_with_metrics(
    rows: DataFrame, /, *, keep: Column | str = "true", **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage the rows that match ``keep``, computing ``metrics`` over all rows in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        stage(rows.observe(observation, *metric_columns).filter(keep)),
        observation.get,
    )


class RollingCheckpoint:
    """Checkpoints for iterative state. Each truncates lineage and replaces the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, None

    def replace(self, rdd: RDD) -> RDD:
        """Checkpoint and reload an RDD of large records. It may depend on the previous checkpoint."""
        folder = new_scratch_path(self._spark, "state")
        rdd.saveAsPickleFile(folder, batchSize=1)
        if self._folder:
            fs, hadoop_path = get_fs_and_path(self._spark, self._folder)
            fs.delete(hadoop_path, True)
        self._folder = folder
        return self._spark.sparkContext.pickleFile(folder, 1).coalesce(
            rdd.getNumPartitions()
        )
