"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.locations import Location, ManagedLocation

_scoped_step_dirs: ContextVar[list[ManagedLocation] | None] = ContextVar(
    "steps", default=None
)


def create_work_dir(spark: SparkSession, purpose: str) -> ManagedLocation:
    """Create a directory that all executors can access, deleted on application exit.

    It is created under ``spark.checkpoint.dir``. That setting is optional only in local mode,
    where it falls back to the system temp directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    work_dir = Location(spark, base_dir).new_child(f"tieout-{purpose}")
    work_dir.create_until_exit()
    return work_dir


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that reuse doesn't recompute it.

    The Parquet copy also gives downstream steps column pruning and accurate size statistics for
    broadcast decisions. ``compression`` overrides the session's codec.
    """
    spark = rows.sparkSession
    path = allocate_step_dir(spark).path
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def allocate_step_dir(spark: SparkSession) -> Location:
    """Return a step output path that doesn't exist yet and is cleaned up by ``scratch_scope``."""
    step_dir = create_work_dir(spark, "step")
    if (step_dirs := _scoped_step_dirs.get()) is not None:
        step_dirs.append(step_dir)
    return step_dir / "rows"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs don't exhaust storage.

    The block must write out its results, as DataFrames built in it can't be read afterwards.
    """
    step_dirs: list[ManagedLocation] = []
    token = _scoped_step_dirs.set(step_dirs)
    try:
        yield
    finally:
        _scoped_step_dirs.reset(token)
        for step_dir in step_dirs:
            step_dir.remove()
