"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from rxlattice.session import defaults
from rxlattice.sources import filesystem

Store = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are never reread once a table is materialized, so delete them to free local disk.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxlattice-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the checkpoint folder that is deleted on application exit."""
    folder = _unique_scratch_path(spark, prefix)
    filesystem.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to shared storage as Parquet.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size
    statistics, so the result is broadcast in joins if and only if it is small.
    """
    return _materialize_to_parquet(df, create_scratch_folder(df.sparkSession, "step"))


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with ExitStack() as cleanup_stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            folder = _unique_scratch_path(df.sparkSession, "step")
            cleanup_stack.callback(
                filesystem.make_temporary_folder(df.sparkSession, folder)
            )
            return _materialize_to_parquet(df, folder)

        yield materialize_scoped


def _unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    with defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
