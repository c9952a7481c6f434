"""The output overwrite policy shared by all jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rxlattice.sources import filesystem

logger = logging.getLogger(__name__)

# Name prefixes of Spark's data, marker and staging files.
_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging")


def should_skip_write(spark: SparkSession, path: str, overwrite: bool) -> bool:
    """Return whether to keep a completed output at ``path``, logging a warning if so."""
    should_skip = not overwrite and filesystem.is_output_complete(spark, path)
    if should_skip:
        logger.warning(
            "Keeping the existing output at %s; set overwrite to replace it", path
        )
    return should_skip


def check_no_input_overlap(
    spark: SparkSession, destination: str, inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if an output would replace an input or a file in an input directory."""
    target = next(filesystem.real_paths(spark, destination))
    is_file = filesystem.file_size(spark, destination) is not None
    for pattern in inputs:
        for path in filesystem.real_paths(spark, pattern):
            if f"{path}/".startswith(f"{target}/") or (
                is_file and target.startswith(f"{path}/")
            ):
                raise ValueError(
                    f"{destination} cannot be both an input and the output"
                )


def resolve_save_mode(spark: SparkSession, path: str) -> str:
    """Return the save mode for creating an output or replacing a completed or partial one.

    Raises ``FileExistsError`` if the directory contains non-Spark files, so that a mistyped path
    cannot cause data loss.
    """
    if not filesystem.exists(spark, path):
        return "errorifexists"
    if filesystem.file_size(spark, path) is None:
        names = filesystem.list_names(spark, path)
        unexpected = [
            name for name in names if not name.startswith(_SPARK_FILE_PREFIXES)
        ]
        if unexpected:
            raise FileExistsError(
                f"{path} is not an output folder: it holds {unexpected[0]!r}"
            )
    return "overwrite"


def write_parquet(df: DataFrame, path: str, *, overwrite: bool = False) -> DataFrame:
    """Write Parquet according to the overwrite policy and return the stored table."""
    spark = df.sparkSession
    if not should_skip_write(spark, path, overwrite):
        df.write.mode(resolve_save_mode(spark, path)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
