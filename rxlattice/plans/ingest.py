"""Jobs that merge and clean raw publication files into CSV directories.

Both jobs are skipped if a complete output already exists, unless ``overwrite`` is set.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from rxlattice import schemas
from rxlattice.functions.columns import quoted_col
from rxlattice.operators.cleaning import CleaningSpec, clean_table
from rxlattice.sources.csv_files import read_csv, read_numbered_csv, write_csv
from rxlattice.sources.merging import Source, merge_sources
from rxlattice.sources.outputs import check_no_input_overlap, should_skip_write

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Cleaning job metrics: the number of rows written and of dates that could not be parsed."""

    n_rows: int
    n_unreadable_dates: int


def run_cleaning_job(
    spark: SparkSession,
    source: str,
    destination: str,
    spec: CleaningSpec,
    *,
    schema: str | None = None,
    overwrite: bool = False,
) -> CleaningReport | None:
    """Clean the CSV at ``source`` using ``spec``. Return a report, or ``None`` if skipped.

    ``schema`` declares input column types; undeclared columns are read as strings.
    """
    check_no_input_overlap(spark, destination, [source])
    if should_skip_write(spark, destination, overwrite):
        return None
    cleaned = clean_table(read_numbered_csv(spark, source, schema), spec)

    date_columns = [
        quoted_col(spec.rename.get(name, name)) for name in spec.date_columns
    ]
    n_null_dates = sum((count_if(column.isNull()) for column in date_columns), lit(0))
    observation = Observation()
    metrics = count("*").alias("n_rows"), n_null_dates.alias("n_unreadable_dates")
    write_csv(cleaned.observe(observation, *metrics), destination, overwrite=True)

    report = CleaningReport(**observation.get)
    if report.n_unreadable_dates:
        logger.warning(
            "%d dates in %s were unreadable", report.n_unreadable_dates, source
        )
    return report


def run_merge_job(
    spark: SparkSession,
    sources: Sequence[Source],
    destination: str,
    *,
    overwrite: bool = False,
) -> bool:
    """Union the sources into one CSV directory and return whether it was written.

    Unreadable sources and files are logged and skipped, but a failed write fails the job.
    """
    check_no_input_overlap(spark, destination, [source.path for source in sources])
    if should_skip_write(spark, destination, overwrite):
        return False
    return write_csv(merge_sources(spark, sources), destination, overwrite=True)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of the merge job."""
    return read_csv(spark, path, schemas.MERGED_ARTICLE_SCHEMA)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned publications, parsing dates and keeping ids as strings."""
    return read_numbered_csv(spark, path, schemas.CLEANED_PUBLICATION_SCHEMA)
