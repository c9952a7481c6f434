"""Load article sources by path and format, and union them by column name."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from rxlattice import schemas
from rxlattice.functions.columns import quoted_col
from rxlattice.functions.text import null_if_missing
from rxlattice.operators.ordering import add_row_numbers
from rxlattice.scratch import materialize
from rxlattice.sources import deliveries
from rxlattice.sources.checked_csv import read_checked_csv
from rxlattice.sources.tables import empty_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """The location and format of an input source.

    Attributes:
        name: recorded as the ``origin`` of its records.
        path: a file, directory or glob on any filesystem Spark supports.
        file_format: ``csv``, ``json`` (one array of objects per file), ``parquet``, or
            ``deliveries`` for a Parquet table of delivered files. Case-insensitive.
    """

    name: str
    path: str
    file_format: str


def load_source(
    spark: SparkSession,
    source: Source,
    *,
    skip_errors: bool = False,
    further_columns: bool = True,
) -> DataFrame:
    """Load a source as flat string columns, with ``origin_no`` and ``record_no`` as sort keys.

    ``origin_no`` is the line or file number. A missing path, unknown format or rejected file
    raises an error; with ``skip_errors`` it is logged and contributes no rows. Disable
    ``further_columns`` to avoid the cost of discovering columns outside the article schema.
    """
    try:
        return _read_source(spark, source, skip_errors, further_columns)
    except (AnalysisException, ValueError) as error:
        if not skip_errors:
            raise
        logger.error("Skipping source %s (%s): %s", source.name, source.path, error)
        return empty_table(spark, schemas.MERGED_ARTICLE_SCHEMA).drop(
            "origin", "origin_rank"
        )


def merge_sources(
    spark: SparkSession, sources: Sequence[Source], *, further_columns: bool = True
) -> DataFrame:
    """Union all readable sources, keeping duplicates and filling missing columns with null.

    Sorting by ``origin_rank``, ``origin_no`` and ``record_no`` restores the input order.
    """
    source_dfs = (
        load_source(
            spark, source, skip_errors=True, further_columns=further_columns
        ).withColumns(
            {"origin": lit(source.name), "origin_rank": lit(rank).cast("bigint")}
        )
        for rank, source in enumerate(sources, start=1)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        source_dfs,
        empty_table(spark, schemas.MERGED_ARTICLE_SCHEMA),
    )


def flatten_to_text(df: DataFrame) -> DataFrame:
    """Flatten structs into string columns with dotted names; serialize arrays and maps as JSON."""

    def flatten_column(col: Column, name: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_column(
                    col[field.name], f"{name}.{field.name}", field.dataType
                )
        elif isinstance(data_type, (ArrayType, MapType)):
            yield to_json(col).alias(name)
        else:
            yield col.cast("string").alias(name)

    columns = (
        flatten_column(quoted_col(field.name), field.name, field.dataType)
        for field in df.schema
    )
    return df.select(*itertools.chain.from_iterable(columns))


def _read_source(
    spark: SparkSession, source: Source, skip_errors: bool, further_columns: bool
) -> DataFrame:
    file_format = source.file_format.lower()
    if file_format == "parquet":
        return _read_parquet(spark, source.path)
    if file_format == "csv":
        expected_cols = schemas.PUBLICATION_FIELDS
        return _lines_to_records(
            read_checked_csv(spark, source.path, expected_cols, skip_errors=skip_errors)
        )
    if file_format == "json":
        files = deliveries.list_deliveries(spark, source.path, file_format)
    elif file_format == "deliveries":
        files = spark.read.schema(schemas.TABLE_SCHEMAS["pubmed_files"]).parquet(
            source.path
        )
    else:
        raise ValueError(f"no reader for the format {source.file_format!r}")
    if not skip_errors:
        deliveries.check_readable(files)
    scan = deliveries.scan_all_columns if further_columns else deliveries.scan_articles
    return scan(files).withColumnRenamed("file_no", "origin_no")


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.parquet(path)
    if schemas.LINE_NO in raw_df.columns:
        return _lines_to_records(raw_df)
    position_cols = {
        "origin": F.col("_metadata.file_path"),
        "record_no": F.col("_metadata.row_index") + 1,
    }
    df = raw_df.withColumns(position_cols).drop("origin_no")
    files = add_row_numbers(
        materialize(df.select("origin").distinct()), "origin_no", ["origin"]
    )
    return _to_records(df.join(files, "origin"), F.col("origin_no"), F.col("record_no"))


def _lines_to_records(df: DataFrame) -> DataFrame:
    return _to_records(df, F.col(schemas.LINE_NO), lit(1))


def _to_records(df: DataFrame, origin_no: Column, record_no: Column) -> DataFrame:
    flat_df = flatten_to_text(df)
    data_cols = (name for name in flat_df.columns if name not in schemas.PROVENANCE)
    return flat_df.select(
        origin_no.cast("bigint").alias("origin_no"),
        record_no.cast("bigint").alias("record_no"),
        *(null_if_missing(quoted_col(name)).alias(name) for name in data_cols),
    )
