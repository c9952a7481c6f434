"""Read and write CSV files and directories so that text round-trips unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, lit
from pyspark.sql.types import StructType

from rxlattice.functions.columns import all_of, quoted_col
from rxlattice.schemas import LINE_NO, MERGE_ORDER
from rxlattice.sources import filesystem, outputs
from rxlattice.sources.checked_csv import read_checked_csv

# RFC 4180: a quote is escaped by doubling it; backslashes, NUL and padding are ordinary data.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep output files small, since each one is read back by a single task.
RECORDS_PER_FILE = 500_000


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the output of :func:`write_csv` without type inference.

    Columns are matched to ``schema`` by name, in any order. Undeclared columns remain strings,
    so ``007`` is never parsed as a number. All files must have the same header. Blank lines are
    skipped.
    """
    options = {**_CSV_OPTIONS, "multiLine": True}
    header_schema = spark.read.options(**options).csv(path).schema
    # Spark can validate each file's header only if no column name was auto-generated.
    has_unnamed = any(
        name == f"_c{index}" for index, name in enumerate(header_schema.names)
    )
    df = (
        spark.read.options(**options, enforceSchema=has_unnamed)
        .schema(header_schema)
        .csv(path)
    )
    if not header_schema.names:
        return df
    first_col, *other_cols = (quoted_col(name) for name in header_schema.names)
    is_blank_line = all_of(
        [
            *(col.isNull() for col in other_cols),
            btrim(first_col, lit(" \t")).eqNullSafe(""),
        ]
    )
    return _cast_to_schema(df.filter(~is_blank_line), schema)


def read_numbered_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV from any source, adding ``line_no`` if the files have no ordering columns.

    A completed output with ordering columns is read directly. Any other input is validated first,
    and a malformed file raises ``ValueError``; see :func:`read_checked_csv`.
    """
    if filesystem.exists(spark, f"{path}/{filesystem.SUCCESS_MARKER}"):
        df = read_csv(spark, path, schema)
        if LINE_NO in df.columns or set(MERGE_ORDER) <= set(df.columns):
            return df
    return _cast_to_schema(read_checked_csv(spark, path), schema)


def _cast_to_schema(df: DataFrame, schema: str | None) -> DataFrame:
    target_schema = StructType.fromDDL(schema) if schema else []
    return df.withColumns(
        {
            field.name: quoted_col(field.name).cast(field.dataType)
            for field in target_schema
            if field.name in df.columns
            and field.dataType != df.schema[field.name].dataType
        }
    )


def write_csv(df: DataFrame, path: str, *, overwrite: bool = False) -> bool:
    """Write a directory of UTF-8 CSV files with headers, and return whether it was written.

    If a completed output exists, the write is skipped with a warning unless ``overwrite`` is set.
    A partial output is treated as absent. Empty strings and nulls are both written as empty fields.
    """
    spark = df.sparkSession
    if outputs.should_skip_write(spark, path, overwrite):
        return False
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.mode(outputs.resolve_save_mode(spark, path)).csv(path)
    return True
