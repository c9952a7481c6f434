"""Read and validate input tables, stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rxlattice.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = (
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)


def check_schema(df: DataFrame, schema: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every declared column with its declared type."""
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual.get(name, 'absent')}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if mismatches:
        raise ValueError("The input does not fit its schema: " + "; ".join(mismatches))
