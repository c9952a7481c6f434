"""Shared test fixtures."""

import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlattice.session import build_session

# The tests run thousands of tiny jobs, so these settings reduce per-job startup overhead.
SMALL_JOB_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_JOB_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and a list of tuples."""

    def create_dataframe(ddl, rows):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_dataframe


@pytest.fixture
def configure(spark):
    """Set Spark config values for one test and unset them on teardown."""
    changed_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small test data spans tasks, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
