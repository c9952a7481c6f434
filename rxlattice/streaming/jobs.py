"""Shared streaming utilities: file stream sources and idempotent micro-batch writes.

Each job stores its checkpoint in its output directory. Restarting with the same directory resumes
the job without losing or duplicating rows. No job uses a watermark, because arbitrarily late rows
must still be counted. State has the same keys as the result, so it grows only with the result.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxlattice.session import defaults
from rxlattice.sources.keyed_table import KeyedTable

# Store state in RocksDB instead of on the executor heap, unless the session config overrides it.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A running streaming ``query`` and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, at most ``files_per_batch`` per trigger."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(path)


def replay(df: DataFrame, path: str, arrival_col: str, n_batches: int = 3) -> DataFrame:
    """Write a static DataFrame to the new directory ``path`` and stream it back for a backfill.

    Rows with the same ``arrival_col`` value share a partition, but batches are not in time order.
    """
    spark, schema = df.sparkSession, df.schema.toDDL()
    bucket = pmod(xxhash64(arrival_col), lit(n_batches))
    df.withColumn("batch", bucket).write.partitionBy("batch").parquet(path)
    n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return read_stream(spark, path, schema, max(math.ceil(n_files / n_batches), 1))


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``).

    Without an interval, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    )
    with _QUERY_START_LOCK, defaults(spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a micro-batch's write to a keyed table."""
    return f"batch-{batch_id}"


def upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch, skipping the write if it was already committed before a restart."""
    if table.has(batch_label(batch_id)):
        materialize_batch(batch_df)
    else:
        table.upsert(batch_df, batch_label(batch_id))


def materialize_batch(batch_df: DataFrame) -> None:
    """Evaluate a micro-batch with the noop sink. Spark commits state only for evaluated batches."""
    batch_df.write.format("noop").mode("append").save()


def start_aggregate_upsert(
    agg_df: DataFrame, keys: list[str], output_dir: str, every: str | None = None
) -> StreamJob:
    """Upsert a streaming aggregation's updated rows into a keyed table after each micro-batch."""
    table = KeyedTable(
        agg_df.sparkSession, f"{output_dir}/table", nullable_ddl(agg_df), keys
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: upsert_batch(table, batch_df, batch_id)
    )
    return StreamJob(start(table.spark, writer, output_dir, every), table.read)


def nullable_ddl(df: DataFrame) -> str:
    """Return the DDL schema of ``df`` with all fields nullable, as when read back from Parquet."""
    return df.schema.toNullable().toDDL()
