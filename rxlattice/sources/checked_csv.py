"""Reader for raw CSV files of any size, with per-file headers and file-level validation.

Spark's CSV reader returns partial data from a malformed file, and reads each file in a single task
in multiline mode. This reader scans files as text lines, so Spark can split them into blocks.
The first pass summarizes the blocks to validate each file and count its records; the second
parses the records. Records are neither shuffled nor copied.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlattice.functions.columns import columns_by_name
from rxlattice.operators.joins import lookup_materialized
from rxlattice.operators.ordering import window_over_slices, assign_range_slices
from rxlattice.schemas import LINE_NO, MERGE_ORDER, PROVENANCE
from rxlattice.scratch import materialize
from rxlattice.sources import csv_blocks, documents

logger = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(csv_blocks)
cloudpickle.register_pickle_by_value(documents)

_ORDER_COLUMN_SETS = ({LINE_NO}, set(MERGE_ORDER))
_PLAN_BYTES = "128 + octet_length(concat_ws(',', file, header, joined))"


def read_checked_csv(
    spark: SparkSession,
    path: str,
    expected_columns: Sequence[str] = (),
    *,
    skip_errors: bool = False,
) -> DataFrame:
    """Read a CSV file, folder or glob as string columns matched by name. Empty fields become null.

    A file is rejected if it is not UTF-8, has an unterminated quote, has a record with more fields
    than its header, or has none of the ``expected_columns``. A rejected file raises ``ValueError``,
    or is logged and skipped if ``skip_errors`` is set. Unless all files share the same ordering
    columns, ``line_no`` numbers the records from 1, with files sorted by name.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
        "binary(value) AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
    )
    quoted_block_ids = _blocks_starting_in_quotes(lines.where("is_split"))
    summaries = _map_blocks(
        lines,
        partial(csv_blocks.summarize, quoted_block_ids),
        csv_blocks.SUMMARY_SCHEMA,
    )
    plans = materialize(
        _apply_per_file(
            summaries,
            partial(csv_blocks.judge, expected_columns),
            csv_blocks.PLAN_SCHEMA,
        )
    )

    headers = list(_accepted_headers(plans, skip_errors))
    plans, column_names, line_no_columns = (
        plans.where("reason IS NULL"),
        set().union(*headers),
        [],
    )
    if not any(
        headers and all(order_columns <= header for header in headers)
        for order_columns in _ORDER_COLUMN_SETS
    ):
        plans, column_names = _with_offsets(plans), column_names - {
            LINE_NO,
            *MERGE_ORDER,
        }
        line_no_columns = [
            expr("n_through - n_records + serial - first_serial + 1").alias(LINE_NO)
        ]
    read_rows = partial(csv_blocks.rows, quoted_block_ids)
    rows = _map_blocks(lines.select("block", "line"), read_rows, csv_blocks.ROW_SCHEMA)
    rows = rows.union(
        plans.where("joined IS NOT NULL").selectExpr("block", "0L", "joined")
    )
    records = lookup_materialized(rows, plans, "block", row_bytes=expr(_PLAN_BYTES))
    leading_names = [
        name for name in (*PROVENANCE, *expected_columns) if name in column_names
    ]
    columns = columns_by_name(
        [*dict.fromkeys([*leading_names, *sorted(column_names)])], "header", "fields"
    )
    return records.where("serial >= first_serial").select(*line_no_columns, *columns)


def _accepted_headers(plans: DataFrame, skip_errors: bool) -> Iterator[set[str]]:
    """Yield distinct valid headers, one partition at a time. Log or raise on rejected files."""
    validation_results = plans.selectExpr(
        "if(reason IS NULL, NULL, file)", "reason", "sort_array(header)"
    )
    for file, reason, header in validation_results.distinct().toLocalIterator():
        if reason is None:
            yield set(header)
        elif skip_errors:
            logger.error("Skipping file %s: %s", file, reason)
        else:
            raise ValueError(f"Cannot read {file}: {reason}")


def _with_offsets(plans: DataFrame) -> DataFrame:
    order_columns = ["file", "start"]
    running_totals = {"n_through": col("n_records")}
    return materialize(
        window_over_slices(
            assign_range_slices(plans, order_columns),
            order_columns,
            totals=running_totals,
        )
    )


def _blocks_starting_in_quotes(lines: DataFrame) -> frozenset[int]:
    """Collect IDs of blocks that start inside quotes (at most one per file split, usually none)."""
    quote_states = _map_blocks(lines, csv_blocks.endings, csv_blocks.QUOTE_STATE_SCHEMA)
    quoted_blocks = _apply_per_file(
        quote_states, csv_blocks.starting_in_quotes, "block BIGINT"
    )
    return frozenset(row.block for row in quoted_blocks.collect())


def _map_blocks(lines: DataFrame, func, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_metadata, block_lines in csv_blocks.iter_blocks(batches):
            for columns in func(block_metadata["block"], block_lines):
                num_rows = len(next(iter(columns.values())))
                metadata_columns = {
                    name: [value] * num_rows for name, value in block_metadata.items()
                }
                yield pa.record_batch(metadata_columns | columns, schema=arrow_schema)

    return lines.mapInArrow(process_batches, schema)


def _apply_per_file(blocks: DataFrame, func, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_file(file_blocks: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            func(file_blocks.sort_by("start").to_pylist()), arrow_schema
        )

    return blocks.groupBy("file").applyInArrow(process_file, schema)
