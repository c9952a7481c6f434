"""Ingest delivered article files: many small CSV and JSON files with varying schemas.

A deliveries table has one row per file, with ``file_no``, ``file_key``, ``file_format`` and the
raw bytes in ``content``. Files are parsed in the tasks that scan them, which avoids a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline, lit, lower, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlattice.functions.columns import MAX_COLUMNS, columns_by_name
from rxlattice.functions.text import MISSING_TOKENS, null_if_missing
from rxlattice.operators.ordering import add_row_numbers
from rxlattice.schemas import PROVENANCE, PUBLICATION_FIELDS
from rxlattice.scratch import materialize
from rxlattice.sources import documents

logger = logging.getLogger(__name__)

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(documents)

# Parsed files take many times their raw size in memory, so each task parses small batches.
_FILES_PER_BATCH = 100


def list_deliveries(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Load a file, directory or glob as a deliveries table, numbered in path order."""
    files = (
        spark.read.format("binaryFile").load(path).withColumnRenamed("path", "file_key")
    )
    file_numbers = add_row_numbers(files.select("file_key"), "file_no", ["file_key"])
    return files.join(file_numbers, "file_key").select(
        "file_no", "file_key", lit(file_format).alias("file_format"), "content"
    )


def parse_deliveries(
    files: DataFrame,
    fields: Sequence[str] = PUBLICATION_FIELDS,
    keep_others: bool = False,
) -> DataFrame:
    """Parse each file in its declared format, logging unreadable files without failing the job.

    Returns one row per file: ``file_no``, ``file_key``, ``status`` (``ok``, ``missing``,
    ``bad_encoding``, ``unknown_format`` or ``malformed``), the rejection ``reason``, and
    ``records``. Each record contains ``fields``, null where missing. With ``keep_others``, its
    ``others`` array holds extra fields as names and raw values, with nested JSON keys dot-joined.
    """
    fields_ddl = "".join(f"`{name}` STRING, " for name in fields)
    schema = StructType.fromDDL(
        "file_no BIGINT, file_key STRING, status STRING, reason STRING, "
        f"records ARRAY<STRUCT<{fields_ddl}others ARRAY<STRUCT<name STRING, value STRING>>>>"
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def parse_file(
        file_no: int, key: str, file_format: str | None, content: bytes | None
    ) -> tuple:
        try:
            records = documents.read_records(content, file_format)
        except documents.UnreadableFile as error:
            logger.error(
                "Skipping file %s (%s): %s: %s", file_no, key, error.status, error
            )
            return file_no, key, error.status, str(error), []
        return file_no, key, "ok", None, [extract_fields(record) for record in records]

    def extract_fields(record: documents.Record) -> tuple:
        values = map(dict(reversed(record)).get, fields)
        extra_fields = (
            [pair for pair in record if pair[0] not in fields] if keep_others else []
        )
        return (
            *(None if value in MISSING_TOKENS else value for value in values),
            extra_fields,
        )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                file_batch = batch.slice(start, _FILES_PER_BATCH).to_pydict()
                parsed_files = list(map(parse_file, *file_batch.values()))
                yield pa.RecordBatch.from_struct_array(
                    pa.array(parsed_files, arrow_type)
                )

    input_df = files.select("file_no", "file_key", "file_format", "content")
    return input_df.mapInArrow(parse_batches, schema)


def explode_records(parsed_files: DataFrame) -> DataFrame:
    """Return one row per parsed record, with its ``file_no`` and 1-based ``record_no``."""
    records = parsed_files.selectExpr(
        "file_no", "posexplode(records) AS (place, record)"
    )
    return records.selectExpr("file_no", "place + 1L AS record_no", "record.*")


def filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Filter deliveries by declared format, ignoring case."""
    return files.where(lower("file_format") == file_format.lower())


def scan_articles(files: DataFrame) -> DataFrame:
    """Return articles from all readable files as untrimmed strings, with missing values as null."""
    return explode_records(parse_deliveries(files)).drop("others")


def scan_values(files: DataFrame) -> DataFrame:
    """Unpivot records into one row per non-null value, with its dotted ``column_name``."""
    records = explode_records(parse_deliveries(files, fields=(), keep_others=True))
    values = records.select("file_no", "record_no", inline("others"))
    return values.where("value IS NOT NULL").withColumnRenamed("name", "column_name")


def scan_all_columns(files: DataFrame) -> DataFrame:
    """Like :func:`scan_articles`, but add a column for every extra field found in any file."""
    records = materialize(explode_records(parse_deliveries(files, keep_others=True)))
    distinct_names = records.select(explode("others.name")).distinct()
    names = sorted(name for name, in distinct_names.take(MAX_COLUMNS + 1))
    reserved = [*records.columns, *PROVENANCE]
    extra_cols = columns_by_name(
        names, "others.name", "others.value", reserved, null_if_missing
    )
    return records.select("file_no", "record_no", *PUBLICATION_FIELDS, *extra_cols)


def load_report(files: DataFrame) -> DataFrame:
    """Return the load ``status`` and record count of each file."""
    return parse_deliveries(files, fields=()).select(
        "file_no",
        "file_key",
        "status",
        size("records").cast("bigint").alias("n_records"),
    )


def check_readable(files: DataFrame) -> None:
    """Raise ``ValueError`` if any of the files would be rejected."""
    rejected = parse_deliveries(files, fields=()).where("status <> 'ok'").first()
    if rejected:
        raise ValueError(f"Cannot read {rejected.file_key}: {rejected.reason}")
