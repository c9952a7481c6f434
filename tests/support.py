"""Helpers for comparing results."""

import hashlib
import math
import uuid
from pathlib import Path

import duckdb

from rxlattice.schemas import TABLE_SCHEMAS

PUBLICATIONS_SCHEMA = (
    "source STRING, line_no BIGINT, id STRING, title STRING, date DATE, journal STRING"
)
MENTIONS_SCHEMA = f"atccode STRING, {PUBLICATIONS_SCHEMA}"
RESOLVED_DICTIONARY_SCHEMA = "atccode STRING, drug STRING"


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return sort_records((df.select(*columns) if columns else df).collect())


def column(df, name):
    """Collect a column's values, preserving row order."""
    return [row[0] for row in df.select(name).collect()]


def sort_records(records):
    def sort_key(record):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in record]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual = sort_records(actual)
    expected = sort_records(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def expected_id(*values):
    """Return the deterministic ID expected for a row with these cleaned values."""
    return str(
        uuid.uuid5(
            uuid.NAMESPACE_DNS, hashlib.md5(",".join(values).encode()).hexdigest()
        )
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def snapshot_files(directory):
    """Map each file path under a directory to its bytes, for detecting changes."""
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_part_files(directory):
    """Return the concatenated contents of a directory's part files, in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(directory).glob("part-*"))
    )
