"""How the operators identify documents and run array code over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlattice.functions.columns import quoted_col
from rxlattice.llm.arrays import find_run_starts
from rxlattice.operators.joins import fits_broadcast, lookup_salted

# A function from Arrow arrays, one for each input column, to the output columns by name.
Compute = Callable[..., Mapping[str, object]]

KEY = ["id", "digest"]

# How much text a function is given at once. Its working arrays are some tens of times larger.
CHUNK_BYTES = 2**19


def document_key() -> list[Column]:
    """The columns of ``KEY``, which identify and order documents and are never null."""
    digest = xxhash64("text")
    place = coalesce(
        col("doc_id").cast("bigint"), shiftrightunsigned(digest, 2) + 2**62
    )
    return [place.alias("id"), digest.alias("digest")]


def unused_column_name(*tables: DataFrame) -> str:
    """A column name that none of the tables has."""
    return "_" * (1 + max(len(name) for table in tables for name in table.columns))


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Mark a side of a join whose size follows the corpus, so that it is never broadcast."""
    return table.hint("merge")


def sample_join_keys(stored: DataFrame) -> DataFrame:
    """Enough of a long table of hashes to tell which of them are hot in a join."""
    return stored.sample(1 / 16, seed=0)


def join_on_document_key(
    docs: DataFrame, stored: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the other columns of a materialized table that has at most one row for each ``KEY``.

    The key is computed before the join, so texts are shuffled only if they are used later.
    """
    box = unused_column_name(docs, stored)
    own = {f"{box}{name}": value for name, value in zip(KEY, document_key())}
    same_key = [col(box)[name] == col(own_name) for name, own_name in zip(KEY, own)]
    boxed = disable_broadcast(stored).select(struct("*").alias(box))
    added = {name: col(box)[name] for name in stored.columns if name not in KEY}
    return (
        docs.withColumns(own)
        .join(boxed, same_key, how)
        .withColumns(added)
        .drop(box, *own)
    )


def join_group_values(
    rows: DataFrame, stored: DataFrame, group: Column, deal_by: Sequence[str]
) -> DataFrame:
    """Add the few numbers that a materialized table holds for each value in its first column.

    ``group`` is that value for one of ``rows``. The table is measured, and broadcast if it is
    small. Otherwise a large group is spread over tasks by the columns of ``deal_by``.
    """
    key, *names = stored.columns
    box = unused_column_name(rows, stored)
    own = f"{box}{key}"
    keyed = rows.withColumn(own, group)
    boxed = stored.select(key, struct(*names)).toDF(own, box)
    if fits_broadcast(stored, 64 + octet_length(col(key).cast("string"))):
        joined = keyed.join(broadcast(boxed), own, "left")
    else:
        joined = lookup_salted(
            keyed, disable_broadcast(boxed), own, "left", deal_by=deal_by
        )
    return joined.withColumns({name: col(box)[name] for name in names}).drop(box, own)


def sample(df: DataFrame, n_rows: int, max_rows: int, *identity: str) -> DataFrame:
    """Of ``n_rows`` rows, at most ``max_rows``: those with the lowest hash of ``identity``.

    Rows are thinned out first. A bare limit would gather ``max_rows`` from every partition.
    """
    draw = shiftrightunsigned(xxhash64(*identity), 11) / 2.0**53
    return df.where(draw * n_rows < 2 * max_rows).orderBy(draw).limit(max_rows)


def add_computed_columns(
    df: DataFrame,
    compute: Compute,
    schema: str,
    *inputs: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, of which ``compute`` makes one row per row of ``inputs``."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    @arrow_udf(fields)
    def compute_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            for chunk in chunks(pa.RecordBatch.from_struct_array(rows), chunk_bytes):
                yield pa.record_batch(
                    compute(*chunk.columns), schema=layout
                ).to_struct_array()

    others = [
        quoted_col(name) for name in df.columns if name.lower() not in fields.names
    ]
    # Behind a generator the function runs once; the optimizer would copy it into later filters.
    return df.select(*others, inline(array(compute_rows(struct(*inputs)))))


def flat_map_chunks(
    df: DataFrame, compute: Compute, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace each chunk of rows by the rows that ``compute`` makes from its columns."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def expansions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, chunk_bytes):
                yield pa.record_batch(compute(*chunk.columns), schema=layout)

    return df.mapInArrow(expansions, schema)


def flat_map_groups(
    groups: GroupedData, compute: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Replace each group, which must be of bounded size, by the rows that ``compute`` makes."""

    def compute_group(rows: pa.Table) -> pa.Table:
        return compute(rows)

    return groups.applyInArrow(compute_group, schema)


def chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of about ``chunk_bytes``, judged by the first column. No row is cut."""
    first = batch.column(0)
    if pa.types.is_string(first.type) or pa.types.is_large_string(first.type):
        sizes = pc.binary_length(first).fill_null(0).to_numpy()
    else:
        sizes = np.full(len(first), first.nbytes // max(len(first), 1))
    starts = find_run_starts(np.cumsum(sizes) // chunk_bytes).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)
