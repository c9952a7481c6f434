"""Row numbers, running totals and lag/lead values over groups of any size.

A window function processes each group in a single task. These helpers range-partition rows into
slices instead, distributing a large group across many tasks. Each slice is processed
independently and then adjusted using a one-row summary of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from rxlattice.scratch import materialize

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"

# Maximum group size for computing row numbers in a single task.
MAX_WINDOW_ROWS = 20_000


def assign_range_slices(
    df: DataFrame, order_by: Order, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a range partition ID that is non-decreasing in sort order.

    The result is materialized because range boundaries are sampled and could change if a lost
    task were recomputed.
    """
    partitioned = df.repartitionByRange(*partition_by, *order_by)
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def window_over_slices(
    sliced: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns to the output of :func:`assign_range_slices`, or a subset of its rows.

    ``order_by`` is ascending and must be unique within each group. Group keys must not be null.

    Args:
        totals: Maps output column names to non-null expressions to sum through the current row.
        previous: Maps output column names to expressions taken from the previous row (lag).
        following: Maps output column names to expressions taken from the next row (lead).
    """
    keys = [*partition_by, SLICE_COLUMN]
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = Window.partitionBy(*partition_by).orderBy(SLICE_COLUMN)
    local_cols, carry_cols, output_cols = {}, [], {}

    for name, value in (totals or {}).items():
        preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
        local_cols[name] = F.sum(value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        carry_cols.append(F.sum(F.sum(value)).over(preceding_slices).alias(name))
        output_cols[name] = col(name) + coalesce(f"_carried.{name}", lit(0))

    # Wrap values in structs to distinguish a null value from a missing adjacent row.
    for values, offset_fn, boundary_fn in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, value in (values or {}).items():
            wrapped = struct(value.alias("value"))
            local_cols[name] = offset_fn(wrapped).over(slice_window)
            carry_cols.append(
                offset_fn(boundary_fn(wrapped, sort_key)).over(group_window).alias(name)
            )
            output_cols[name] = coalesce(name, f"_carried.{name}")["value"]

    n_slices = count("*").over(Window.partitionBy(*partition_by))
    slice_summaries = (
        sliced.groupBy(*keys)
        .agg(struct(*carry_cols).alias("_carried"), n_slices.alias("_n_slices"))
        .filter("_n_slices > 1")
        .drop("_n_slices")
    )
    joined = sliced.withColumns(local_cols).join(slice_summaries, keys, "left")
    return joined.withColumns(output_cols).drop("_carried")


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    partition_by: Sequence[str] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. Group keys must not be null.

    Group sizes are checked first, and a regular window is used if none exceeds ``max_window_rows``.
    ``df`` is read more than once and should be cheap to compute.
    """
    if (
        df.groupBy(*partition_by)
        .count()
        .filter(col("count") > max_window_rows)
        .isEmpty()
    ):
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.withColumn(output_col, row_number().over(window).cast("bigint"))
    sort_keys = [*partition_by, *order_by]
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    keys = [*partition_by, SLICE_COLUMN]
    id_cols = spark_partition_id().alias(
        SLICE_COLUMN
    ), monotonically_increasing_id().alias("_serial")
    indexed = materialize(partitioned.select("*", *id_cols))
    running_count = F.sum(count("*")).over(
        Window.partitionBy(*partition_by).orderBy(SLICE_COLUMN)
    )
    offsets = indexed.groupBy(*keys).agg(
        (running_count - F.max("_serial")).alias("_shift")
    )
    joined = indexed.join(materialize(offsets), keys)
    return joined.withColumn(output_col, expr("_serial + _shift")).drop(
        SLICE_COLUMN, "_serial", "_shift"
    )


def top_per_group(
    df: DataFrame, partition_by: str | list[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``rank``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole hot group.
    """
    rank = row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_overall(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``df``, with their row number in ``rank``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("rank", rank)
