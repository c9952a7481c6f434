"""Join helpers for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rxlattice.scratch import materialize

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 10 * 2**20

_MIN_HOT_ROWS = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    Spark broadcasts ``lookup_df`` only if it considers it small enough. Otherwise adaptive query
    execution (AQE) splits skewed partitions, but only when both sides come directly from a
    shuffle. A table just aggregated by the join key does not, so the rebalance hint adds one.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def lookup_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    row_bytes: Column | int = 64,
) -> DataFrame:
    """Like :func:`lookup_join`, for a materialized lookup table of about ``row_bytes`` per row.

    The table is broadcast if its estimated size is within ``MAX_BROADCAST_BYTES``, which avoids
    shuffling a wide ``df``. If it is larger, or broadcasts are disabled, a sort-merge join is used.
    """
    strategy = "broadcast" if fits_broadcast(lookup_df, row_bytes) else "merge"
    return df.join(lookup_df.hint(strategy), on, how)


def fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether broadcasts are enabled and ``df`` fits within ``MAX_BROADCAST_BYTES``."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def join_salted(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join on ``key``, salting hot keys to handle skew without AQE.

    A key is hot if it has over half the average rows per task. Finding these keys takes a count,
    so each side is read twice. Their rows are salted across several tasks, and matching rows on
    the other side are replicated for each salt. An inner join salts the hot keys of both sides.
    The join key must have the same type on both sides.
    """
    sides = [left, right]
    return _join_with_salts(
        sides, sides if how == "inner" else sides[:1], key, how, ["*"]
    )


def lookup_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    census: DataFrame | None = None,
    deal_by: Sequence[str] = ("*",),
) -> DataFrame:
    """Like :func:`join_salted`, for a lookup table with few rows per key, which is read only once.

    Hot keys are detected in ``census``, which defaults to ``df``. Any cheaper table with a similar
    key distribution works, since it affects only performance, never the result. The salt is a hash
    of the ``deal_by`` columns, so rows of a hot key with equal values in them get the same salt.
    """
    return _join_with_salts(
        [df, lookup_df], [df if census is None else census], key, how, deal_by
    )


def _join_with_salts(
    sides: list[DataFrame],
    key_sources: list[DataFrame],
    key: str,
    how: str,
    deal_by: Sequence[str],
) -> DataFrame:
    sides, salt_cols = sides.copy(), []
    for side_index, key_source in enumerate(key_sources):
        hot_hashes, n_salts = _find_hot_keys(key_source, key)
        if hot_hashes:
            salt_col = f"_salt_{side_index}_{key}"
            is_hot = xxhash64(key).isin(hot_hashes)
            salt = when(is_hot, pmod(F.hash(*deal_by), n_salts)).otherwise(0)
            all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
            sides[side_index] = sides[side_index].select("*", salt.alias(salt_col))
            sides[1 - side_index] = sides[1 - side_index].withColumn(
                salt_col, explode(all_salts)
            )
            salt_cols.append(salt_col)
    return sides[0].join(sides[1], [key, *salt_cols], how).drop(*salt_cols)


def _find_hot_keys(df: DataFrame, key: str) -> tuple[list[int], int]:
    """Return the hot key hashes (at most two per shuffle partition) and the number of salts."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(xxhash64(key).alias("hash")).rollup("hash").count()
    top_counts = counts.filter(col("count") >= _MIN_HOT_ROWS).orderBy(desc("count"))
    counts = dict(top_counts.take(2 * n_partitions + 1))
    avg_partition_rows = counts.pop(None, 1) / n_partitions
    hot_hashes = [
        key_hash for key_hash, count in counts.items() if count > avg_partition_rows / 2
    ]
    return hot_hashes, math.ceil(
        4 * max(counts.values(), default=0) / avg_partition_rows
    )


def lookup_from_stream(
    stream: DataFrame,
    lookup_df: DataFrame,
    on: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    n_salts: int = 16,
) -> DataFrame:
    """Inner-join a stream, directly from its source, to a static table of a few numbers per key.

    Stateful streams run without AQE, so the lookup table is counted and broadcast if it is small
    enough. Otherwise each key is salted across ``n_salts`` tasks.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return stream.join(broadcast(lookup_df), on)
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted = stream.withColumn("_salt", spark_partition_id() % n_salts)
    return salted.join(replicated, [on, "_salt"]).drop("_salt")
