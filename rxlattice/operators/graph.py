"""Build and query the nested mention graph, with one mention list per drug code and source.

A frequently mentioned drug would produce a row too large for one task, so the graph is stored as
*parts* with the schema ``(atccode, drug_position, offset, pubmed, clinical_trials)``. Each part
holds a chunk of both lists starting at the zero-based ``offset``. Every code has a part at
offset 0, and most codes have only that part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from rxlattice.functions.columns import coalesce_zero
from rxlattice.operators.joins import lookup_materialized
from rxlattice.schemas import ARTICLES, LINE_NO, PUBLICATION_FIELDS, SOURCES, TRIALS
from rxlattice.scratch import materialize

ENTRIES_PER_PART = 1000

# Lists with more parts than this are sorted across multiple tasks.
_PARTS_PER_TASK = 20

_LIST_KEY = ["atccode", "source"]


def build_graph(
    mentions: DataFrame,
    dictionary: DataFrame,
    order_by: Sequence[str] = (LINE_NO,),
    entries_per_part: int = ENTRIES_PER_PART,
) -> DataFrame:
    """Aggregate mentions into lists sorted by ``order_by``, keeping codes with no mentions.

    Entries are shuffled once: partitioned by code, or range-partitioned by sort key for long lists.
    """
    item_fields = struct(*order_by).alias("place"), struct(*PUBLICATION_FIELDS).alias(
        "entry"
    )
    edges = materialize(mentions.select(*_LIST_KEY, struct(*item_fields).alias("item")))
    # Safe to collect: at most two rows per code, and the dictionary does not grow with the titles.
    list_id = concat_ws(":", "source", "atccode")
    list_sizes = edges.groupBy(list_id).count()
    long_lists = list_sizes.filter(
        col("count") > _PARTS_PER_TASK * entries_per_part
    ).collect()

    remaining_parts = None
    if long_lists:
        is_long = list_id.isin([name for name, _ in long_lists])
        chunks = _split_long_lists(edges.filter(is_long), entries_per_part)
        first_chunk_edges = chunks.filter("offset = 0").select(
            *_LIST_KEY, explode("items")
        )
        edges = edges.filter(~is_long).union(first_chunk_edges)
        list_exprs = (
            f"if(source = '{name}', items.entry, array()) AS {name}" for name in SOURCES
        )
        remaining_parts = chunks.filter("offset > 0").selectExpr(
            "atccode", "offset", *list_exprs
        )

    row_index = (
        row_number().over(Window.partitionBy(*_LIST_KEY).orderBy("item.place")) - 1
    )
    parts = (
        edges.unionByName(dictionary.select("atccode"), allowMissingColumns=True)
        .repartition("atccode")
        .withColumn("offset", floor(row_index / entries_per_part) * entries_per_part)
        .groupBy("atccode", "offset")
        .agg(*(_ordered_list(source) for source in SOURCES))
    )
    if remaining_parts is not None:
        parts = parts.union(remaining_parts)
    drug_position = row_number().over(Window.orderBy("drug_position")).cast("bigint")
    codes = materialize(
        dictionary.select("atccode", drug_position.alias("drug_position"))
    )
    joined = lookup_materialized(parts, codes, "atccode")
    return joined.select("atccode", "drug_position", "offset", *SOURCES)


def _ordered_list(source: str) -> Column:
    items = collect_list(when(col("source") == source, col("item")))
    return sort_array(items)["entry"].alias(source)


def _split_long_lists(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Split long lists into ``(atccode, source, offset, items)`` chunks.

    Chunks are built within sorted range partitions. Offsets come from the per-partition counts.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            is_chunk_start = np.arange(len(batch)) % chunk_size == 0
            for key in (batch[name].to_numpy(False) for name in _LIST_KEY):
                is_chunk_start[1:] |= key[1:] != key[:-1]
            starts = np.flatnonzero(is_chunk_start)
            items = pa.ListArray.from_arrays(
                np.append(starts, len(batch)), batch["item"]
            )
            chunks = (
                batch.drop_columns("item").take(starts).append_column("items", items)
            )
            yield chunks.append_column("serial", pa.array(starts + batch_offset))
            batch_offset += len(batch)

    sort_keys = [*_LIST_KEY, "item.place"]
    sliced = edges.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sliced = sliced.select(*_LIST_KEY, spark_partition_id().alias("slice"), "item")
    schema = sliced.selectExpr(
        *_LIST_KEY, "slice", "array(item) AS items", "0L AS serial"
    ).schema
    chunks = materialize(sliced.mapInArrow(chunk_partition, schema.toNullable()))

    n_items = F.sum(size("items"))
    n_preceding = (
        F.sum(n_items).over(Window.partitionBy(*_LIST_KEY).orderBy("slice")) - n_items
    )
    offsets = chunks.groupBy(*_LIST_KEY, "slice").agg(
        (n_preceding - F.min("serial")).alias("shift")
    )
    joined = lookup_materialized(chunks, materialize(offsets), [*_LIST_KEY, "slice"])
    return joined.selectExpr(*_LIST_KEY, "serial + shift AS offset", "items")


def graph_edges(graph: DataFrame, keep_empty_lists: bool = False) -> DataFrame:
    """Explode the graph into one row per list entry, with its ``source`` and 1-based ``position``.

    With ``keep_empty_lists``, an empty list produces one row with position 0 and null fields.
    """
    structs = ", ".join(
        f"struct('{source}' AS source, {source} AS entries)" for source in SOURCES
    )
    position = coalesce(col("offset") + col("place") + 1, lit(0))
    return (
        graph.selectExpr(
            "atccode", "drug_position", "offset", f"inline(array({structs}))"
        )
        .select("*", posexplode_outer("entries").alias("place", "entry"))
        .filter((position > 0) | ((col("offset") == 0) & lit(keep_empty_lists)))
        .select(
            "atccode", "drug_position", "source", position.alias("position"), "entry.*"
        )
    )


def list_lengths(graph: DataFrame) -> DataFrame:
    """Return the mention counts ``n_pubmed`` and ``n_clinical_trials`` for each code."""
    return graph.groupBy("atccode").agg(
        *(
            coalesce_zero(F.sum(array_size(source))).alias(f"n_{source}")
            for source in SOURCES
        )
    )


def numbered_mentions(graph: DataFrame) -> DataFrame:
    """Return one row per list entry, numbered per code in ``mention_no``: articles, then trials."""
    source_offset = when(col("source") == TRIALS, col(f"n_{ARTICLES}")).otherwise(0)
    return (
        graph_edges(graph)
        .join(materialize(list_lengths(graph)), "atccode")
        .select(
            "atccode",
            (source_offset + col("position")).alias("mention_no"),
            "source",
            *PUBLICATION_FIELDS,
        )
    )
