"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never grows. After each iteration, every task also applies path compression within its own
partition, which eliminates most of the iterations.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rxlattice.operators.joins import lookup_join
from rxlattice.scratch import materialize

# Chunk size for path compression, in edges and in Arrow batches of the default size.
_LINKS_PER_CHUNK = 1_000_000
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Return ``(node, component)`` from undirected edges ``(a, b)``.

    A component is labelled with its smallest node. That node and isolated nodes are omitted, as
    each is its own label. If ``n_edges`` is given, partitions are coalesced to about one path
    compression chunk each, which reduces the number of iterations.
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        links = links.distinct()
        if n_edges is not None:
            links = links.coalesce(n_edges // _LINKS_PER_CHUNK + 1)
        links = materialize(_compress_paths_within_partitions(links))
        if _is_star_forest(links):
            return links.toDF("node", "component")
        links = _small_star(_large_star(links))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one incident edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (end, has_parent)"
    )
    nodes = endpoints.groupBy("end").agg(
        expr("some(has_parent) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = lookup_join(
        links, _min_parents(links).toDF("parent", "lowest"), "parent", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's minimum parent, and attach its other parents to that one."""
    joined = lookup_join(links, _min_parents(links), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _compress_paths_within_partitions(links: DataFrame) -> DataFrame:
    def to_star_forest(table: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(table["node"].chunks + table["parent"].chunks)
        ).sort()
        a, b = (pc.index_in(column, nodes).to_numpy() for column in table.columns)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
            yield to_star_forest(pa.Table.from_batches(chunk))

    return links.mapInArrow(compress_partition, links.schema.toNullable())
