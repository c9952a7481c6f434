"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first. A chosen-path similarity join groups
the remaining sets into candidate clusters, then edges within each cluster are verified against
the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from rxlattice.llm.arrays import matrix_to_list_array, union_components
from rxlattice.llm.chosen_path import find_candidate_edges
from rxlattice.llm.frames import (
    KEY,
    add_computed_columns,
    join_on_document_key,
    join_group_values,
    document_key,
    flat_map_chunks,
    disable_broadcast,
)
from rxlattice.llm.shingles import (
    compute_fingerprints,
    count_shared_shingles,
    build_shingle_sets,
    compute_minhash_signatures,
)
from rxlattice.operators.components import connected_components
from rxlattice.operators.joins import lookup_salted
from rxlattice.operators.ordering import top_per_group
from rxlattice.scratch import Store, materialize, working_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity (inclusive) for two documents to match.
        recall: Target probability that the chosen-path trees find a pair at the threshold.
        leaf_rows: Maximum size of a tree node whose signatures are compared pairwise.
        block_rows, block_bytes: Soft limits on the number of sets and bytes of text per block.
            A task verifies the edges within two blocks at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_rows: int = 512
    block_rows: int = 512
    block_bytes: int = 2**21
    seed: int = 0


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags the
    first document of each component. Null and empty texts never match. ``component_id`` is null
    if no row in the component has an id. The package conventions for ids, long texts, duplicate
    rows, extra columns and empty tables apply.
    """
    return join_on_document_key(
        docs, _compute_document_components(docs, similarity).drop("n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified copy of each row that :func:`group_near_duplicates` flags as kept."""
    retained = _compute_document_components(docs, similarity).filter("kept")
    unique_keys, duplicate_keys = (
        retained.filter(f"n_rows {op} 1").select(*KEY) for op in "=>"
    )
    unique_docs = join_on_document_key(docs, unique_keys, how="inner")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_document_key(docs, duplicate_keys, how="inner").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_document_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize ``KEY``, ``n_rows``, ``n_shingles``, ``component_id`` and ``kept`` per document."""
    with working_tables() as store:
        sketches = store(_compute_sketches(docs, similarity))
        distinct_sketches = top_per_group(
            sketches.filter("n_shingles > 0"), "fingerprint", KEY, 1
        )
        sets = store(distinct_sketches.withColumn("set", monotonically_increasing_id()))
        candidate_edges = find_candidate_edges(
            sets, similarity.threshold, similarity.recall, similarity.leaf_rows, store
        )
        star_edges = _find_connected_components(candidate_edges, store).toDF(
            "set", "cluster"
        )
        clusters = star_edges.union(star_edges.select("cluster", "cluster").distinct())
        candidates = store(
            clusters.join(disable_broadcast(sets.drop("signature")), "set")
        )
        texts = docs.select(*document_key(), "text").join(
            disable_broadcast(candidates), KEY
        )
        texts = store(texts.select("set", "cluster", "text").distinct())

        components = _verify_clusters(texts, similarity, store)
        labeled = _with_component(candidates, components)
        doc_identity = struct(*KEY, "doc_id")
        canonical_docs = labeled.groupBy("component").agg(
            F.min(doc_identity).alias("first")
        )
        with_canonical = lookup_salted(
            labeled, disable_broadcast(canonical_docs), "component", census=components
        )
        canonical_by_set = sets.join(
            disable_broadcast(with_canonical.select("set", "first")), "set", "left"
        )
        canonical_by_set = canonical_by_set.select(
            "fingerprint", coalesce("first", doc_identity).alias("first")
        )
        documents = sketches.groupBy(
            *KEY, "doc_id", "fingerprint", "n_shingles"
        ).count()
        documents = lookup_salted(
            documents,
            disable_broadcast(canonical_by_set),
            "fingerprint",
            "left",
            census=sketches,
        )
        return materialize(
            documents.selectExpr(
                *KEY,
                "count AS n_rows",
                "n_shingles",
                "if(first IS NULL, doc_id, first.doc_id) AS component_id",
                "first IS NULL OR (first.id = id AND first.digest = digest) AS kept",
            )
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict:
        shingles, sizes = build_shingle_sets(texts, similarity.shingle_words)
        return {
            "n_shingles": sizes,
            "fingerprint": compute_fingerprints(shingles, sizes),
            "signature": matrix_to_list_array(
                compute_minhash_signatures(shingles, sizes, similarity.seed)
            ),
        }

    schema = "n_shingles BIGINT, fingerprint BINARY, signature ARRAY<SMALLINT>"
    keyed_docs = docs.select(*document_key(), "doc_id", "text")
    return add_computed_columns(keyed_docs, sketch_batch, schema, "text").drop("text")


def _find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    edges = store(edges)
    return connected_components(edges, edges.count())


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(
        disable_broadcast(components.toDF("set", "component")), "set", "left"
    )
    return joined.withColumn("component", coalesce("component", "set"))


def _verify_clusters(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Compute the exact connected components within each cluster of ``(set, cluster, text)``.

    Each block is compared with its cluster's first block, which connects most of a large cluster
    in linear time. Any missing edge has an endpoint outside the cluster's largest component, so
    only those outliers need to be compared with every block.
    """
    blocks = _assign_blocks(texts, similarity, store)
    tile_ids = expr("if(block = 0, sequence(0, n_blocks - 1), array(block))")
    tiles = blocks.withColumn("tile", explode(tile_ids))
    components = _find_connected_components(_find_tile_edges(tiles, similarity), store)

    remaining_blocks = blocks.filter("block > 0")
    if remaining_blocks.isEmpty():
        return components
    labeled = _with_component(remaining_blocks, components)
    component_sizes = labeled.groupBy("cluster", "component").count()
    largest = component_sizes.groupBy("cluster").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    labeled = join_group_values(labeled, store(largest), col("cluster"), ["set"])
    outliers = store(
        labeled.filter("component <> largest.component").select(*texts.columns)
    )
    if outliers.isEmpty():
        return components
    outliers = _assign_blocks(outliers, similarity, store)

    def pair_blocks(left: DataFrame, right: DataFrame, tile_expr: str) -> DataFrame:
        right_blocks = right.selectExpr("cluster", "block AS partner").distinct()
        paired = lookup_salted(left, right_blocks, "cluster", deal_by=["set"])
        return paired.selectExpr("set", "cluster", "text", f"{tile_expr} AS tile")

    tiles = pair_blocks(outliers, remaining_blocks, "array(block, partner)")
    tiles = tiles.union(
        pair_blocks(remaining_blocks, outliers, "array(partner, block)")
    )
    return _find_connected_components(
        _find_tile_edges(tiles, similarity).union(components), store
    )


def _assign_blocks(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Hash-partition each cluster's sets into blocks, adding ``n_blocks`` and ``block``."""
    blocks_by_rows = count("*") / similarity.block_rows
    blocks_by_bytes = F.sum(
        least(octet_length("text") / similarity.block_bytes, lit(0.5))
    )
    n_blocks = ceil(greatest(blocks_by_rows, blocks_by_bytes)).alias("n_blocks")
    large_clusters = store(
        texts.groupBy("cluster").agg(n_blocks).filter("n_blocks > 1")
    )
    with_block_counts = join_group_values(
        texts, large_clusters, col("cluster"), ["set"]
    ).fillna(1, "n_blocks")
    return with_block_counts.withColumn("block", pmod(xxhash64("set"), col("n_blocks")))


def _find_tile_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members = collect_list(struct("set", "text")).alias("members")
    members_by_tile = tiles.groupBy("cluster", "tile").agg(members).select("members")
    return flat_map_chunks(
        members_by_tile, partial(_link_tile_members, similarity), "a BIGINT, b BIGINT"
    )


def _link_tile_members(similarity: SimilarityConfig, tiles: pa.Array) -> dict:
    """Link each set to the smallest set id in its connected component within the tile."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    edges = []
    for tile in tiles:
        set_ids, texts = tile.values.sort(by="set").flatten()
        shingles, sizes = build_shingle_sets(texts, similarity.shingle_words)
        intersection_sizes = count_shared_shingles(shingles, sizes)
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        is_similar = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        roots = union_components(
            np.arange(len(set_ids)), *np.nonzero(np.triu(is_similar))
        )
        set_ids = set_ids.to_numpy()
        edges.append(np.stack([set_ids, set_ids[roots]])[:, set_ids != set_ids[roots]])
    return dict(zip("ab", np.hstack(edges)))
