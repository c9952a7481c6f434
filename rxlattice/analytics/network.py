"""Graph analytics on the drug co-mention graph and the drug-journal graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, min_by, struct, when

from rxlattice.operators.communities import find_communities
from rxlattice.operators.components import connected_components
from rxlattice.operators.joins import lookup_join
from rxlattice.operators.pairs import (
    count_items,
    count_pairs,
    distinct_sets,
    with_item_counts,
)
from rxlattice.operators.traversal import pagerank, shortest_hops


def co_mentions(mentions: DataFrame) -> DataFrame:
    """Count the code pairs that co-occur in titles; ``lift`` is 1 if they are independent.

    The input must contain the mentions plus one row per publication with a null code.
    """
    code_sets = _collect_codes_per_title(mentions)
    n_publications = code_sets.agg(F.sum("weight")).first()[0] or 0
    lift = col("n") * float(n_publications) / (col("n_a").cast("double") * col("n_b"))
    pairs = with_item_counts(count_pairs(code_sets), count_items(code_sets))
    return pairs.select("a", "b", "n", lift).toDF(
        "atccode_a", "atccode_b", "n_together", "lift"
    )


def co_mention_families(mentions: DataFrame, max_ratio: int = 20) -> DataFrame:
    """Group drugs into connected components over strong edges, labelled by their smallest code.

    An edge is strong if it accounts for at least ``1 / max_ratio`` of each drug's mentions.
    """
    code_sets = _collect_codes_per_title(mentions)
    code_counts = count_items(code_sets)
    pairs = with_item_counts(count_pairs(code_sets), code_counts)
    components = connected_components(
        pairs.filter(max_ratio * col("n") >= greatest("n_a", "n_b"))
    )
    members = code_counts.join(
        components, col("item") == col("node"), "left"
    ).selectExpr("item AS atccode", "coalesce(component, item) AS family")
    sizes = members.groupBy("family").agg(count("*").alias("family_size"))
    return lookup_join(members, sizes, "family").select(
        "atccode", "family", "family_size"
    )


def co_mention_distance(mentions: DataFrame, start: str | None = None) -> DataFrame:
    """Compute shortest-path ``hops`` from ``start`` to each mentioned drug; null if unreachable.

    ``start`` defaults to the most mentioned code, and ``via`` is the next drug on the path to it.
    """
    code_sets = _collect_codes_per_title(mentions)
    code_counts = count_items(code_sets).withColumnRenamed("item", "node")
    if start is None:
        start = code_counts.select(min_by("node", struct(-col("n"), "node"))).first()[0]
    hops = when(col("node") == start, 0).otherwise(col("hops"))
    distances = code_counts.join(
        shortest_hops(count_pairs(code_sets), start), "node", "left"
    )
    return distances.select("node", hops, "via").toDF("atccode", "hops", "via")


def drug_communities(mentions: DataFrame) -> DataFrame:
    """Detect communities of drugs in the weighted co-mention graph."""
    edges = count_pairs(_collect_codes_per_title(mentions)).withColumnRenamed(
        "n", "weight"
    )
    return find_communities(edges).withColumnRenamed("node", "atccode")


def drug_journal_pagerank(
    mentions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute mention-weighted PageRank for drugs and journals, as ``(kind, name, score)``."""
    drug = struct(lit("drug").alias("kind"), col("atccode").alias("name"))
    journal = struct(lit("journal").alias("kind"), col("journal").alias("name"))
    mention_counts = mentions.groupBy("atccode", "journal").count()
    edges = mention_counts.select(drug, journal, "count").toDF("a", "b", "weight")
    return pagerank(edges, iterations, damping).select("node.*", "score")


def _collect_codes_per_title(mentions: DataFrame) -> DataFrame:
    return distinct_sets(mentions, ["source", "line_no"], "atccode")
