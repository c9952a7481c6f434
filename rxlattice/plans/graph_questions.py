"""Journal and related-drug queries over a stored JSON graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlattice.analytics import journals
from rxlattice.operators.graph import graph_edges
from rxlattice.sources.graph_json import read_graph


def top_journal(spark: SparkSession, graph_path: str) -> DataFrame:
    """Return the journal that mentions the most distinct drugs."""
    return journals.top_journal(graph_edges(read_graph(spark, graph_path)))


def widest_drug_journal(spark: SparkSession, graph_path: str) -> DataFrame:
    """For the drug covered by the most journals, return its most frequent mention's journal."""
    graph = read_graph(spark, graph_path)
    drug_positions = graph.filter("offset = 0").select("atccode", "drug_position")
    return journals.top_journal_for_most_covered_drug(
        graph_edges(graph), drug_positions, list_order="position"
    )


def related_drugs(
    spark: SparkSession,
    graph_path: str,
    target: str | None = None,
    exclude_trial_journals: bool = False,
) -> DataFrame:
    """Return drugs with articles in the same journals as ``target`` (default: for every drug)."""
    edges = graph_edges(read_graph(spark, graph_path))
    return journals.related_drugs(edges, target, exclude_trial_journals)
