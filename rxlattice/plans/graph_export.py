"""Export the mention graph as node and relationship files for bulk import into a graph database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    struct,
)

from rxlattice.scratch import materialize
from rxlattice.sources.csv_files import read_csv, write_csv

NODES = "nodes"
RELATIONSHIPS = "relationships"


def export_graph(mentions: DataFrame, export_dir: str) -> None:
    """Write ``nodes`` (key, label) and ``relationships`` (relation, start_key, end_key) as CSV.

    A drug is ``MENTIONED_IN`` a publication, which is ``PUBLISHED_IN`` a journal. Publications
    are deduplicated by source and id. Any existing export is overwritten.
    """
    node_keys = materialize(
        mentions.select(
            concat(lit("drug:"), "atccode").alias("Drug"),
            concat_ws(":", "source", "id").alias("Publication"),
            concat(lit("journal:"), "journal").alias("Journal"),
        )
    )
    nodes = node_keys.unpivot([], node_keys.columns, "label", "key").select(
        "key", "label"
    )
    relationship_structs = array(
        _relationship("MENTIONED_IN", "Drug", "Publication"),
        _relationship("PUBLISHED_IN", "Publication", "Journal"),
    )
    relationships = node_keys.select(inline(relationship_structs))
    write_csv(nodes.distinct(), f"{export_dir}/{NODES}", overwrite=True)
    write_csv(relationships.distinct(), f"{export_dir}/{RELATIONSHIPS}", overwrite=True)
    validate_export(mentions.sparkSession, export_dir)


def validate_export(spark: SparkSession, export_dir: str) -> None:
    """Raise ``ValueError`` if any exported relationship references a missing node."""
    endpoints = read_relationships(spark, export_dir).select(
        explode(array("start_key", "end_key")).alias("key")
    )
    dangling = (
        endpoints.distinct()
        .join(read_nodes(spark, export_dir), "key", "left_anti")
        .first()
    )
    if dangling:
        raise ValueError(
            f"A relationship in {export_dir} ends at the unknown node {dangling.key!r}"
        )


def read_nodes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported nodes."""
    return read_csv(spark, f"{export_dir}/{NODES}")


def read_relationships(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported relationships."""
    return read_csv(spark, f"{export_dir}/{RELATIONSHIPS}")


def _relationship(relation: str, start_col: str, end_col: str) -> Column:
    return struct(
        lit(relation).alias("relation"),
        col(start_col).alias("start_key"),
        col(end_col).alias("end_key"),
    )
