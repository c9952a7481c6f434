"""Incremental updates to stored mentions, recomputing matches only for changed inputs.

Each update diffs the recomputed matches against the stored rows and writes only the changes,
so updates are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from rxlattice import schemas
from rxlattice.operators.dictionary import search_names
from rxlattice.operators.mentions import find_mentions
from rxlattice.scratch import materialize
from rxlattice.sources.keyed_table import KeyedTable


def article_edge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of mentions in current articles, keyed by ATC code and article id."""
    return KeyedTable(
        spark, path, f"atccode STRING, {schemas.PUBLICATION_SCHEMA}", ["atccode", "id"]
    )


def mention_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the mention table for publications as ingested, keyed by ATC code, source and line."""
    schema = (
        f"atccode STRING, source STRING, line_no BIGINT, {schemas.PUBLICATION_SCHEMA}"
    )
    return KeyedTable(spark, path, schema, ["atccode", "source", "line_no"])


def refresh_revised_articles(
    edges: KeyedTable,
    current_articles: DataFrame,
    revisions: DataFrame,
    dictionary: DataFrame,
) -> DataFrame:
    """Recompute mentions from ``current_articles`` for the article ids in ``revisions``.

    Returns the changed edges, with ``change`` set to ``added``, ``removed`` or ``updated``.
    """
    revised_ids = materialize(revisions.select("id").distinct())
    recomputed = find_mentions(
        current_articles.join(revised_ids, "id", "left_semi"), dictionary
    )
    return _apply_diff(
        edges, edges.read().join(revised_ids, "id", "left_semi"), recomputed
    )


def backfill_dictionary(
    mentions: KeyedTable,
    publications: DataFrame,
    old_dictionary: DataFrame,
    new_dictionary: DataFrame,
) -> DataFrame:
    """Recompute mentions in all publications for codes whose name changed between dictionaries.

    Returns the changed mentions, with ``change`` set to ``added`` or ``removed``.
    """
    old_names = search_names(old_dictionary).withColumnRenamed("name", "old_name")
    names = search_names(new_dictionary).join(old_names, "atccode", "full")
    changed_codes = materialize(names.filter("NOT name <=> old_name").select("atccode"))
    recomputed = find_mentions(
        publications,
        materialize(new_dictionary.join(changed_codes, "atccode", "left_semi")),
    )
    return _apply_diff(
        mentions,
        mentions.read().join(changed_codes, "atccode", "left_semi"),
        recomputed,
    )


def _apply_diff(
    table: KeyedTable, stored: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Diff ``recomputed`` against ``stored``, apply the changes to ``table`` and return them."""
    keys = list(table.keys)
    values = struct(*(name for name in stored.columns if name not in keys))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("updated")
    )
    changes = materialize(
        stored.select(*keys, values.alias("old"))
        .join(recomputed.select(*keys, values.alias("new")), keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(*keys, change_type.alias("change"), coalesce(new, old).alias("values"))
        .select(*keys, "change", "values.*")
    )
    if not changes.isEmpty():
        table.upsert(changes, delete_where=col("change") == "removed")
    return changes
