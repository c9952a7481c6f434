"""Queries that write a table and then update it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlattice.operators.dictionary import apply_release
from rxlattice.operators.mentions import find_mentions
from rxlattice.operators.revisions import version_history
from rxlattice.plans import mention_store
from rxlattice.plans.article_store import ArticleStore
from rxlattice.queries.inputs import Inputs
from rxlattice.scratch import materialize, create_scratch_folder
from rxlattice.sources.outputs import write_parquet


def upsert_article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions (updates, inserts and deletes) and return the current articles."""
    inputs = Inputs(spark, data_dir)
    store = ArticleStore(spark, create_scratch_folder(spark, "articles"))
    store.initialize(inputs.articles())
    store.merge(inputs.table("pubmed_revisions"))
    return store.current()


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each article with its validity period (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    history = version_history(inputs.articles(), inputs.table("pubmed_revisions"))
    return write_parquet(history, f"{create_scratch_folder(spark, 'articles')}/history")


def incremental_graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored mentions of revised articles and return those added, removed or updated."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "refresh")
    dictionary = materialize(inputs.dictionary())
    revisions = inputs.table("pubmed_revisions")
    store = ArticleStore(spark, folder)
    store.initialize(inputs.articles())
    edges = mention_store.article_edge_table(spark, f"{folder}/edges")
    edges.replace(find_mentions(store.current(), dictionary))

    store.merge(revisions)
    return mention_store.refresh_revised_articles(
        edges, store.current(), revisions, dictionary
    )


def dictionary_update_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored mentions for the next dictionary release and return those added or removed."""
    inputs = Inputs(spark, data_dir)
    mention_table = mention_store.mention_table(
        spark, create_scratch_folder(spark, "mentions")
    )
    mention_table.replace(inputs.mentions())

    updated_dictionary = apply_release(
        inputs.table("drugs"), inputs.table("drug_updates")
    )
    changes = mention_store.backfill_dictionary(
        mention_table, inputs.publications(), inputs.dictionary(), updated_dictionary
    )
    return changes.select("atccode", "source", "line_no", "id", "change")
