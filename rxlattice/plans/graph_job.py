"""Job that builds and writes the mention graph from the dictionary and cleaned publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rxlattice import schemas
from rxlattice.operators.cleaning import union_publications
from rxlattice.operators.dictionary import resolve_dictionary
from rxlattice.operators.graph import build_graph
from rxlattice.operators.mentions import find_mentions, find_whole_word_mentions
from rxlattice.operators.pattern_mentions import find_pattern_mentions
from rxlattice.plans.ingest import read_cleaned
from rxlattice.sources.csv_files import read_numbered_csv
from rxlattice.sources.graph_json import write_graph
from rxlattice.sources.outputs import check_no_input_overlap

# Strategies for matching drug names in titles.
MATCHERS = {
    "literal": find_mentions,
    "whole_word": find_whole_word_mentions,
    "regex": find_pattern_mentions,
}


def run_graph_job(
    spark: SparkSession,
    drugs: str,
    articles: str,
    trials: str,
    destination: str,
    matching: str = "literal",
) -> None:
    """Build the graph from three CSV inputs and write it, overwriting any existing graph.

    Fails if the destination overlaps an input or contains anything other than a graph.
    """
    check_no_input_overlap(spark, destination, [drugs, articles, trials])
    cleaned = read_cleaned(spark, articles), read_cleaned(spark, trials)
    write_graph(
        mention_graph(read_dictionary(spark, drugs), *cleaned, matching), destination
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read and resolve the drug dictionary CSV, keeping codes as strings."""
    return resolve_dictionary(read_numbered_csv(spark, path, schemas.DICTIONARY_SCHEMA))


def mention_graph(
    dictionary: DataFrame,
    articles: DataFrame,
    trials: DataFrame,
    matching: str = "literal",
) -> DataFrame:
    """Build the graph from cleaned articles and trials, keeping mention lists in input order."""
    publications = union_publications(
        _add_merge_order(articles), _add_merge_order(trials)
    )
    mentions = MATCHERS[matching](publications, dictionary)
    return build_graph(mentions, dictionary, schemas.MERGE_ORDER)


def _add_merge_order(publications: DataFrame) -> DataFrame:
    """Derive the ``MERGE_ORDER`` sort columns from the line number if they are missing."""
    if not set(schemas.MERGE_ORDER) <= set(publications.columns):
        one = lit(1).cast("bigint")
        sort_columns = dict(zip(schemas.MERGE_ORDER, (one, col(schemas.LINE_NO), one)))
        publications = publications.withColumns(sort_columns)
    return publications.select(*schemas.MERGE_ORDER, *schemas.PUBLICATION_FIELDS)
