"""Queries that run the file-based jobs on table exports and read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxlattice import schemas
from rxlattice.operators.cleaning import (
    ARTICLE_SPEC,
    TRIAL_SPEC,
    CleaningSpec,
    clean_table,
)
from rxlattice.operators.graph import build_graph, graph_edges, numbered_mentions
from rxlattice.plans import graph_export
from rxlattice.plans.flow import FlowInputs, run_flow
from rxlattice.plans.graph_job import run_graph_job
from rxlattice.plans.ingest import (
    read_cleaned,
    read_merged,
    run_cleaning_job,
    run_merge_job,
)
from rxlattice.queries.inputs import START_OF_2020, Inputs, received_before
from rxlattice.scratch import create_scratch_folder
from rxlattice.sources import deliveries
from rxlattice.sources.csv_files import read_csv, write_csv
from rxlattice.sources.graph_json import read_graph, write_graph
from rxlattice.sources.merging import Source
from rxlattice.sources.tables import table_path


def clean_trials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw trial CSV to a cleaned CSV with the article schema."""
    return _run_table_cleaning(
        Inputs(spark, data_dir).table("clinical_trials"),
        schemas.RAW_TRIAL_SCHEMA,
        TRIAL_SPEC,
    )


def clean_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw article CSV to a cleaned CSV with parsed dates and no missing IDs."""
    return _run_table_cleaning(
        Inputs(spark, data_dir).table("pubmed"),
        schemas.RAW_ARTICLE_SCHEMA,
        ARTICLE_SPEC,
    )


def merge_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the main article CSV and every readable delivered file into one CSV."""
    folder = create_scratch_folder(spark, "merge")
    run_merge_job(
        spark, _article_sources(Inputs(spark, data_dir), folder), f"{folder}/merged"
    )
    merged = read_merged(spark, f"{folder}/merged")
    return merged.select(
        "origin", "origin_no", "record_no", *schemas.PUBLICATION_FIELDS
    )


def drug_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mention graph from cleaned CSVs and return its edges, including empty lists."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "graph")
    trials = clean_table(inputs.table("clinical_trials"), TRIAL_SPEC)
    run_graph_job(
        spark,
        drugs=export_csv(inputs.table("drugs"), f"{folder}/drugs"),
        articles=export_csv(inputs.articles(), f"{folder}/articles"),
        trials=export_csv(trials, f"{folder}/trials"),
        destination=f"{folder}/graph",
    )
    return graph_edges(read_graph(spark, f"{folder}/graph"), keep_empty_lists=True)


def raw_files_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw files and return the graph edges, including empty lists."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "flow")
    raw_files = FlowInputs(
        drugs=export_csv(inputs.table("drugs"), f"{folder}/drugs"),
        trials=export_csv(inputs.table("clinical_trials"), f"{folder}/trials"),
        articles=_article_sources(inputs, folder),
    )
    graph_path = run_flow(spark, raw_files, f"{folder}/output")
    return graph_edges(read_graph(spark, graph_path), keep_empty_lists=True)


def stored_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph without empty lists and read it back as numbered mentions."""
    inputs = Inputs(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'graph')}/graph"
    write_graph(build_graph(inputs.mentions(), inputs.dictionary()), path, compact=True)
    return numbered_mentions(read_graph(spark, path))


def graph_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nodes and relationships for a graph database, and return the relationships."""
    folder = create_scratch_folder(spark, "export")
    graph_export.export_graph(Inputs(spark, data_dir).mentions(), folder)
    return graph_export.read_relationships(spark, folder)


def csv_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse article records from the delivered CSV files."""
    return deliveries.scan_articles(_read_deliveries(spark, data_dir, "csv"))


def json_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse article records from the delivered JSON files."""
    return deliveries.scan_articles(_read_deliveries(spark, data_dir, "json"))


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the delivered JSON records into values keyed by dotted column name."""
    return deliveries.scan_values(_read_deliveries(spark, data_dir, "json"))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and record count of each delivered file."""
    return deliveries.load_report(Inputs(spark, data_dir).table("pubmed_files"))


def csv_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare write modes by exporting articles received before 2020, then the rest, to one path.

    Mode ``keep`` preserves the first export, while ``overwrite`` replaces it with the second.
    """
    articles = Inputs(spark, data_dir).table("pubmed")
    folder = create_scratch_folder(spark, "modes")
    before_2020 = received_before(START_OF_2020)

    def export_twice(mode: str) -> DataFrame:
        for batch_filter in (before_2020, ~before_2020):
            export_csv(
                articles.filter(batch_filter),
                f"{folder}/{mode}",
                overwrite=mode == "overwrite",
            )
        exported = read_csv(spark, f"{folder}/{mode}", schemas.RAW_ARTICLE_SCHEMA)
        return exported.select(lit(mode).alias("mode"), "*")

    return export_twice("keep").union(export_twice("overwrite"))


def export_csv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write ``df`` as CSV without the ``received_at`` column and return the path."""
    write_csv(df.drop("received_at"), path, overwrite=overwrite)
    return path


def _run_table_cleaning(df: DataFrame, schema: str, spec: CleaningSpec) -> DataFrame:
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "cleaning")
    raw_path = export_csv(df, f"{folder}/raw")
    run_cleaning_job(spark, raw_path, f"{folder}/cleaned", spec, schema=schema)
    return read_cleaned(spark, f"{folder}/cleaned")


def _article_sources(inputs: Inputs, folder: str) -> list[Source]:
    return [
        Source(
            "pubmed", export_csv(inputs.table("pubmed"), f"{folder}/articles"), "csv"
        ),
        Source(
            "pubmed_files", table_path(inputs.data_dir, "pubmed_files"), "deliveries"
        ),
    ]


def _read_deliveries(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    return deliveries.filter_by_format(
        Inputs(spark, data_dir).table("pubmed_files"), file_format
    )
