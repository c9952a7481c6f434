"""End-to-end pipeline from raw files to the mention graph."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from rxlattice import schemas
from rxlattice.operators.cleaning import (
    ARTICLE_SPEC,
    TRIAL_SPEC,
    CleaningSpec,
    clean_table,
)
from rxlattice.plans.graph_job import mention_graph, read_dictionary, run_graph_job
from rxlattice.plans.ingest import run_cleaning_job, run_merge_job
from rxlattice.sources.csv_files import read_numbered_csv
from rxlattice.sources.graph_json import write_graph
from rxlattice.sources.merging import Source, merge_sources
from rxlattice.sources.outputs import check_no_input_overlap

logger = logging.getLogger(__name__)

# Stage names, also used as subdirectory names under the output path.
CLEANED_TRIALS = "cleaned_trials"
MERGED_ARTICLES = "merged_articles"
CLEANED_ARTICLES = "cleaned_articles"
GRAPH = "drug_graph"
STAGES = (CLEANED_TRIALS, MERGED_ARTICLES, CLEANED_ARTICLES, GRAPH)


@dataclass(frozen=True)
class FlowInputs:
    """Raw input paths, cleaning specs and the strategy for matching drug names to titles."""

    drugs: str
    trials: str
    articles: Sequence[Source]
    trial_spec: CleaningSpec = TRIAL_SPEC
    article_spec: CleaningSpec = ARTICLE_SPEC
    matching: str = "literal"

    def paths(self) -> list[str]:
        """Return all input paths."""
        return [self.drugs, self.trials, *(source.path for source in self.articles)]


def run_flow(
    spark: SparkSession,
    inputs: FlowInputs,
    output_dir: str,
    *,
    write_stages: bool = False,
    overwrite: bool = False,
) -> str:
    """Clean trials, merge and clean articles, then write the graph and return its path.

    By default the stages are fused and only the graph is written. With ``write_stages``,
    intermediate outputs are also written as CSV so that an interrupted run can resume: completed
    stages are skipped, even if stale, unless ``overwrite`` is set. The graph is always rewritten
    and is identical in both modes.
    """
    if write_stages:
        for stage, executed in run_stages(
            spark, inputs, output_dir, overwrite=overwrite
        ):
            logger.info("Stage %s %s", stage, "ran" if executed else "was kept")
    else:
        _run_fused(spark, inputs, f"{output_dir}/{GRAPH}")
    return f"{output_dir}/{GRAPH}"


def run_stages(
    spark: SparkSession, inputs: FlowInputs, output_dir: str, *, overwrite: bool = False
) -> Iterator[tuple[str, bool]]:
    """Write each stage's output in order, yielding ``(stage, executed)`` after each one."""
    trials_path, merged_path, articles_path, graph_path = (
        f"{output_dir}/{stage}" for stage in STAGES
    )
    clean = partial(run_cleaning_job, spark, overwrite=overwrite)

    for destination in (trials_path, merged_path, articles_path, graph_path):
        check_no_input_overlap(spark, destination, inputs.paths())

    report = clean(
        inputs.trials, trials_path, inputs.trial_spec, schema=schemas.RAW_TRIAL_SCHEMA
    )
    yield CLEANED_TRIALS, report is not None

    yield MERGED_ARTICLES, run_merge_job(
        spark, inputs.articles, merged_path, overwrite=overwrite
    )

    report = clean(
        merged_path,
        articles_path,
        inputs.article_spec,
        schema=schemas.MERGED_ARTICLE_SCHEMA,
    )
    yield CLEANED_ARTICLES, report is not None

    run_graph_job(
        spark, inputs.drugs, articles_path, trials_path, graph_path, inputs.matching
    )
    yield GRAPH, True


def _run_fused(spark: SparkSession, inputs: FlowInputs, graph_path: str) -> None:
    check_no_input_overlap(spark, graph_path, inputs.paths())
    raw_trials = read_numbered_csv(spark, inputs.trials, schemas.RAW_TRIAL_SCHEMA)
    raw_articles = merge_sources(spark, inputs.articles, further_columns=False)
    graph = mention_graph(
        read_dictionary(spark, inputs.drugs),
        clean_table(raw_articles, inputs.article_spec),
        clean_table(raw_trials, inputs.trial_spec),
        inputs.matching,
    )
    write_graph(graph, graph_path)
