"""Queries for the individual cleaning steps and for publication data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxlattice.analytics import quality
from rxlattice.functions.text import is_missing
from rxlattice.operators import cleaning
from rxlattice.queries.inputs import Inputs
from rxlattice.scratch import create_scratch_folder
from rxlattice.sources.outputs import write_parquet


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each publication's title and journal, and flag rows where both are non-empty."""
    raw = Inputs(spark, data_dir).raw_publications()
    return cleaning.clean_text_columns(raw, ["title", "journal"]).selectExpr(
        "source",
        "line_no",
        "title",
        "journal",
        "title <> '' AND journal <> '' AS complete",
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's raw date string and parsed date."""
    raw = Inputs(spark, data_dir).raw_publications()
    dates = raw.selectExpr("source", "line_no", "date AS raw_date", "date")
    return cleaning.normalize_dates(dates, ["date"])


def free_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each publication's date leniently and report its precision."""
    return quality.free_text_dates(Inputs(spark, data_dir).raw_publications())


def fill_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned publication's ID and whether it was generated."""
    raw = Inputs(spark, data_dir).raw_publications()
    cleaned = cleaning.clean_table(raw.withColumn("generated", is_missing(col("id"))))
    return cleaned.select("source", "line_no", "id", "generated")


def publication_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and count data quality issues by source and year received."""
    raw = Inputs(spark, data_dir).raw_publications()
    write_parquet(
        quality.find_invalid_rows(raw),
        f"{create_scratch_folder(spark, 'quality')}/quarantine",
    )
    return quality.quality_report(raw)


def conflicting_publication_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that map to more than one version of a publication."""
    return quality.find_conflicting_ids(Inputs(spark, data_dir).publications())


def journal_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each journal's slash-separated dates are day-first or month-first."""
    return quality.infer_journal_date_order(Inputs(spark, data_dir).raw_publications())


def dates_by_journal_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that were likely misparsed as month-first and reparse them as day-first."""
    return quality.reparse_dates_by_journal_order(
        Inputs(spark, data_dir).raw_publications()
    )


def decode_escaped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode byte escapes in titles and journal names instead of stripping them."""
    return quality.decode_escaped_texts(Inputs(spark, data_dir).raw_publications())


def merge_split_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial records that belong to the same trial."""
    return quality.merge_split_trials(Inputs(spark, data_dir).table("clinical_trials"))


def journal_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each journal name variant to its canonical name."""
    return quality.journal_name_variants(Inputs(spark, data_dir).publications())


def publication_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a group shared by all duplicates of the same publication."""
    return quality.group_duplicate_publications(Inputs(spark, data_dir).publications())


def trial_article_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trials and articles whose titles share at least 80% of their words."""
    return quality.match_trials_to_articles(Inputs(spark, data_dir).publications())
