"""Queries that replay the input tables through a streaming job and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlattice.plans.article_store import ArticleStore
from rxlattice.queries.inputs import Inputs
from rxlattice.scratch import create_scratch_folder
from rxlattice.streaming import articles, mentions, sales
from rxlattice.streaming.jobs import replay


class _StreamReplay(Inputs):
    """Input tables replayed as streams, with a new ``output`` folder for the consuming job."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self.folder = create_scratch_folder(spark, "stream")
        self.output = f"{self.folder}/output"

    def stream(self, name: str, arrival: str = "received_at") -> DataFrame:
        return replay(self.table(name), f"{self.folder}/{name}", arrival)

    def mention_stream(self) -> DataFrame:
        streams = self.stream("pubmed"), self.stream("clinical_trials")
        return mentions.mention_stream(*streams, self.dictionary())


def stream_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions from article files as they arrive."""
    run = _StreamReplay(spark, data_dir)
    files = run.stream("pubmed_files")
    return articles.start_file_mentions(files, run.dictionary(), run.output).finish()


def stream_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the article stream."""
    run = _StreamReplay(spark, data_dir)
    return articles.start_distinct_articles(run.stream("pubmed"), run.output).finish()


def stream_article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of out-of-order revisions and return the current articles."""
    run = _StreamReplay(spark, data_dir)
    store = ArticleStore(spark, run.output)
    store.initialize(run.articles())
    revisions = run.stream("pubmed_revisions", arrival="revision_no")
    return articles.start_revisions(revisions, store, run.output).finish()


def stream_weekly_drug_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly mention counts per drug as publications arrive."""
    run = _StreamReplay(spark, data_dir)
    return mentions.start_weekly_counts(run.mention_stream(), run.output).finish()


def stream_first_journal_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the first-seen mention for each journal-drug pair."""
    run = _StreamReplay(spark, data_dir)
    return mentions.start_first_mentions(run.mention_stream(), run.output).finish()


def stream_top_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top ten journals by distinct drugs mentioned."""
    run = _StreamReplay(spark, data_dir)
    return mentions.start_top_journals(run.mention_stream(), run.output).finish()


def stream_trial_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that arrive within 30 days of a trial of the same drug."""
    run = _StreamReplay(spark, data_dir)
    return mentions.start_trial_follow_up(run.mention_stream(), run.output).finish()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue from the transaction stream and count late-arriving lines."""
    run = _StreamReplay(spark, data_dir)
    return sales.start_daily_sales(run.stream("transaction_lines"), run.output).finish()


def stream_client_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's yearly furniture and decoration revenue as transaction lines arrive."""
    run = _StreamReplay(spark, data_dir)
    lines = run.stream("transaction_lines")
    return sales.start_client_category_sales(lines, run.products(), run.output).finish()
