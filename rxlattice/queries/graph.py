"""Queries on the mention graph: journals, related drugs, trends and networks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rxlattice.analytics import journals, network, sketches, trends
from rxlattice.operators.mentions import find_mentions_of
from rxlattice.queries.inputs import Inputs
from rxlattice.schemas import ARTICLES
from rxlattice.scratch import materialize, create_scratch_folder
from rxlattice.sources.outputs import write_parquet


def journals_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each drug's distinct journals, mentions per source, and first and last dates."""
    inputs = Inputs(spark, data_dir)
    return journals.journals_per_drug(inputs.mentions(), inputs.dictionary())


def drug_journal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention counts and dates for each drug-journal pair."""
    return journals.drug_journal_links(Inputs(spark, data_dir).mentions())


def top_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal that mentions the most distinct drugs."""
    return journals.top_journal(Inputs(spark, data_dir).mentions())


def widest_drug_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the drug found in the most journals, return the journal of its most frequent mention."""
    inputs = Inputs(spark, data_dir)
    find_drug_mentions = partial(find_mentions_of, inputs.publications())
    return journals.top_journal_for_most_covered_drug(
        inputs.mentions(), inputs.dictionary(), mentions_of=find_drug_mentions
    )


def shared_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journals with articles on both of the top two drugs by article mention count."""
    article_mentions = (
        Inputs(spark, data_dir).mentions().filter(col("source") == ARTICLES)
    )
    links = materialize(
        article_mentions.groupBy("atccode", "source", "journal").count()
    )
    drug_totals = links.groupBy("atccode").agg(F.sum("count").alias("n"))
    top_codes = [
        row.atccode for row in drug_totals.orderBy(desc("n"), "atccode").take(2)
    ]
    return journals.shared_journals(
        links, *(top_codes if len(top_codes) == 2 else (None, None))
    )


def related_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each drug, find the other drugs mentioned by articles in the same journals."""
    return journals.related_drugs(Inputs(spark, data_dir).mentions()).drop("n_journals")


def related_drugs_pubmed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each drug, find drugs that share a journal, excluding journals with trial mentions."""
    return journals.related_drugs(
        Inputs(spark, data_dir).mentions(), exclude_trial_journals=True
    )


def top_drugs_per_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most mentioned drugs in each journal."""
    return journals.top_drugs_per_journal(Inputs(spark, data_dir).mentions())


def similar_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each journal, find the five journals with the most similar sets of mentioned drugs."""
    return journals.similar_journals(Inputs(spark, data_dir).mentions())


def monthly_drug_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly mentions per drug, with a trailing 12 months and share of all publications."""
    return trends.monthly_trend(Inputs(spark, data_dir).publications_and_mentions())


def drug_mention_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a drug's mentions spike relative to the preceding year."""
    return trends.detect_mention_spikes(Inputs(spark, data_dir).mentions())


def drug_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mentions by ATC code, class and group without double-counting publications."""
    return trends.class_rollup(Inputs(spark, data_dir).mentions())


def trial_to_article_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trial of a drug to the next article on that drug in the same journal."""
    return trends.trial_to_article_lag(Inputs(spark, data_dir).mentions())


def drug_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug pairs that co-occur in a title, with their lift over chance."""
    return network.co_mentions(Inputs(spark, data_dir).publications_and_mentions())


def drug_co_mention_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of drugs linked by strong co-mention edges."""
    return network.co_mention_families(Inputs(spark, data_dir).mentions())


def drug_co_mention_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's distance in co-mention hops from the most mentioned drug."""
    return network.co_mention_distance(Inputs(spark, data_dir).mentions())


def drug_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of drugs that are studied together."""
    return network.drug_communities(Inputs(spark, data_dir).mentions())


def drug_journal_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the drugs and journals in the mention graph."""
    return network.drug_journal_pagerank(Inputs(spark, data_dir).mentions())


def approx_drug_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct publication and journal counts per drug from stored yearly sketches."""
    yearly_sketches = sketches.build_drug_reach_sketches(
        Inputs(spark, data_dir).mentions()
    )
    return sketches.estimate_drug_reach(
        write_parquet(
            yearly_sketches, f"{create_scratch_folder(spark, 'reach')}/sketches"
        )
    )
