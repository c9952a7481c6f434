"""Queries that match the drug dictionary against titles and assess match quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlattice.operators import mentions
from rxlattice.operators.dictionary import audit_dictionary
from rxlattice.operators.pattern_mentions import find_pattern_mentions
from rxlattice.queries.inputs import Inputs
from rxlattice.schemas import PUBLICATION_FIELDS

_MENTION_KEY = ("atccode", "source", "line_no")


def drug_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles and trials that mention each drug, with their journal and date."""
    return Inputs(spark, data_dir).mentions().select(*_MENTION_KEY, *PUBLICATION_FIELDS)


def drug_mentions_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions by treating each drug name as a regular expression."""
    inputs = Inputs(spark, data_dir)
    matches = find_pattern_mentions(inputs.publications(), inputs.dictionary())
    return matches.select(*_MENTION_KEY, "id", "journal")


def whole_word_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions where the drug name matches on word boundaries."""
    inputs = Inputs(spark, data_dir)
    matches = mentions.find_whole_word_mentions(
        inputs.publications(), inputs.dictionary()
    )
    return matches.select(*_MENTION_KEY, "id", "journal")


def misspelled_drug_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publications that exact matching misses because a drug name is off by one character."""
    inputs = Inputs(spark, data_dir)
    return mentions.find_misspelled_mentions(inputs.publications(), inputs.dictionary())


def unlisted_drug_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title words that share a suffix with known drug names but have no dictionary match."""
    inputs = Inputs(spark, data_dir)
    return mentions.find_unlisted_terms(inputs.publications(), inputs.dictionary())


def drug_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effective dictionary rows and the names that cause duplicate or false mentions."""
    return audit_dictionary(Inputs(spark, data_dir).table("drugs"))
