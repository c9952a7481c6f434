"""Input tables and the derived views shared by most queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rxlattice.operators.cleaning import clean_table, union_publications
from rxlattice.operators.dictionary import resolve_dictionary
from rxlattice.operators.mentions import find_mentions, with_named_mentions
from rxlattice.sources.tables import read_table

START_OF_2020 = dt.date(2020, 1, 1)


class Inputs:
    """Accessors for the tables in ``data_dir``. Each method returns a new, lazy DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def dictionary(self) -> DataFrame:
        """Return the drug dictionary with one row per ATC code."""
        return resolve_dictionary(self.table("drugs"))

    def raw_publications(self) -> DataFrame:
        """Return the union of raw articles and trials."""
        return union_publications(self.table("pubmed"), self.table("clinical_trials"))

    def publications(self) -> DataFrame:
        """Return cleaned articles and trials."""
        return clean_table(self.raw_publications())

    def articles(self) -> DataFrame:
        """Return cleaned articles."""
        return clean_table(self.table("pubmed"))

    def mentions(self) -> DataFrame:
        """Return one row per cleaned publication and drug mentioned in its title."""
        return find_mentions(self.publications(), self.dictionary())

    def publications_and_mentions(self) -> DataFrame:
        """Return the mentions plus one row per publication with a null code, in a single pass."""
        return with_named_mentions(self.publications(), self.dictionary())

    def lines(self) -> DataFrame:
        """Return the transaction lines."""
        return self.table("transaction_lines")

    def products(self) -> DataFrame:
        """Return the product catalogue."""
        return self.table("product_nomenclature")


def received_before(cutoff_date: dt.date) -> Column:
    """Build a predicate for rows received before the start of ``cutoff_date``."""
    return col("received_at") < lit(cutoff_date).cast("timestamp_ntz")
