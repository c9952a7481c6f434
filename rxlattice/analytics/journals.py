"""Reports on drug mentions by journal.

Each takes a table of mentions: either the output of matching or the edges of a stored graph.
Journal names are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    size,
    some,
    sort_array,
    struct,
)

from rxlattice.functions.columns import counts_by_source, source_rank
from rxlattice.operators.nearest_sets import nearest_sets
from rxlattice.operators.ordering import top_per_group
from rxlattice.operators.pairs import count_pairs
from rxlattice.operators.traversal import symmetrize_edges
from rxlattice.schemas import ARTICLES, PUBLICATION_FIELDS, SOURCES, TRIALS
from rxlattice.scratch import materialize


def drug_journal_links(mentions: DataFrame) -> DataFrame:
    """Return one row per code and journal, with mention counts by source and their date range."""
    return mentions.groupBy("atccode", "journal").agg(
        *counts_by_source(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def journals_per_drug(mentions: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the journal count, mention counts and date range for every code in ``codes``."""
    count_cols = [f"n_{source}" for source in SOURCES]
    return (
        drug_journal_links(mentions)
        .unionByName(codes.select("atccode"), allowMissingColumns=True)
        .groupBy("atccode")
        .agg(
            count("journal").alias("n_journals"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .fillna(0, count_cols)
    )


def drugs_per_journal(mentions: DataFrame) -> DataFrame:
    """Count the distinct codes each journal mentions, as ``(journal, n_drugs)``."""
    return mentions.groupBy("journal").agg(count_distinct("atccode").alias("n_drugs"))


def top_journal(mentions: DataFrame) -> DataFrame:
    """Return the journal with the most distinct drugs, and ``n_tied``. Ties are broken by name."""
    return (
        drugs_per_journal(mentions)
        .groupBy("n_drugs")
        .agg(F.min("journal").alias("journal"), count("*").alias("n_tied"))
        .orderBy(desc("n_drugs"))
        .limit(1)
        .select("journal", "n_drugs", "n_tied")
    )


def top_journal_for_most_covered_drug(
    mentions: DataFrame,
    codes: DataFrame,
    list_order: str = "line_no",
    mentions_of: Callable[[Row], DataFrame] | None = None,
) -> DataFrame:
    """Find the drug in the most journals and return the journal of its most duplicated mention.

    Duplicates must match on id, title, date and journal, so the result may not be the drug's
    most frequent journal. Drug ties are broken by the lowest ``drug_position`` in ``codes``, and
    mention ties by source (articles before trials), then by ``list_order``.
    ``mentions_of`` is an optional, cheaper lookup of the mentions for one row of ``codes``.
    """
    top_drug = (
        mentions.groupBy("atccode")
        .agg(count_distinct("journal").alias("n_journals"))
        .join(codes, "atccode")
        .orderBy(desc("n_journals"), "drug_position")
        .first()
    )
    code, n_journals = (
        (top_drug.atccode, top_drug.n_journals) if top_drug else (None, 0)
    )
    if top_drug and mentions_of:
        mentions = mentions_of(top_drug)
    sort_key = struct(source_rank(), list_order)
    return (
        mentions.filter(col("atccode") == code)
        .groupBy("atccode", *PUBLICATION_FIELDS)
        .agg(count("*").alias("repeats"), F.min(sort_key).alias("first_place"))
        .orderBy(desc("repeats"), "first_place")
        .limit(1)
        .withColumn("n_journals", lit(n_journals).cast("bigint"))
        .select("atccode", "n_journals", "journal", "repeats")
    )


def shared_journals(
    mentions: DataFrame, code_a: str | None, code_b: str | None
) -> DataFrame:
    """Find journals whose articles mention both drugs, not necessarily in the same article."""
    pair = lit(code_a).cast("string"), lit(code_b).cast("string")
    return (
        mentions.filter((col("source") == ARTICLES) & col("atccode").isin(*pair))
        .groupBy("journal")
        .agg(least(*(some(col("atccode") == code) for code in pair)).alias("has_both"))
        .filter("has_both")
        .select(*pair, "journal")
        .toDF("atccode_a", "atccode_b", "journal")
    )


def related_drugs(
    mentions: DataFrame, target: str | None = None, exclude_trial_journals: bool = False
) -> DataFrame:
    """Find pairs of drugs with articles in the same journals.

    Returns ``(target_atccode, related_atccode, n_journals)``. If ``target`` is omitted, every
    drug is a target; an unknown target returns no rows. ``exclude_trial_journals`` excludes
    journals that mention any drug in a trial. Each journal is first aggregated to its set of
    codes, whose size is bounded by the drug dictionary.
    """
    if not exclude_trial_journals:
        mentions = mentions.filter(col("source") == ARTICLES)
    journals = (
        _collect_codes_per_journal(
            mentions, some(col("source") == TRIALS).alias("has_trials")
        )
        .filter("NOT has_trials")
        .select("items", lit(1).alias("weight"))
    )
    if target is None:
        pairs = symmetrize_edges(count_pairs(materialize(journals)))
    else:
        related_code = explode(array_remove("items", target))
        target_journals = journals.filter(array_contains("items", target))
        pairs = (
            target_journals.select(lit(target), related_code)
            .toDF("a", "b")
            .groupBy("a", "b")
            .count()
        )
    return pairs.toDF("target_atccode", "related_atccode", "n_journals")


def top_drugs_per_journal(mentions: DataFrame, k: int = 3) -> DataFrame:
    """Return each journal's ``k`` most mentioned drugs, with their ``share`` of its mentions."""
    counts = mentions.groupBy("journal", "atccode").agg(count("*").alias("n_mentions"))
    total = F.sum("n_mentions").over(Window.partitionBy("journal"))
    shares = counts.withColumn("share", col("n_mentions") / total)
    return top_per_group(shares, "journal", [desc("n_mentions"), "atccode"], k).select(
        "journal", "rank", "atccode", "n_mentions", "share"
    )


def similar_journals(mentions: DataFrame, k: int = 5, min_drugs: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours by drug set among journals with ``min_drugs`` or more."""
    code_sets = (
        _collect_codes_per_journal(mentions)
        .filter(size("items") >= min_drugs)
        .toDF("name", "items")
    )
    return nearest_sets(code_sets, k).withColumnsRenamed(
        {"name": "journal", "other": "other_journal"}
    )


def _collect_codes_per_journal(mentions: DataFrame, *aggregates: Column) -> DataFrame:
    links = mentions.select("journal", "atccode", "source").distinct()
    codes = sort_array(collect_set("atccode")).alias("items")
    return links.groupBy("journal").agg(codes, *aggregates)
