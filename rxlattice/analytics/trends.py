"""Mention trends over time and rollups over the drug code hierarchy.

Mentions are aggregated per day or month before any window function runs, so window partitions
are bounded by the number of dates regardless of how often a drug is mentioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    lag,
    last,
    lit,
    some,
    struct,
    substring,
    trunc,
    when,
)

from rxlattice.functions.columns import coalesce_zero
from rxlattice.functions.dates import month_number
from rxlattice.operators.joins import lookup_join
from rxlattice.schemas import ARTICLES, TRIALS
from rxlattice.scratch import materialize

# Maps each level of the code hierarchy to its prefix length.
CODE_LEVELS = {"code": None, "class": 3, "group": 1, "all": 0}


def monthly_trend(mentions: DataFrame) -> DataFrame:
    """Compute each drug's monthly mentions, rolling 12-month total and monthly publication share.

    The input must contain the mentions plus one row per publication with a null code.
    """
    monthly = _monthly_mentions(mentions)
    totals = monthly.filter("atccode IS NULL").selectExpr(
        "month", "n_mentions AS n_publications"
    )
    return (
        monthly.filter("atccode IS NOT NULL")
        .withColumn("n_trailing_year", _rolling_mention_count(-11, 0))
        .join(totals, "month")
        .withColumn("share", col("n_mentions") / col("n_publications"))
        .select("atccode", "month", "n_mentions", "n_trailing_year", "share")
    )


def detect_mention_spikes(
    mentions: DataFrame, min_mentions: int = 5, factor: float = 3
) -> DataFrame:
    """Find months in which a drug's mentions reach ``factor`` times its prior 12-month mean.

    The first twelve months of the data are excluded because they lack a full year of history.
    """
    monthly = _monthly_mentions(mentions)
    first_eligible_month = add_months(monthly.select(F.min("month")).scalar(), 12)
    n_mentions = col("n_mentions")
    n_prior_year = col("year_before")
    return (
        monthly.withColumn("year_before", _rolling_mention_count(-12, -1))
        .filter(
            (n_mentions >= min_mentions) & (12 * n_mentions >= factor * n_prior_year)
        )
        .filter(col("month") >= first_eligible_month)
        .select("atccode", "month", "n_mentions", (n_prior_year / 12).alias("baseline"))
    )


def _month() -> Column:
    return trunc("date", "month").alias("month")


def _monthly_mentions(mentions: DataFrame) -> DataFrame:
    counts = mentions.groupBy("atccode", _month()).agg(count("*").alias("n_mentions"))
    return materialize(counts).filter("month IS NOT NULL")


def _rolling_mention_count(start_offset: int, end_offset: int) -> Column:
    window = Window.partitionBy("atccode").orderBy(month_number("month"))
    return coalesce_zero(
        F.sum("n_mentions").over(window.rangeBetween(start_offset, end_offset))
    )


def class_rollup(mentions: DataFrame) -> DataFrame:
    """Count mentions, drugs, publications and journals at each level of ``CODE_LEVELS``.

    A publication that mentions two drugs of a class counts once for that class. It is attributed
    only to the first of its sorted codes with each prefix, which makes the counts additive.
    """

    def code_prefix(code_col: str, length: int | None) -> Column:
        return col(code_col) if length is None else substring(code_col, 1, length)

    publication_window = Window.partitionBy("source", "line_no").orderBy("atccode")
    publication_counts = [
        count_if(
            ~code_prefix("atccode", length).eqNullSafe(
                code_prefix("code_before", length)
            )
        )
        for length in CODE_LEVELS.values()
    ]
    drug_journal_counts = (
        mentions.withColumn("code_before", lag("atccode").over(publication_window))
        .groupBy("atccode", "journal")
        .agg(count("*").alias("n_mentions"), array(*publication_counts).alias("firsts"))
    )
    levels = [
        struct(
            lit(level).alias("level"),
            code_prefix("atccode", length).alias("prefix"),
            col("firsts")[index].alias("n_publications"),
        )
        for index, (level, length) in enumerate(CODE_LEVELS.items())
    ]
    return (
        drug_journal_counts.select("*", inline(array(*levels)))
        .groupBy("level", "prefix")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            count_distinct("atccode").alias("n_drugs"),
            F.sum("n_publications").alias("n_publications"),
            count_distinct("journal").alias("n_journals"),
        )
    )


def trial_to_article_lag(mentions: DataFrame) -> DataFrame:
    """Match each dated trial mention to the next article on that drug in the same journal.

    Same-day articles are included. Ties on date are broken by the lowest line number.
    """
    keys = ["atccode", "journal", "date"]
    dated_mentions = materialize(mentions.select(*keys, "source", "line_no")).filter(
        "date IS NOT NULL"
    )
    article_line = when(col("source") == ARTICLES, col("line_no"))
    daily = dated_mentions.groupBy(keys).agg(
        F.min(article_line).alias("line_no"),
        some(article_line.isNull()).alias("has_trial"),
    )
    date_desc_window = Window.partitionBy("atccode", "journal").orderBy(desc("date"))
    article = when(col("line_no").isNotNull(), struct("date", "line_no"))
    trial_days = (
        daily.withColumn("next", last(article, ignorenulls=True).over(date_desc_window))
        .filter("has_trial")
        .select(*keys, "next")
    )
    return lookup_join(
        dated_mentions.filter(col("source") == TRIALS), trial_days, keys
    ).select(
        "atccode",
        col("line_no").alias("trial_line_no"),
        "journal",
        col("date").alias("trial_date"),
        col("next.line_no").alias("article_line_no"),
        datediff("next.date", "date").alias("lag_days"),
    )
