"""Data quality reports for ingested publications, and repairs beyond basic cleaning.

``raw`` is the union of uncleaned articles and trials with a ``source`` column, and
``publications`` is the same data after cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    split,
    struct,
    when,
    year,
)

from rxlattice.functions.dates import (
    period_start_date,
    free_text_date_parts,
    parse_date,
    infer_date_precision,
)
from rxlattice.functions.identifiers import fingerprint
from rxlattice.functions.text import (
    LETTER_OR_DIGIT,
    clean_text,
    decode_escapes,
    has_escapes,
    is_missing,
    null_if_missing,
    normalize_name,
    words,
)
from rxlattice.operators.cleaning import (
    clean_text_columns,
    fill_missing_ids,
    normalize_dates,
)
from rxlattice.operators.components import connected_components
from rxlattice.operators.joins import join_salted, lookup_join
from rxlattice.operators.similarity_join import jaccard_join
from rxlattice.schemas import ARTICLES, PUBLICATION_FIELDS, TRIALS
from rxlattice.scratch import materialize

_SLASH_DATE = r"\A\d{1,2}/\d{1,2}/\d{4}\z"


def find_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops or leaves with a null date, with ``reasons``."""
    reasons = concat_ws(
        ",",
        when(clean_text(col("title")) == "", "no_title"),
        when(clean_text(col("journal")) == "", "no_journal"),
        when(parse_date(col("date")).isNull(), "bad_date"),
    )
    return raw.withColumn("reasons", reasons).filter("reasons <> ''")


def quality_report(raw: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops or repairs, per source and year received.

    Invalid dates, generated ids and duplicates are counted among retained rows. A duplicate
    matches an earlier row of its source, from any year, on all four cleaned fields.
    """
    cleaned = normalize_dates(clean_text_columns(raw, ["title", "journal"]), ["date"])
    flagged = cleaned.withColumn("generated_id", is_missing(col("id")))
    rows = materialize(
        fill_missing_ids(flagged, id_from=["date", "journal", "title"]).select(
            "source",
            "line_no",
            "generated_id",
            year("received_at").alias("received_year"),
            expr("title = '' AS no_title"),
            expr("journal = '' AS no_journal"),
            isnull("date").alias("bad_date"),
            fingerprint(*PUBLICATION_FIELDS).alias("content"),
        )
    )
    is_retained = expr("NOT (no_title OR no_journal)")
    keys = ["source", "received_year"]
    counts = rows.groupBy(keys).agg(
        count("*").alias("n_rows"),
        count_if("no_title").alias("n_no_title"),
        count_if("no_journal").alias("n_no_journal"),
        count_if(~is_retained).alias("n_dropped"),
        count_if(is_retained & col("bad_date")).alias("n_bad_date"),
        count_if(is_retained & col("generated_id")).alias("n_generated_id"),
    )
    distinct_counts = (
        rows.filter(is_retained)
        .groupBy("source", "content")
        .agg(min_by("received_year", "line_no").alias("received_year"))
        .groupBy(keys)
        .agg(count("*").alias("n_originals"))
    )
    n_duplicates = expr("n_rows - n_dropped - coalesce(n_originals, 0)")
    report = counts.join(distinct_counts, keys, "left").withColumn(
        "n_repeats", n_duplicates
    )
    return report.drop("n_originals")


def find_conflicting_ids(publications: DataFrame) -> DataFrame:
    """Find ids with more than one distinct combination of title, date and journal."""
    version = fingerprint("title", "date", "journal").alias("version")
    return (
        publications.select("source", "id", "line_no", version)
        .groupBy("source", "id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("version").alias("n_versions"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter("n_versions > 1")
    )


def infer_journal_date_order(raw: DataFrame) -> DataFrame:
    """Infer each journal's day/month order from its unambiguous slash-separated dates."""
    journal = clean_text(col("journal")).alias("journal")
    dates = raw.filter(col("date").rlike(_SLASH_DATE)).select(
        journal, "date", split("date", "/").cast("array<int>").alias("parts")
    )
    first = col("parts")[0]
    second = col("parts")[1]
    counts = (
        dates.filter((col("journal") != "") & parse_date(col("date")).isNotNull())
        .groupBy("journal")
        .agg(
            count_if(first > 12).alias("n_day_first"),
            count_if(second > 12).alias("n_month_first"),
            count_if((first <= 12) & (second <= 12) & (first != second)).alias(
                "n_ambiguous"
            ),
        )
    )
    has_day_first = col("n_day_first") > 0
    has_month_first = col("n_month_first") > 0
    date_order = (
        when(has_day_first & has_month_first, "mixed")
        .when(has_day_first, "day_first")
        .when(has_month_first, "month_first")
        .otherwise("unknown")
    )
    return counts.withColumn("date_order", date_order)


def reparse_dates_by_journal_order(raw: DataFrame) -> DataFrame:
    """Return rows whose date changes when parsed in their journal's majority day/month order."""
    day_first_journals = (
        infer_journal_date_order(raw)
        .filter("n_day_first > n_month_first")
        .select("journal")
    )
    rows = clean_text_columns(raw.filter(col("date").contains("/")), ["journal"])
    parsed = rows.join(materialize(day_first_journals), "journal", "left_semi").select(
        "source",
        "line_no",
        "journal",
        col("date").alias("raw_date"),
        parse_date(col("date")).alias("month_first_date"),
        parse_date(col("date"), day_first=True).alias("date"),
    )
    return parsed.filter("date <> month_first_date")


def free_text_dates(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse free-text dates, including partial ones.

    A partial date resolves to the first day of its period, and ``precision`` records its
    granularity. Both are null if the text contains no date or an invalid one.
    """
    parts = free_text_date_parts(col("date"), day_first).alias("parts")
    with_parts = raw.select("source", "line_no", col("date").alias("raw_date"), parts)
    parsed = with_parts.withColumn("date", period_start_date(col("parts")))
    precision = when(col("date").isNotNull(), infer_date_precision(col("parts")))
    return parsed.withColumn("precision", precision).drop("parts")


def decode_escaped_texts(raw: DataFrame) -> DataFrame:
    """Return the decoded text of each title and journal that contains byte escapes."""
    texts = raw.unpivot(["source", "line_no"], ["title", "journal"], "field", "text")
    return texts.filter(has_escapes(col("text"))).select(
        "source", "line_no", "field", decode_escapes(col("text")).alias("decoded")
    )


def merge_split_trials(raw_trials: DataFrame) -> DataFrame:
    """Merge records by cleaned title and date, taking the first non-null id and journal.

    Records with a null date are never merged.
    """
    records = raw_trials.select(
        "line_no",
        null_if_missing(col("id")).alias("id"),
        clean_text(col("scientific_title")).alias("title"),
        parse_date(col("date")).alias("date"),
        nullif(clean_text(col("journal")), lit("")).alias("journal"),
    ).filter("title <> ''")

    def first_non_null(name: str) -> Column:
        return min_by(name, when(col(name).isNotNull(), col("line_no"))).alias(name)

    return (
        records.groupBy("title", "date", when(isnull("date"), col("line_no")))
        .agg(
            F.min("line_no").alias("line_no"),
            first_non_null("id"),
            first_non_null("journal"),
            count("*").alias("n_records"),
        )
        .select("line_no", *PUBLICATION_FIELDS, "n_records")
    )


def journal_name_variants(publications: DataFrame) -> DataFrame:
    """Map each journal name to its most frequent spelling, ignoring case and punctuation."""
    variants = materialize(
        publications.groupBy("journal")
        .agg(count("*").alias("n_rows"))
        .withColumn("key", normalize_name(col("journal")))
    )
    most_frequent = min_by("journal", struct(-col("n_rows"), "journal"))
    canonical_names = variants.groupBy("key").agg(most_frequent.alias("standard_name"))
    return lookup_join(variants, canonical_names, "key").select(
        "journal", "standard_name", "n_rows"
    )


def group_duplicate_publications(publications: DataFrame) -> DataFrame:
    """Group duplicates within each source, returning each row's group size and first line number.

    Rows match transitively on id, or on date and lower-cased title. The connected components
    graph has one node per id and edges only where a title has several ids, so it is much
    smaller than the table and does not grow with exact duplicates.
    """
    title_date_key = fingerprint("source", lower("title"), "date")
    rows = materialize(
        publications.select(
            "source",
            "line_no",
            concat_ws(":", "source", "id").alias("node"),
            when(col("date").isNotNull(), title_date_key).alias("title"),
        )
    )
    dated_rows = rows.filter("title IS NOT NULL")
    shared_titles = (
        dated_rows.groupBy("title")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub <> last")
    )
    edges = lookup_join(dated_rows, shared_titles, "title").selectExpr(
        "node AS a", "hub AS b"
    )

    with_components = join_salted(
        rows.drop("title"), connected_components(edges), "node", "left"
    )
    group_id = coalesce("component", "node").alias("group")
    members = materialize(with_components.select("source", "line_no", group_id))
    duplicate_groups = (
        members.groupBy("group")
        .agg(F.min("line_no").alias("first_line"), count("*").alias("size"))
        .filter("size > 1")
    )
    return join_salted(members, duplicate_groups, "group", "left").selectExpr(
        "source",
        "line_no",
        "coalesce(first_line, line_no) AS group_line_no",
        "coalesce(size, 1) AS group_size",
    )


def match_trials_to_articles(
    publications: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Pair trials and articles whose title words have Jaccard similarity >= ``threshold``."""
    title_words = words(col("title"), LETTER_OR_DIGIT).alias("words")
    titles = publications.select("source", col("line_no").alias("id"), title_words)
    trials, articles = (
        titles.filter(col("source") == source) for source in (TRIALS, ARTICLES)
    )
    matches = jaccard_join(trials, articles, threshold)
    return matches.toDF("trial_line_no", "article_line_no", "similarity")
