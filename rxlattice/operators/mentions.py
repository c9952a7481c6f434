"""Find drug mentions in publication titles.

Every function takes cleaned publications and a resolved dictionary. A mention is a publication
row plus the ``atccode`` of a drug named in its title. The mentions table is the edge list used by
all graph reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    left,
    levenshtein,
    lit,
    lower,
    right,
    sequence,
    xxhash64,
)

from rxlattice.functions.text import LETTER, contains_whole_word, words
from rxlattice.operators.dictionary import search_names
from rxlattice.operators.joins import lookup_join
from rxlattice.operators.substring_join import join_contained
from rxlattice.scratch import materialize


def find_mentions(publications: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per publication and code whose drug name occurs in the title, ignoring case.

    Names are matched as literal substrings, including inside longer words. Supports streaming.
    """
    names = search_names(dictionary)
    return join_contained(publications, lower("title"), names, "name").drop("name")


def find_mentions_of(publications: DataFrame, entry: Row) -> DataFrame:
    """Like :func:`find_mentions`, for a single dictionary entry, which needs no index."""
    matches = publications.filter(lower("title").contains(lower(lit(entry.drug))))
    return matches.withColumn("atccode", lit(entry.atccode))


def with_named_mentions(publications: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return mentions with the lowercase ``name``, plus one null-code row per publication."""
    names = search_names(dictionary)
    return join_contained(
        publications, lower("title"), names, "name", with_bare_rows=True
    )


def find_whole_word_mentions(
    publications: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return mentions where the drug name occurs at least once as a whole word."""
    title = lower("title")
    names = search_names(dictionary)
    matches = join_contained(
        publications, title, names, "name", accept=contains_whole_word
    )
    return matches.drop("name")


def find_misspelled_mentions(
    publications: DataFrame, dictionary: DataFrame, min_letters: int = 8
) -> DataFrame:
    """Find mentions missed by exact matching, where a title ``word`` is one edit from a drug name.

    Only single-word names of at least ``min_letters`` letters are considered, and words that are
    themselves drug names are excluded. A single edit leaves one half of a word intact, so the
    prefix and suffix serve as blocking keys, and Levenshtein distance is computed only for pairs
    that share one.
    """
    names = materialize(search_names(dictionary))
    name, word = col("name"), col("word")
    name_keys = (
        _one_word_names(names, min_letters)
        .withColumn("length", explode(sequence(F.length(name) - 1, F.length(name) + 1)))
        .select(
            "atccode",
            "name",
            explode(_prefix_suffix_keys(name, col("length"))).alias("half"),
        )
    )
    long_words = publications.select(
        "source", "line_no", "title", explode(words(col("title"))).alias("word")
    ).filter(F.length(word) >= min_letters - 1)
    unlisted = lookup_join(
        long_words, names.select(name.alias("word")), "word", "left_anti"
    )
    word_keys = unlisted.withColumn(
        "half", explode(_prefix_suffix_keys(word, F.length(word)))
    )
    return (
        lookup_join(word_keys, name_keys, "half")
        .filter((levenshtein(word, name, 1) == 1) & ~lower("title").contains(name))
        .groupBy("atccode", "source", "line_no")
        .agg(F.min(word).alias("word"))
    )


def _prefix_suffix_keys(text: Column, length: Column) -> Column:
    """Build prefix and suffix join keys for ``text``, split as for a word of ``length`` letters."""
    prefix_len = (length / 2).cast("int")
    return array(
        xxhash64(length, left(text, prefix_len)),
        xxhash64(-length, right(text, length - prefix_len)),
    )


def find_unlisted_terms(
    publications: DataFrame,
    dictionary: DataFrame,
    suffix_length: int = 5,
    min_names: int = 5,
    min_publications: int = 2,
) -> DataFrame:
    """Find dictionary candidates: title words with a drug-like suffix that contain no known name.

    A suffix qualifies if at least ``min_names`` distinct single-word names share it.
    """
    names = materialize(search_names(dictionary).select("name").distinct())
    length = lit(suffix_length)
    suffixes = (
        _one_word_names(names, suffix_length)
        .groupBy(right("name", length).alias("ending"))
        .count()
        .filter(col("count") >= min_names)
    )
    title_words = publications.select(
        "journal", explode(words(col("title"))).alias("term")
    )
    terms = materialize(
        lookup_join(
            title_words, suffixes, right("term", length) == col("ending"), "left_semi"
        )
        .groupBy("term")
        .agg(
            count("*").alias("n_publications"),
            count_distinct("journal").alias("n_journals"),
        )
        .filter(col("n_publications") >= min_publications)
    )
    matched_terms = join_contained(terms.select("term"), col("term"), names, "name")
    return terms.join(matched_terms, "term", "left_anti")


def _one_word_names(names: DataFrame, min_letters: int) -> DataFrame:
    return names.filter(col("name").rlike(rf"\A{LETTER}{{{min_letters},}}\z"))
