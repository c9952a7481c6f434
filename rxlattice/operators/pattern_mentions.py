"""Find mentions by treating each dictionary name as a Java regular expression."""

from __future__ import annotations

import itertools
import logging
import operator
import re
from collections.abc import Iterator
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, lower, replace, when

from rxlattice.operators.substring_join import join_contained
from rxlattice.scratch import materialize

logger = logging.getLogger(__name__)

_IGNORE_CASE = "(?iu)"

# ASCII characters that match literally in a regex.
_LITERAL_CHAR = "[A-Za-z0-9 ,%/'_-]"

# Patterns containing only literals, wildcards (.), repetition (+) and alternation (|).
_SIMPLE_PATTERN = f"(?:{_LITERAL_CHAR}|[.+|])*"

# Patterns are embedded in the query plan, so they are fetched and evaluated in batches of this size.
PATTERNS_PER_PASS = 100


def find_pattern_mentions(
    publications: DataFrame,
    dictionary: DataFrame,
    patterns_per_pass: int = PATTERNS_PER_PASS,
) -> DataFrame:
    """Return one row per publication and code whose regex matches in the title, ignoring case.

    Invalid patterns are logged and skipped. Most names are literals and use the substring join;
    only the rest are evaluated as regexes.
    """
    names = materialize(dictionary.filter("drug IS NOT NULL").select("atccode", "drug"))
    is_literal = col("drug").rlike(rf"\A{_LITERAL_CHAR}+\z")
    literal_names = names.filter(is_literal).select(
        "atccode", lower("drug").alias("name")
    )
    match_dfs = [
        join_contained(publications, _casefolded_title(), literal_names, "name").drop(
            "name"
        )
    ]

    casefolded = publications.withColumn("_folded", _casefolded_title())
    patterns = _valid_patterns(names.filter(~is_literal))
    while batch := list(itertools.islice(patterns, patterns_per_pass)):
        codes = array(*(when(_matches(pattern), code) for code, pattern in batch))
        exploded = casefolded.select(
            *publications.columns, explode(codes).alias("atccode")
        )
        match_dfs.append(exploded.filter("atccode IS NOT NULL"))
    return reduce(DataFrame.union, match_dfs)


def _casefolded_title() -> Column:
    """Lowercase the title, replacing the three non-ASCII letters that Java treats as i or s."""
    title = col("title")
    for letter, ascii_letter in (("İ", "i"), ("ı", "i"), ("ſ", "s")):
        title = replace(title, lit(letter), lit(ascii_letter))
    return lower(title)


def _matches(pattern: str) -> Column:
    """Match the title against ``pattern``, prefiltering on required literals for simple patterns."""
    is_match = col("title").rlike(_IGNORE_CASE + pattern)
    simplified = re.sub(rf"\({_SIMPLE_PATTERN}\)", ".", pattern)
    if not re.fullmatch(_SIMPLE_PATTERN, simplified):
        return is_match
    literals = (
        max(re.split("[.+]", branch), key=len) for branch in simplified.split("|")
    )
    return (
        reduce(operator.or_, (col("_folded").contains(s.lower()) for s in literals))
        & is_match
    )


def _valid_patterns(names: DataFrame) -> Iterator[tuple[str, str]]:
    java_pattern = getattr(names.sparkSession._jvm, "java.util.regex.Pattern")
    for code, name in names.toLocalIterator():
        try:
            java_pattern.compile(_IGNORE_CASE + name)
        except IllegalArgumentException:
            logger.warning(
                "The name %r of %s is not a valid regular expression", name, code
            )
        else:
            yield code, name
