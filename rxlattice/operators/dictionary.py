"""Resolve and audit the drug dictionary, which maps each ATC code to its search name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, max_by, struct, when

from rxlattice.functions.columns import coalesce_zero
from rxlattice.functions.text import is_missing, null_if_missing
from rxlattice.operators.joins import lookup_join
from rxlattice.operators.substring_join import join_contained
from rxlattice.scratch import materialize


def resolve_dictionary(drugs: DataFrame) -> DataFrame:
    """Deduplicate dictionary lines ``(line_no, atccode, drug)`` to one row per code.

    ``drug`` comes from the code's last line, and is null if that line has no name. The sort key,
    ``drug_position``, comes from its first line. Values are not trimmed, and lines without a
    code are ignored.
    """
    return _deduplicate_by_code(drugs, col("line_no"))


def apply_release(drugs: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert the lines of ``release`` into ``drugs`` and return the resolved dictionary."""
    lines = drugs.withColumn("release", lit(0)).unionByName(
        release.withColumn("release", lit(1))
    )
    return _deduplicate_by_code(lines, struct("release", "line_no"))


def _deduplicate_by_code(lines: DataFrame, sort_key: Column) -> DataFrame:
    return (
        lines.filter(~is_missing(col("atccode")))
        .groupBy("atccode")
        .agg(
            null_if_missing(max_by("drug", sort_key)).alias("drug"),
            F.min(sort_key).alias("drug_position"),
            F.max(sort_key).alias("last_line"),
        )
    )


def search_names(dictionary: DataFrame) -> DataFrame:
    """Return ``(atccode, name)`` with lowercased names, skipping codes without a name."""
    return dictionary.filter("drug IS NOT NULL").select(
        "atccode", lower("drug").alias("name")
    )


def audit_dictionary(drugs: DataFrame) -> DataFrame:
    """Report the status and name collisions of each dictionary line.

    For an active line, ``n_same_name`` counts the other codes with the same name, which share all
    its matches. ``n_longer_names`` counts the drugs whose longer name contains this one, causing
    false-positive matches.
    """
    codes = materialize(
        resolve_dictionary(drugs).withColumn("name", lower("drug")).drop("drug")
    )
    names = (
        codes.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(count("*").alias("n_lines"))
    )
    substring_matches = join_contained(
        names.withColumnRenamed("name", "outer"),
        col("outer"),
        names.select("name"),
        "name",
    )
    is_exact_match = col("outer") == col("name")
    collisions = substring_matches.groupBy("name").agg(
        (F.sum(when(is_exact_match, col("n_lines"))) - 1).alias("n_same_name"),
        coalesce_zero(F.sum(when(~is_exact_match, col("n_lines")))).alias(
            "n_longer_names"
        ),
    )
    latest_lines = lookup_join(codes, collisions, "name", "left").select(
        col("last_line").alias("line_no"), "last_line", "n_same_name", "n_longer_names"
    )
    status = (
        when(is_missing(col("atccode")), "no_code")
        .when(col("last_line").isNull(), "superseded")
        .when(is_missing(col("drug")), "no_name")
        .otherwise("active")
    )
    return drugs.join(latest_lines, "line_no", "left").select(
        "line_no",
        "atccode",
        "drug",
        status.alias("status"),
        "n_same_name",
        "n_longer_names",
    )
