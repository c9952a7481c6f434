"""Validate and apply article revisions (upserts and deletes), which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from rxlattice.functions.dates import parse_date
from rxlattice.functions.text import clean_text, is_missing
from rxlattice.operators.ordering import window_over_slices, assign_range_slices
from rxlattice.scratch import materialize

CONTENT_COLUMNS = ("title", "date", "journal")

# Sort key for an article's revisions, from oldest to latest.
REVISION_ORDER = ("revised_at", "revision_no")


def rejection_reason() -> Column:
    """Return the rejection reason for a raw revision, or null if it is valid."""
    change_type = col("change_type")
    return (
        when(is_missing(col("id")), "no_id")
        .when(change_type == "delete", None)
        .when(~change_type.eqNullSafe("upsert"), "unknown_change_type")
        .when(clean_text(col("title")) == "", "no_title")
        .when(clean_text(col("journal")) == "", "no_journal")
    )


def invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the deduplicated invalid raw revisions with their rejection ``reason``."""
    return (
        revisions.withColumn("reason", rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def valid_revisions(revisions: DataFrame) -> DataFrame:
    """Convert valid revisions to cleaned article states, flagging deletes as ``withdrawn``."""
    return revisions.filter(rejection_reason().isNull()).select(
        "id",
        clean_text(col("title")).alias("title"),
        parse_date(col("date")).alias("date"),
        clean_text(col("journal")).alias("journal"),
        *REVISION_ORDER,
        (col("change_type") == "delete").alias("withdrawn"),
    )


def initial_states(articles: DataFrame) -> DataFrame:
    """Return each id's state before any revision, taken from its last cleaned row by ``line_no``."""
    last_rows = articles.groupBy("id").agg(
        max_by(struct(*CONTENT_COLUMNS), "line_no").alias("last")
    )
    return last_rows.select(
        "id",
        "last.*",
        lit(None).cast("timestamp_ntz").alias("revised_at"),
        lit(None).cast("bigint").alias("revision_no"),
        lit(False).alias("withdrawn"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each id. Any revision supersedes the initial state."""
    state = struct(*CONTENT_COLUMNS, *REVISION_ORDER, "withdrawn")
    latest = states.groupBy("id").agg(
        max_by(state, struct(*REVISION_ORDER)).alias("state")
    )
    return latest.select("id", "state.*")


def version_history(articles: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 article history, with ``version_no``, ``valid_from`` and ``valid_to``.

    ``valid_from`` is null for a version from the initial load, and ``valid_to`` is null for a current
    version. No-op revisions do not create a version. An id may have any number of revisions.
    """
    revision_states = materialize(valid_revisions(revisions).distinct())
    revised_ids = revision_states.select("id", lit(True).alias("revised")).distinct()
    initial = materialize(initial_states(articles).join(revised_ids, "id", "left"))
    never_revised = initial.filter("revised IS NULL").select("id", *CONTENT_COLUMNS)
    states = initial.filter("revised").drop("revised").unionByName(revision_states)
    return _build_versions(states).unionByName(
        never_revised.withColumn("version_no", lit(1)), allowMissingColumns=True
    )


def _build_versions(states: DataFrame) -> DataFrame:
    content = when(~col("withdrawn"), struct(*CONTENT_COLUMNS)).alias("content")
    sliced = assign_range_slices(
        states.select("id", *REVISION_ORDER, content), REVISION_ORDER, ["id"]
    )
    lagged = window_over_slices(
        sliced, REVISION_ORDER, ["id"], previous={"before": col("content")}
    )
    changes = materialize(lagged.filter("NOT content <=> before").drop("before"))
    is_new_version = col("content").isNotNull()
    periods = window_over_slices(
        changes,
        REVISION_ORDER,
        ["id"],
        totals={"version_no": is_new_version.cast("bigint")},
        following={"valid_to": col("revised_at")},
    )
    return periods.filter(is_new_version).select(
        "id",
        "version_no",
        "content.*",
        col("revised_at").alias("valid_from"),
        "valid_to",
    )
