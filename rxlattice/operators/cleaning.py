"""Clean raw publication records according to a declarative specification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, raise_error, when

from rxlattice.functions.columns import all_of, quoted_col
from rxlattice.functions.dates import (
    period_start_date,
    free_text_date_parts,
    parse_date,
)
from rxlattice.functions.identifiers import content_id
from rxlattice.functions.text import clean_text, is_missing
from rxlattice.schemas import ARTICLES, PROVENANCE, TRIALS


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning rules for a table. Column names refer to the input, before renaming.

    Attributes:
        text_columns: columns to trim and remove byte escapes from.
        date_columns: columns to parse as dates.
        required_columns: a row is dropped if any of these is empty after cleaning.
        rename: mapping of old to new column names.
        id_column: column whose missing ids are generated; ``None`` disables id generation.
        id_from: columns that ids are derived from; defaults to all other non-provenance columns.
        day_first: parse ``3/4/2019`` as 3 April.
        free_text_dates: also parse ordinals, dotted formats, two-digit years and partial dates.
        fail_on_bad_dates: raise on an unparseable date in a retained row instead of returning null.
    """

    text_columns: Sequence[str] = ()
    date_columns: Sequence[str] = ()
    required_columns: Sequence[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    id_column: str | None = "id"
    id_from: Sequence[str] | None = None
    day_first: bool = False
    free_text_dates: bool = False
    fail_on_bad_dates: bool = False

    def check(self, columns: Sequence[str]) -> None:
        """Raise ``ValueError`` if a column needed for cleaning is missing from ``columns``."""
        expected = {*self.text_columns, *self.date_columns, *self.required_columns}
        if self.id_column:
            expected |= {self.id_column, *(self.id_from or ())}
        missing = sorted(expected - set(columns))
        if missing:
            raise ValueError(
                f"Cannot clean without the columns {missing}; the input has {columns}"
            )


ARTICLE_SPEC = CleaningSpec(
    text_columns=("title", "journal"),
    date_columns=("date",),
    required_columns=("title", "journal"),
    id_from=("date", "journal", "title"),
)

TRIAL_SPEC = CleaningSpec(
    text_columns=("scientific_title", "journal"),
    date_columns=("date",),
    required_columns=("scientific_title", "journal"),
    rename={"scientific_title": "title"},
    id_from=("date", "journal", "scientific_title"),
)


def clean_table(df: DataFrame, spec: CleaningSpec = ARTICLE_SPEC) -> DataFrame:
    """Clean text, drop incomplete rows, parse dates, fill ids and rename, without a shuffle."""
    spec.check(df.columns)
    df = clean_text_columns(df, spec.text_columns)
    df = drop_incomplete(df, spec.required_columns)
    df = normalize_dates(
        df,
        spec.date_columns,
        spec.day_first,
        spec.free_text_dates,
        spec.fail_on_bad_dates,
    )
    if spec.id_column:
        df = fill_missing_ids(df, spec.id_column, spec.id_from)
    return rename_columns(df, spec.rename)


def clean_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the columns and remove byte escapes; missing text becomes ``""``."""
    return df.withColumns({name: clean_text(quoted_col(name)) for name in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the columns is the empty string."""
    return df.filter(
        all_of(~quoted_col(name).cast("string").eqNullSafe("") for name in columns)
    )


def normalize_dates(
    df: DataFrame,
    columns: Sequence[str],
    day_first: bool = False,
    free_text: bool = False,
    fail_on_error: bool = False,
) -> DataFrame:
    """Parse text columns as dates. Invalid values become null, or raise with ``fail_on_error``."""

    def parse_date_column(name: str) -> Column:
        text = quoted_col(name)
        if free_text:
            date = period_start_date(free_text_date_parts(text, day_first))
        else:
            date = parse_date(text, day_first)
        if not fail_on_error:
            return date
        message = concat_ws(": ", lit(f"Unreadable date in column {name}"), text)
        return coalesce(date, raise_error(message))

    return df.withColumns({name: parse_date_column(name) for name in columns})


def fill_missing_ids(
    df: DataFrame, id_column: str = "id", id_from: Sequence[str] | None = None
) -> DataFrame:
    """Fill missing ids with a UUID derived from the ``id_from`` columns, sorted by name."""
    if id_from is None:
        id_from = [name for name in df.columns if name not in (id_column, *PROVENANCE)]
    existing = quoted_col(id_column).cast("string")
    generated = content_id([quoted_col(name) for name in sorted(id_from)])
    return df.withColumn(
        id_column, when(is_missing(existing), generated).otherwise(existing)
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two can swap names. Unknown names are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns)) if mapping else df


def union_publications(articles: DataFrame, trials: DataFrame) -> DataFrame:
    """Union raw or cleaned articles and trials using the article schema plus ``source``."""
    trials = rename_columns(trials, TRIAL_SPEC.rename)
    return articles.withColumn("source", lit(ARTICLES)).unionByName(
        trials.withColumn("source", lit(TRIALS))
    )
