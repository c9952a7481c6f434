"""General-purpose column helpers."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    nullif,
)

from rxlattice.schemas import SOURCES

# The column limit of Spark's CSV reader, minus headroom for internal columns.
MAX_COLUMNS = 20_000


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_by_name(
    names: Sequence[str],
    keys_col: str,
    values_col: str,
    reserved: Sequence[str] = (),
    clean: Callable[[Column], Column] = lambda value: nullif(value, lit("")),
) -> list[Column]:
    """Extract one column per name from the parallel arrays ``keys_col`` and ``values_col``.

    Spark column names are case-insensitive, so colliding names get a numeric suffix. Raises
    ``OverflowError`` for more than ``MAX_COLUMNS`` names rather than dropping columns.
    """
    if len(names) > MAX_COLUMNS:
        raise OverflowError(
            f"The files use more than {MAX_COLUMNS} different column names"
        )
    used_names = {"", *(name.casefold() for name in reserved)}
    columns = []
    for name in names:
        base_name = " ".join(name.splitlines())
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{n}" for n in itertools.count(2))
        )
        alias = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(alias.casefold())
        index = array_position(keys_col, name).cast("int") - 1
        columns.append(clean(get(values_col, index)).alias(alias))
    return columns


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning a true literal if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def source_rank() -> Column:
    """Return a sort key for the ``source`` column that orders articles before trials."""
    return array_position(lit(list(SOURCES)), col("source"))


def counts_by_source() -> list[Column]:
    """Return the per-source count aggregates ``n_pubmed`` and ``n_clinical_trials``."""
    return [
        count_if(col("source") == source).alias(f"n_{source}") for source in SOURCES
    ]
