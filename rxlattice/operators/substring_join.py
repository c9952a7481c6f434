"""Substring join between texts and terms, using an n-gram index to avoid a cross join.

An n-gram of ``width`` bytes is sampled from each text every ``stride`` bytes, and each term is
indexed by the n-grams at its first ``stride`` offsets. For every occurrence of a term of at least
``width + stride - 1`` bytes, exactly one sample aligns with an indexed n-gram, so a hash join on
n-grams finds all occurrences. The join scales with text length rather than the number of terms,
runs entirely in generated code, and does not shuffle the texts. Matching on bytes is safe because
UTF-8 is self-synchronizing: one character's encoding never occurs inside another's.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from rxlattice.scratch import materialize

# Maps n-gram width to stride. Each term uses the first entry it is long enough for.
_STRIDES = {6: 3, 3: 2, 2: 1, 1: 1}

# Sampling every text is not worthwhile for a width with this many terms or fewer. Those terms are
# indexed by the empty n-gram, which each text emits once, and matched by direct substring search.
_DIRECT_SEARCH_TERMS = 16

# Maximum index size per broadcast, and the overhead per index row excluding the term itself.
MAX_INDEX_BYTES = 64 * 2**20
_INDEX_ROW_BYTES = 96

_WORK_COLUMNS = (
    "_text _bytes _width _stride _at _sample _term_width _offset _gram".split()
)


def join_contained(
    texts: DataFrame,
    text_expr: Column,
    terms: DataFrame,
    term_col: str,
    max_index_bytes: int = MAX_INDEX_BYTES,
    accept: Callable[[Column, Column], Column] | None = None,
    with_bare_rows: bool = False,
) -> DataFrame:
    """Join each row of ``texts`` to every row of ``terms`` whose term is a substring of the text.

    Matching is literal and exact. A term that occurs more than once in a text yields one row, and
    null or empty terms never match. The result has the columns of both inputs; ``texts`` may be a
    streaming DataFrame. ``accept`` is an extra predicate on text and term, evaluated only on
    matching pairs. ``with_bare_rows`` also emits each text once with a null term, in the same pass.

    The index size is estimated eagerly. If it exceeds ``max_index_bytes``, the index is
    broadcast one shard at a time, with one scan of the texts per shard.
    """
    length = f"octet_length(`{term_col}`)"
    width_cases = (
        f"WHEN {length} >= {w + stride - 1} THEN {w}" for w, stride in _STRIDES.items()
    )
    terms_with_width = terms.selectExpr(
        "*", f"CASE {' '.join(width_cases)} END AS _term_width"
    )
    terms_with_width = terms_with_width.filter(f"{length} > 0")
    aggregates = expr("count(*)"), expr(f"sum({length} + {_INDEX_ROW_BYTES})")
    width_stats = sorted(
        terms_with_width.groupBy("_term_width").agg(*aggregates).collect()
    )
    sampled_strides = {
        width: _STRIDES[width]
        for width, n, _ in width_stats
        if n > _DIRECT_SEARCH_TERMS
    }
    index_bytes = sum(_STRIDES[width] * n_bytes for width, _, n_bytes in width_stats)

    strides = {0: 1, **sampled_strides}
    samples, index = _sample_texts(texts, text_expr, strides), _index_terms(
        terms_with_width, term_col, strides
    )
    condition = _is_first_occurrence(term_col)
    if accept:
        condition &= accept(col("_text"), col(term_col))
    if with_bare_rows:
        empty_gram = texts.sparkSession.range(1).selectExpr("xxhash64(0, X'') AS _gram")
        index = index.unionByName(empty_gram, allowMissingColumns=True)
        condition |= isnull(term_col)
    condition = expr("_sample = _gram") & condition

    def join_shard(index_shard: DataFrame) -> DataFrame:
        return samples.join(broadcast(index_shard), condition).drop(*_WORK_COLUMNS)

    n_shards = math.ceil(index_bytes / max_index_bytes)
    if n_shards <= 1:
        return join_shard(index)
    shard_id = pmod(xxhash64(*terms.columns), lit(n_shards))
    results = (join_shard(index.filter(shard_id == n)) for n in range(n_shards))
    return reduce(
        DataFrame.union, results if texts.isStreaming else map(materialize, results)
    )


def _sample_texts(
    texts: DataFrame, text_expr: Column, strides: dict[int, int]
) -> DataFrame:
    stride_structs = ", ".join(
        f"struct({width}, {stride})" for width, stride in strides.items()
    )
    last_position = "if(_width = 0, 1, greatest(length(_bytes) - _width + 1, 1))"
    return (
        texts.withColumn("_text", coalesce(text_expr, lit("")))
        .selectExpr("*", "binary(_text) AS _bytes")
        .selectExpr("*", f"inline(array({stride_structs})) AS (_width, _stride)")
        .selectExpr("*", f"explode(sequence(1, {last_position}, _stride)) AS _at")
        .selectExpr("*", "xxhash64(_width, substring(_bytes, _at, _width)) AS _sample")
    )


def _index_terms(terms: DataFrame, term_col: str, strides: dict[int, int]) -> DataFrame:
    entries = ", ".join(f"{width}, {stride}" for width, stride in strides.items())
    stride = f"map({entries})[_term_width]"
    width = f"if({stride} IS NULL, 0, _term_width)"
    offsets = terms.selectExpr(
        "*", f"explode(sequence(1, coalesce({stride}, 1))) AS _offset"
    )
    gram = f"substring(binary(`{term_col}`), _offset, {width})"
    return offsets.selectExpr("*", f"xxhash64({width}, {gram}) AS _gram")


def _is_first_occurrence(term_col: str) -> Column:
    """Match only a term's first occurrence, which avoids a shuffle to deduplicate the result."""
    return expr(f"""
        if(
            _width = 0,
            contains(_text, `{term_col}`),
            substring(_bytes, _at - _offset + 1, octet_length(`{term_col}`)) = binary(`{term_col}`)
                AND octet_length(substring_index(_text, `{term_col}`, 1)) = _at - _offset
        )
        """)
