"""PII detection and redaction, bootstrapped from entities with a recognizable format.

Validated email addresses, IP addresses, card and phone numbers and obvious secrets are the seeds.
The words around each mention form context patterns, and the patterns and distinct values form a
bipartite graph. A pattern is trusted when its values are mostly of one kind. Its remaining values
are then assigned that kind and become evidence for further patterns. See Agichtein and Gravano,
"Snowball" (2000), and Pantel and Pennacchiotti, "Espresso" (2006).
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from rxlattice.llm.frames import (
    KEY,
    add_computed_columns,
    join_on_document_key,
    document_key,
    unused_column_name,
)
from rxlattice.llm.pii_mentions import BASE_KINDS, find_mentions
from rxlattice.operators.joins import lookup_salted
from rxlattice.scratch import Store, materialize, working_tables

_MENTIONS_SCHEMA = (
    "mentions ARRAY<STRUCT<start INT, end INT, kind STRING, instance STRING,"
    " patterns ARRAY<STRING>>>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters that control which patterns are trusted during bootstrapping.

    Attributes:
        min_confidence: Minimum pattern precision, rescaled so that 0 is chance and 1 is perfect.
        unknown_weight: Weight of an unlabeled value as evidence against a pattern. A value of a
            different kind has weight 1.
        n_iterations: Maximum number of pattern-to-value hops from a seed to a discovered value.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    n_iterations: int = 3


def detect_pii(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``, an array of ``(start, end, kind, base, confidence)`` sorted by start and kind.

    Offsets are in code points and ``end`` is exclusive. ``base`` flags validated matches of
    ``BASE_KINDS``, which may overlap. A discovered value is flagged wherever it occurs, even
    outside a trusted pattern; ties between kinds are broken alphabetically. ``known`` can supply
    additional ``(instance, kind)`` seeds, such as customer numbers.

    Null and empty texts get an empty array. Duplicate rows and values count as evidence only once.
    The package conventions for ids, long texts, extra columns and empty tables apply.
    """
    return _with_spans(docs, "spans", known, settings)


def redact_pii(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace the spans found by :func:`detect_pii` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. All rows and columns are preserved,
    and null texts stay null.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> dict:
        return {"text": list(map(_redact_spans, texts.to_pylist(), spans.to_pylist()))}

    spans_col = unused_column_name(docs)
    annotated = _with_spans(docs, spans_col, known, settings)
    return add_computed_columns(
        annotated, redact_batch, "text STRING", "text", spans_col
    ).to(docs.schema.toNullable())


def _with_spans(
    docs: DataFrame, name: str, known: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    with working_tables() as store:
        mentions = store(_extract_mentions(docs))
        seeds = mentions.select("instance", "kind")
        if known is not None:
            seeds = seeds.union(
                known.select("instance", "kind").join(seeds, "instance", "semi")
            )
        instances = store(seeds.groupBy("instance").agg(F.min("kind").alias("kind")))
        edges = store(
            mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
        )
        accepted = _bootstrap(edges, instances, settings, store)
        spans = materialize(
            _collect_spans_by_document(mentions, accepted).toDF(*KEY, name)
        )
    annotated = join_on_document_key(docs, spans)
    return annotated.withColumn(name, coalesce(name, array()))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    def scan_batch(texts: pa.Array) -> dict:
        return {"mentions": list(map(find_mentions, texts.to_pylist()))}

    candidate_docs = docs.filter(col("text").rlike("[0-9@]")).select(
        *document_key(), "text"
    )
    return add_computed_columns(
        candidate_docs, scan_batch, _MENTIONS_SCHEMA, "text"
    ).select(*KEY, inline("mentions"))


def _bootstrap(
    edges: DataFrame, instances: DataFrame, settings: BootstrapConfig, store: Store
) -> DataFrame:
    """Return ``(instance, kind, confidence)`` for the seeds and the values discovered from them."""
    seeds = instances.filter("kind IS NOT NULL").withColumn("confidence", lit(1.0))
    weight = when(isnull("kind"), settings.unknown_weight).otherwise(1.0)
    weight_by_kind = dict(instances.groupBy("kind").agg(F.sum(weight)).collect())
    prior = lit(0.0)
    total_weight = sum(weight_by_kind.values()) + 1
    for kind, kind_weight in weight_by_kind.items():
        prior = when(col("kind") == kind, kind_weight / total_weight).otherwise(prior)

    accepted, n_discovered = seeds, 0
    for _ in range(settings.n_iterations):
        patterns = _select_trusted_patterns(edges, accepted, prior, settings)
        discovered = store(
            _score_instances(edges, patterns).join(seeds, "instance", "anti")
        )
        accepted = seeds.unionByName(discovered)
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return accepted


def _select_trusted_patterns(
    edges: DataFrame, accepted: DataFrame, prior: Column, settings: BootstrapConfig
) -> DataFrame:
    """Return ``(pattern, kind, confidence)`` for patterns that reach ``min_confidence``.

    Precision is smoothed with one negative pseudocount so that rare patterns are not trusted.
    """
    weight = coalesce("confidence", lit(settings.unknown_weight)).cast("decimal(7, 6)")
    votes = edges.join(accepted, "instance", "left").groupBy("pattern", "kind")
    votes = votes.agg(F.sum(weight).alias("votes"))
    precision = col("votes") / (
        F.sum("votes").over(Window.partitionBy("pattern")) + 1.0
    )
    scored = votes.withColumn("confidence", (precision - prior) / (1 - prior))
    return scored.filter(
        isnotnull("kind") & (col("confidence") >= settings.min_confidence)
    )


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Assign each matched value the kind and confidence of its highest-scoring trusted pattern."""
    best_pattern = F.min(struct(-col("confidence"), "kind", "confidence")).alias("best")
    by_instance = (
        lookup_salted(edges, patterns, "pattern").groupBy("instance").agg(best_pattern)
    )
    return by_instance.select("instance", "best.kind", "best.confidence")


def _collect_spans_by_document(mentions: DataFrame, accepted: DataFrame) -> DataFrame:
    seeds = mentions.filter("kind IS NOT NULL").withColumns(
        {"base": col("kind").isin(*BASE_KINDS), "confidence": lit(1.0)}
    )
    discovered = lookup_salted(
        mentions.filter("kind IS NULL").drop("kind"), accepted, "instance"
    )
    detections = seeds.unionByName(discovered.withColumn("base", lit(False)))
    span = struct("start", "end", "kind", "base", "confidence").alias("span")
    sortable_span = struct(
        "start", array_position(lit(list(BASE_KINDS)), col("kind")), span
    )
    return detections.groupBy(*KEY).agg(sort_array(collect_set(sortable_span))["span"])


def _redact_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, pos = [], 0
    for span in spans:
        if span["start"] >= pos:
            parts += text[pos : span["start"]], f"[{span['kind'].upper()}]"
        pos = max(pos, span["end"])
    return "".join(parts) + text[pos:]
