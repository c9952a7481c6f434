"""Test every document operator on nulls, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import lit

from rxlattice.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from rxlattice.llm.mixing import assign_round_robin_weights, plan_mix
from rxlattice.llm.near_dedup import group_near_duplicates
from rxlattice.llm.piece_encoding import encode_pieces
from rxlattice.llm.pii import detect_pii
from rxlattice.llm.quality_classifier import classify_quality, fit_quality_classifier
from rxlattice.llm.quality_rules import apply_quality_rules, fit_quality_rules
from rxlattice.llm.queries import read_piece_model
from rxlattice.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
)

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

OPERATORS = {
    "spans": lambda docs, labels: detect_pii(docs),
    "removed": lambda docs, labels: remove_repeated_passages(docs),
    "kept": lambda docs, labels: apply_quality_rules(
        docs, fit_quality_rules(docs, labels)
    ),
    "quality": lambda docs, labels: classify_quality(
        docs, fit_quality_classifier(docs, labels, ["source"])
    ),
    "ids": lambda docs, labels: encode_pieces(docs, read_piece_model()),
    "score": lambda docs, labels: score_documents(
        docs, train_language_model(docs, TrainingConfig(n_slices=1))
    ),
    "n_shingles": lambda docs, labels: group_near_duplicates(docs),
    "n_copies": lambda docs, labels: plan_mix(
        docs, assign_round_robin_weights(docs, (2, 1))
    ),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_returns_result_per_row_and_preserves_other_columns(frame, added):
    records = [
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(10, prose(0, 50), "a")] * 2,
        *((None, prose(n, 30), "a") for n in (1, 2)),
        (11, junk(0, 40), ""),
        (11, prose(3, 20_000), "a"),
        (None, None, None),
    ]
    docs = frame(DOCUMENTS_WITH_SOURCE_SCHEMA, records).select(
        "*", *(lit("own").alias(n) for n in CONFLICTING_COLUMN_NAMES)
    )
    result = OPERATORS[added](
        docs, frame(LABELS_SCHEMA, [(10, 1), (3, 0), (None, None)])
    )
    rows = result.collect()

    assert len(rows) == len(records) and len(set(result.columns)) == len(result.columns)
    assert all(row[added] not in (None, "own") for row in rows)
    passthrough_cols = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if dict(result.dtypes)[name] == "string"
    ]
    assert {row[name] for row in rows for name in passthrough_cols} == {"own"}
    first, second = (row for row in rows if row.doc_id == 10)
    assert first == second


@pytest.mark.parametrize(
    "records", [[], [(None, None, None)]], ids=["no rows", "only nulls"]
)
@pytest.mark.parametrize("added", OPERATORS)
def test_handles_empty_and_all_null_input(frame, added, records):
    result = OPERATORS[added](
        frame(DOCUMENTS_WITH_SOURCE_SCHEMA, records), frame(LABELS_SCHEMA, [])
    )
    assert len(result.collect()) == len(records) and added in result.columns
