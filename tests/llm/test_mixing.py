from collections import Counter

import pytest

from rxlattice.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.support import collect_sorted_rows

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_round_robin_weights_use_code_point_order_with_nulls_last(frame):
    docs = frame(
        DOCUMENTS_WITH_SOURCE_SCHEMA,
        [(0, "", source) for source in (None, "a", "é", "Z", "", "a")],
    )
    weights = collect_sorted_rows(assign_round_robin_weights(docs, (5, 2, 1)))
    assert weights == [("", 5), ("Z", 2), ("a", 1), ("é", 5), (None, 2)]


def test_redistributes_excess_budget_from_capped_sources(frame):
    n_docs = {"tiny": 1, "small": 12, "big": 50, None: 27, "unweighted": 10}
    docs = [
        (n, "w " * 10, source) for source, count in n_docs.items() for n in range(count)
    ]
    docs.append((0, None, "void"))
    weights = [
        ("tiny", 5),
        ("small", 2),
        ("big", 2),
        (None, 1),
        ("void", 9),
        ("gone", 9),
    ]
    plan = plan_mix(
        frame(DOCUMENTS_WITH_SOURCE_SCHEMA, docs), frame(WEIGHTS_SCHEMA, weights)
    ).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {
            "tiny": 30,
            "small": 360,
            "big": 610 * 2 / 3,
            None: 610 / 3,
            "unweighted": 0,
            "void": 0,
        }
    )
    sampled_sizes = Counter(
        row.source for row in plan for _ in range(row.size * row.n_copies)
    )
    assert sampled_sizes == {"tiny": 30, "small": 360, "big": 410, None: 200}


def test_mixes_meet_targets_and_are_nested_and_deterministic(frame, without_broadcasts):
    docs = frame(
        DOCUMENTS_WITH_SOURCE_SCHEMA,
        [(n, "w " * (n % 23), "ab"[n % 10 == 0]) for n in range(9000)],
    )
    weights = frame(WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0)])
    full_plan = plan_mix(docs, weights).orderBy("doc_id").collect()
    for source in "ab":
        source_rows = [row for row in full_plan if row.source == source]
        assert (
            abs(
                sum(row.size * row.n_copies for row in source_rows)
                - source_rows[0].target
            )
            <= 22 / 2 + 0.5
        )
    partial_plan = plan_mix(docs, weights, share=0.6).orderBy("doc_id").collect()
    assert all(
        partial.n_copies <= full.n_copies
        for partial, full in zip(partial_plan, full_plan)
    )
    mixed = mix_sources(docs.repartition(5), weights)
    assert collect_sorted_rows(mixed) == [
        row[:3] for row in full_plan for _ in range(row.n_copies)
    ]
