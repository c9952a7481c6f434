"""Test that skewed duplicate, source, site and identifier keys span tasks, even without AQE."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rxlattice.llm import chosen_path, frames, near_dedup, passage_routing, pii
from rxlattice.llm.mixing import assign_round_robin_weights, plan_mix
from rxlattice.llm.quality_classifier import classify_quality, fit_quality_classifier
from rxlattice.llm.substring_dedup import remove_repeated_passages
from rxlattice.operators.joins import lookup_salted
from tests.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, prose
from tests.support import collect_sorted_rows

N_ROWS = 1500


@pytest.fixture
def tasks_by_key(monkeypatch, configure):
    """Record, per join key, the maximum number of partitions that a single key value spans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    max_partitions = Counter()

    def lookup_salted_spy(left, right, key, *args, **kwargs):
        joined = lookup_salted(left, right, key, *args, **kwargs)
        key_partitions = joined.select(key, spark_partition_id()).distinct().collect()
        name = key.lstrip("_")
        max_partitions[name] = max(
            [
                max_partitions[name],
                *Counter(str(row[0]) for row in key_partitions).values(),
            ]
        )
        return joined

    for module in (chosen_path, frames, near_dedup, passage_routing, pii):
        monkeypatch.setattr(module, "lookup_salted", lookup_salted_spy)
    return max_partitions


@pytest.fixture
def copies(frame):
    # The customer number is synthetic.
    docs = frame(
        DOCUMENTS_SCHEMA, [(n, f"{prose(0, 39)} K-123456") for n in range(N_ROWS)]
    )
    return docs.selectExpr("*", "'only' AS source", "map('a', 1) AS unhashable")


def test_substring_dedup_salts_skewed_passage(copies, tasks_by_key):
    deduplicated = remove_repeated_passages(copies)
    assert collect_sorted_rows(deduplicated.groupBy("n_removed").count()) == [
        (0, 1),
        (40, N_ROWS - 1),
    ]
    assert tasks_by_key["passage"] > 4


def test_near_dedup_salts_large_duplicate_cluster(frame, tasks_by_key):
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(n, f"{prose(0, 60)} {min(n, N_ROWS)}") for n in range(2 * N_ROWS)],
    )
    grouped = near_dedup.group_near_duplicates(docs)
    assert collect_sorted_rows(grouped.groupBy("component_id").count()) == [
        (0, 2 * N_ROWS)
    ]
    assert all(tasks_by_key[key] > 4 for key in ("fingerprint", "cluster", "component"))


def test_pii_detection_salts_skewed_identifier(frame, copies, tasks_by_key):
    known_pii = frame("instance STRING, kind STRING", [("K-123456", "customer")])
    detected = pii.detect_pii(copies, known_pii)
    assert detected.filter("spans[0].kind = 'customer'").count() == N_ROWS
    assert tasks_by_key["instance"] > 4


def test_plan_mix_salts_skewed_source(copies, tasks_by_key):
    plan = plan_mix(copies, assign_round_robin_weights(copies, [1]), share=0.5)
    assert collect_sorted_rows(plan.groupBy("n_copies").count()) == [
        (0, N_ROWS // 2),
        (1, N_ROWS // 2),
    ]
    assert tasks_by_key["key"] > 4


def test_quality_classifier_salts_skewed_site(frame, copies, tasks_by_key):
    model = fit_quality_classifier(copies, frame(LABELS_SCHEMA, [(0, 1)]), ["source"])
    assert classify_quality(copies, model).filter("kept").count() == N_ROWS
    assert tasks_by_key["site"] > 4
