import random
from collections import Counter

import numpy as np

from rxlattice.llm.isolation_forest import IsolationForest
from rxlattice.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_quality_rules,
)
from rxlattice.llm.text_statistics import COUNT_NAMES
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows


def compute_reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_python_reference(frame):
    rng, passage = random.Random(0), prose(1, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(2, n) for n in (19, 20, 20, 100_000)),
        *(f"{passage} {prose(3, n)} {passage}" for n in (55, 56)),
        "a\na\na \na\r\n \n \n\n<#>\n<#>",
        *("".join(rng.choices(["a ", "é\n", "a ", "|"], k=80)) for _ in range(50)),
    ]
    result_df = apply_quality_rules(
        frame(DOCUMENTS_SCHEMA, list(enumerate(texts))), QualityRules()
    )
    expected = [
        (doc_id, *compute_reference_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", *COUNT_NAMES, "base_failed")
        == expected
    )
    assert result_df.filter("kept = base_failed").isEmpty()


def test_outliers_have_higher_anomaly_scores_even_on_constant_feature():
    points = np.random.default_rng(0).normal(size=(1000, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(points, n_trees=50, tree_rows=128, seed=0)
    test_points = np.array([[0.0, 0, 0], [2.5, 0, 0], [30, 0, 0], [0, 0, 1]])
    center_score, tail_score, outlier_score, unseen_value_score = forest.anomaly_scores(
        test_points
    )
    assert center_score < tail_score < 0.6 < min(outlier_score, unseen_value_score)


def test_rejects_held_out_junk_and_keeps_clean_text(frame):
    docs = [(n, (prose if n % 5 else junk)(n, 40 + n % 200)) for n in range(600)]
    labels = [(n, int(n % 5 > 0)) for n in range(300)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    docs = frame(DOCUMENTS_SCHEMA, docs)
    result_df = apply_quality_rules(
        docs, fit_quality_rules(docs, frame(LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept")[300:] == [
        (n, n % 5 > 0) for n in range(300, 600)
    ]


def test_identical_good_documents_are_all_kept(frame):
    docs_df = frame(DOCUMENTS_SCHEMA, [(n, prose(0, 50)) for n in range(5)])
    rules = fit_quality_rules(docs_df, frame(LABELS_SCHEMA, [(n, 1) for n in range(5)]))
    assert (
        collect_sorted_rows(apply_quality_rules(docs_df, rules), "kept")
        == [(True,)] * 5
    )
