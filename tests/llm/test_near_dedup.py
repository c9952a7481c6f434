import itertools
import random

import pytest

from rxlattice.llm.chosen_path import n_trees_for
from rxlattice.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    split_lowercase_words,
    prose,
)
from tests.support import collect_sorted_rows


def brute_force_near_dedup(docs, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in docs:
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in sorted(shingles)
    ]


def numbered(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


@pytest.mark.parametrize("sizes", [{}, {"leaf_rows": 12, "block_rows": 16}])
def test_matches_brute_force_reference(frame, sizes):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "É a b",
        "é a b",
        *(prose(n, 50) for n in range(1, 40)),
        *(replace_random_words(prose(0, 150), n, 1 + n % 6) for n in range(100)),
        *(numbered("chain", 6 * n, 6 * n + 100) for n in range(15)),
        *(numbered(f"at{pair}x", 0, n + 2) for pair in range(30) for n in (85, 100)),
        *(numbered(f"below{pair}x", 0, n + 2) for pair in range(30) for n in (84, 99)),
        *(replace_random_words(prose(77, 30_000), n, 100) for n in range(2)),
    ]
    docs = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    grouped = group_near_duplicates(
        frame(DOCUMENTS_SCHEMA, docs), SimilarityConfig(3, 0.85, **sizes)
    )
    assert collect_sorted_rows(
        grouped, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(docs, 3, 85)


def test_keeps_one_row_per_duplicate_group(frame, without_broadcasts):
    a, b, c = (prose(n, 200) for n in range(3))
    docs = [
        (1, a),
        (1, a),
        (2, a.upper()),
        (None, a),
        (3, b),
        (3, replace_random_words(b, 0, 1)),
        (None, c),
    ]
    deduplicated = drop_near_duplicates(
        frame(DOCUMENTS_SCHEMA, [*docs, (4, None), (5, None)])
    )
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]


def test_higher_recall_requires_more_trees():
    assert [n_trees_for(recall) for recall in (0.5, 0.9, 0.999)] == [1, 4, 10]
