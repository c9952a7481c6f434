"""Tests for pair counting and set similarity against brute-force reference results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from rxlattice.operators import similarity_join
from rxlattice.operators.nearest_sets import nearest_sets
from rxlattice.operators.pairs import count_pairs, frequent_pairs
from rxlattice.operators.similarity_join import jaccard_join
from tests.support import assert_same_rows, column, collect_sorted_rows


def jaccard(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b))


def test_count_pairs_sums_enumerated_and_matrix_product_counts(frame):
    rng = random.Random(1)
    sizes = [0, 1, 2, 5, 24, 25, 80, 80, 530] * 2
    sets = [
        (sorted(rng.sample(range(560), size)), rng.randint(1, 10**9)) for size in sizes
    ]
    expected = Counter()
    for items, weight in sets:
        expected.update(dict.fromkeys(combinations(items, 2), weight))
    actual = (
        count_pairs(frame("items ARRAY<INT>, weight BIGINT", sets))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(zip(actual["a"], actual["b"]), actual["n"])) == expected


@pytest.mark.parametrize("min_groups, max_gathered", [(3, 1000), (3, 6), (1, 6)])
def test_frequent_pairs_are_exact_across_group_sizes(frame, min_groups, max_gathered):
    rng = random.Random(2)
    groups = [
        rng.choices(range(60), k=rng.choice([1, 2, 4, 6, 9, 15])) for _ in range(60)
    ]
    groups += [list(range(70)), list(range(0, 70, 2))]
    item_counts = Counter(item for group in groups for item in set(group))
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(set(group)), 2)
    )
    members = frame(
        "group INT, item INT", [(n, item) for n, g in enumerate(groups) for item in g]
    )
    assert_same_rows(
        frequent_pairs(members, min_groups, max_gathered).collect(),
        [
            (a, b, n, n * len(groups) / (item_counts[a] * item_counts[b]))
            for (a, b), n in pair_counts.items()
            if n >= min_groups
        ],
    )


def test_large_groups_are_counted_without_enumerating_pairs(spark, frame):
    large_groups = spark.range(400_000).selectExpr(
        "id % 2 AS group", "id DIV 2 AS item"
    )
    members = large_groups.union(frame("group BIGINT, item BIGINT", [(2, 5), (2, 77)]))
    assert collect_sorted_rows(frequent_pairs(members, 3), "a", "b", "n") == [
        (5, 77, 3)
    ]


def test_infrequent_items_are_pruned_but_their_groups_count_toward_lift(
    spark, frame, monkeypatch
):
    captured_itemsets = []

    def count_pairs_spy(sets, **options):
        captured_itemsets.extend(column(sets, "items"))
        return count_pairs(sets, **options)

    monkeypatch.setattr("rxlattice.operators.pairs.count_pairs", count_pairs_spy)
    infrequent_items = spark.range(25_600).selectExpr("id % 100 AS group", "id AS item")
    frequent_items = frame(
        "group BIGINT, item BIGINT", [(n, -item) for n in range(4) for item in (1, 2)]
    )
    assert collect_sorted_rows(
        frequent_pairs(infrequent_items.union(frequent_items), 3)
    ) == [(-2, -1, 4, 25.0)]
    assert captured_itemsets == [[-2, -1]] * 4


@pytest.mark.parametrize("n", [250, 1000])
def test_minhash_candidates_for_large_sets_scale_with_match_count(frame, n):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(2000)]
    sets = [rng.sample(vocabulary, 60) for _ in range(n)]
    rows = [
        (is_left, i, words[is_left:])
        for is_left in (False, True)
        for i, words in enumerate(sets)
    ]
    sets_df = frame("is_left BOOLEAN, set_no INT, words ARRAY<STRING>", rows)
    candidates = similarity_join._minhash_candidates(sets_df, Fraction(4, 5))
    assert collect_sorted_rows(candidates) == [(i, i) for i in range(n)]


@pytest.mark.parametrize("sets_per_tile", [1000, 16])
def test_nearest_sets_are_exact_with_duplicates_and_ties(frame, sets_per_tile):
    rng = random.Random(3)
    sets = {
        f"s{n}": sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 14)))
        for n in range(80)
    }
    sets |= {f"{letter}copy": ["a", "b", "c"] for letter in "ÄZaé𝔸\uffeexyz0123"} | {
        "alone": ["z"]
    }
    expected = []
    for name, items in sets.items():
        ranked = sorted(
            (-jaccard(items, sets[other]), other) for other in sets if other != name
        )
        expected += [
            (name, rank, other, len(set(items) & set(sets[other])), -neg_similarity)
            for rank, (neg_similarity, other) in enumerate(ranked[:5], start=1)
            if neg_similarity
        ]
    sets_df = frame("name STRING, items ARRAY<STRING>", sets.items())
    assert_same_rows(nearest_sets(sets_df, 5, sets_per_tile).collect(), expected)


@pytest.mark.parametrize("threshold", [0.8, 0.55, 1])
def test_jaccard_join_finds_every_pair(frame, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(150)]
    base_sets = [
        rng.sample(vocabulary, size)
        for size in [*range(1, 16), 24, 29, 30, 36, 54, 55, 68]
    ]

    def generate_variants():
        for words in base_sets * 8:
            n_dropped, n_added = (
                rng.randint(0, len(words) // 5 + 1) * rng.randint(0, 1) for _ in "ab"
            )
            yield list(
                {
                    *rng.sample(words, len(words) - n_dropped),
                    *rng.sample(vocabulary, n_added),
                }
            )

    left = list(enumerate(generate_variants()))
    right = list(enumerate(generate_variants()))
    pairs = [(i, j, jaccard(a, b)) for i, a in left for j, b in right if a and b]
    join_inputs = (frame("id INT, words ARRAY<STRING>", rows) for rows in (left, right))
    actual = jaccard_join(*join_inputs, threshold).collect()
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= threshold])
