"""Tests for similarity join shuffle size and candidate pairs, using synthetic templated titles."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rxlattice.operators import similarity_join
from rxlattice.operators.similarity_join import jaccard_join
from tests.support import assert_same_rows, collect_sorted_rows

JOIN_INPUT_SCHEMA = "id INT, words ARRAY<STRING>"
TRIAL_WORDS = "a blinded trial of dose finding under protocol at one site".split()
ARTICLE_WORDS = "how care alters sleep as seen in reports to the desk".split()


def generate_subjects(n):
    rng = random.Random(6)
    prefixes = "drug", "disease", "town", "code"
    return [[f"{prefix}{rng.randrange(300)}" for prefix in prefixes] for _ in range(n)]


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_shuffle_size_is_small_for_unrelated_titles(spark, frame):
    titles = [
        (n, (ARTICLE_WORDS if n % 2 else TRIAL_WORDS) + subject)
        for n, subject in enumerate(generate_subjects(20_000))
    ]
    trials = frame(JOIN_INPUT_SCHEMA, titles[::2])
    articles = frame(JOIN_INPUT_SCHEMA, [titles[0], *titles[1::2]])
    bytes_before = get_shuffle_write_bytes(spark)
    assert collect_sorted_rows(jaccard_join(trials, articles, 0.8)) == [(0, 0, 1.0)]
    assert 0 < (get_shuffle_write_bytes(spark) - bytes_before) / len(titles) < 400


def test_titles_sharing_only_rare_words_are_not_candidates(frame):
    rows = [
        (is_left, n, template + subject)
        for is_left, template in [(True, TRIAL_WORDS), (False, ARTICLE_WORDS)]
        for n, subject in enumerate(generate_subjects(300))
    ]
    near_duplicate = (False, 300, rows[7][2][1:])
    sets_df = frame(
        "is_left BOOLEAN, set_no BIGINT, words ARRAY<STRING>", [*rows, near_duplicate]
    )
    assert collect_sorted_rows(
        similarity_join._signature_candidates(sets_df, Fraction(4, 5))
    ) == [(7, 300)]


@pytest.mark.parametrize("max_common_words", [1, 60])
def test_pairs_are_exact_with_duplicates_capped_vocabulary_and_hash_collisions(
    frame, monkeypatch, max_common_words
):
    xxhash64 = F.xxhash64

    def hash_with_collisions(*columns):
        return xxhash64(*columns) % 40 if columns[0] == "words" else xxhash64(*columns)

    monkeypatch.setattr(F, "xxhash64", hash_with_collisions)
    monkeypatch.setattr(similarity_join, "_MAX_COMMON_WORDS", max_common_words)
    rng = random.Random(7)
    titles = [
        {
            *rng.sample(TRIAL_WORDS, rng.randint(9, 11)),
            *rng.sample(subject, rng.randint(0, 4)),
        }
        for subject in generate_subjects(30) * 8
    ]
    left = list(enumerate(titles[:140] * 2))
    right = list(enumerate(titles[100:]))
    pairs = [(i, j, len(a & b) / len(a | b)) for i, a in left for j, b in right]
    join_inputs = (
        frame(
            JOIN_INPUT_SCHEMA,
            [*((n, list(words)) for n, words in rows), (-1, None), (-2, [])],
        )
        for rows in (left, right)
    )
    actual = jaccard_join(*join_inputs, 0.8).collect()
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= 0.8])
