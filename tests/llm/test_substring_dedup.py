import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlattice.llm.substring_dedup import ShardingConfig, remove_repeated_passages
from rxlattice.llm.suffix_automaton import build_automaton, matching_statistics
from rxlattice.llm.words import TokenizedTexts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows

PASSAGES = st.lists(st.text("abc", max_size=14), min_size=1, max_size=4)


def longest_suffix(text, predicate):
    return max(n for n in range(len(text) + 1) if not n or predicate(text[-n:]))


@settings(deadline=None, database=None)
@given(PASSAGES, PASSAGES)
def test_matching_statistics(indexed_passages, query_passages):
    def tokenize_letters(passages):
        return TokenizedTexts(pa.array([" ".join(letters) for letters in passages]))

    automaton, self_match_lengths = build_automaton(tokenize_letters(indexed_passages))
    corpus = "|".join(indexed_passages)
    assert self_match_lengths.tolist() == [
        longest_suffix(corpus[: end + 1].split("|")[-1], corpus[:end].__contains__)
        for end, letter in enumerate(corpus)
        if letter != "|"
    ]
    assert matching_statistics(
        automaton, tokenize_letters(query_passages)
    ).tolist() == [
        longest_suffix(text[: end + 1], corpus.__contains__)
        for text in query_passages
        for end in range(len(text))
    ]


def reference_substring_dedup(docs, window):
    seen_ngrams, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return deduplicated


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (20, ShardingConfig()),
        (20, ShardingConfig(3000, 0, 2000)),
        (7, ShardingConfig(2000, 4000, 2000)),
    ],
    ids=["broadcast", "shuffled", "both"],
)
def test_matches_brute_force(frame, window, sharding):
    rng = random.Random(window)
    common_passage = prose(0, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(common_passage, seed, seed % 4) for seed in range(40)),
        *(
            f"{prose(seed, 30)}\n{prose(99, 17 + seed % 6)} end{seed}"
            for seed in range(1, 20)
        ),
        *(" ".join(rng.choices("ab", [5, 1], k=rng.randrange(90))) for _ in range(40)),
        *(f"w{n} " * n for n in (19, 20, 21, 22)),
        "p q " * 11,
        prose(50, 40_000) + " " + prose(50, 25).replace(" ", "\t \n"),
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    results = remove_repeated_passages(
        frame(DOCUMENTS_SCHEMA, docs), window, sharding
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in results
    } == reference_substring_dedup(docs, window)
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in results
    )


def test_whitespace_removed_spans_and_tie_breaking(frame, without_broadcasts):
    docs = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta  b c\ny a b c z\n"),
        (None, "a b c"),
        (3, None),
    ]
    deduplicated_df = remove_repeated_passages(
        frame(DOCUMENTS_SCHEMA, docs), min_words=3
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "removed") == [
        (1, "a b c", []),
        (1, "a b c", []),
        (2, " x\ty z\n", [(1, 4), (5, 8)]),
        (3, None, []),
        (None, "", [(0, 3)]),
    ]


def test_deduplicates_passage_across_distinct_texts_with_same_id(frame):
    docs_df = frame(DOCUMENTS_SCHEMA, [(1, "a b c x"), (1, "y a b c")])
    assert collect_sorted_rows(
        remove_repeated_passages(docs_df, min_words=3), "n_removed"
    ) == [(0,), (3,)]
