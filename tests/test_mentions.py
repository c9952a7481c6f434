"""Tests for matching drug names in titles. The names and titles are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from rxlattice.operators import mentions
from rxlattice.operators.dictionary import resolve_dictionary
from rxlattice.operators.pattern_mentions import find_pattern_mentions
from rxlattice.operators.substring_join import MAX_INDEX_BYTES, join_contained
from rxlattice.schemas import DICTIONARY_SCHEMA
from tests.support import (
    PUBLICATIONS_SCHEMA,
    RESOLVED_DICTIONARY_SCHEMA,
    collect_sorted_rows,
)


@pytest.fixture
def match(frame):
    """Provide a helper that runs a matcher and returns the matched (name, title) pairs."""

    def run_matcher(matcher, titles, names, **options):
        articles = [
            ("pubmed", n, "1", title, None, "J") for n, title in enumerate(titles)
        ]
        dictionary_df = frame(
            RESOLVED_DICTIONARY_SCHEMA, [(name, name) for name in names]
        )
        matches_df = matcher(
            frame(PUBLICATIONS_SCHEMA, articles), dictionary_df, **options
        )
        return [
            (code, titles[n])
            for code, n in collect_sorted_rows(matches_df, "atccode", "line_no")
        ]

    return run_matcher


@pytest.mark.parametrize(
    "n_terms, max_index_bytes",
    [(12, MAX_INDEX_BYTES), (400, MAX_INDEX_BYTES), (400, 40_000)],
)
def test_substring_join_matches_brute_force(frame, n_terms, max_index_bytes):
    rng = random.Random(n_terms)

    def generate_string_rows(count, max_length):
        random_strings = (
            "".join(rng.choices("aaabé💊", k=rng.randint(0, max_length)))
            for _ in range(count)
        )
        return list(enumerate([None, "a" * max_length, *random_strings]))

    texts = generate_string_rows(150, 40)
    terms = generate_string_rows(n_terms, 9)
    joined_df = join_contained(
        frame("text_no INT, text STRING", texts),
        col("text"),
        frame("term_no INT, term STRING", terms),
        "term",
        max_index_bytes,
    )
    expected = [
        (i, j)
        for i, text in texts
        for j, term in terms
        if text and term and term in text
    ]
    assert collect_sorted_rows(joined_df, "text_no", "term_no") == expected


def test_names_match_as_case_insensitive_literal_substrings(match):
    titles = [
        "Metolan or METOLAN",
        "vitamin b12 (oral)",
        "éTOL",
        "x" * 30_000 + "etolan",
        "none",
    ]
    assert match(
        mentions.find_mentions, titles, ["ETOLAN", "B.2", "B12 (ORAL)", "ÉTOL"]
    ) == [
        ("B12 (ORAL)", titles[1]),
        ("ETOLAN", titles[0]),
        ("ETOLAN", titles[3]),
        ("ÉTOL", titles[2]),
    ]


def test_duplicate_code_keeps_last_name_and_first_position(frame):
    rows = [
        (5, "K", "BETA"),
        (1, "K", "ALPHA"),
        (2, "L", "X"),
        (3, "L", "NA"),
        (4, "NULL", "Y"),
    ]
    resolved_df = resolve_dictionary(frame(DICTIONARY_SCHEMA, rows))
    assert collect_sorted_rows(resolved_df, "atccode", "drug", "drug_position") == [
        ("K", "BETA", 1),
        ("L", None, 2),
    ]


def test_pattern_mentions_match_brute_force_regex(frame, match, caplog):
    patterns = [
        "KB.7",
        "AAA|BBB",
        "AAA (TOPICAL)",
        "ÉTOL",
        "SILK",
        "COLOU?R",
        "AB{0}C",
        "^X",
        r"AB\Q\E?D",
    ]
    titles = [
        "kb-7",
        "bbb",
        "aaa topical",
        "aaa (topical)",
        "Métol",
        "ſİlK",
        "color",
        "xac",
        "ad",
    ]
    pairs_df = frame(
        "pattern STRING, title STRING", [(p, t) for p in patterns for t in titles]
    )
    expected = collect_sorted_rows(
        pairs_df.filter("regexp_like(title, '(?iu)' || pattern)")
    )

    matches = match(
        find_pattern_mentions, titles, [*patterns, "AAA (DEPOT"], patterns_per_pass=3
    )
    assert sorted(matches) == expected
    assert ("AAA (TOPICAL)", "aaa topical") in matches and ("SILK", "ſİlK") in matches
    assert "'AAA (DEPOT'" in caplog.text


def test_misspellings_have_edit_distance_of_exactly_one(match):
    name = "velozumab"
    splits = [(name[:n], name[n:]) for n in range(len(name) + 1)]
    edits = {prefix + "é" + suffix for prefix, suffix in splits}
    edits |= {
        prefix + letter + suffix[1:]
        for prefix, suffix in splits[:-1]
        for letter in ("", "𝔸")
    }
    negative_cases = [
        "velozumab",
        "evlozumab",
        "velozum",
        "velozumax",
        "velozumal and velozumab",
        "shortix",
    ]
    matches = match(
        mentions.find_misspelled_mentions,
        [*edits, *negative_cases],
        [name, "velozumax", "shortin"],
    )
    substring_matches = {"é" + name, name + "é"}
    assert {
        title for code, title in matches if code == name
    } == edits - substring_matches
    assert not any(code == "shortin" for code, _ in matches)
