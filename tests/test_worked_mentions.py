"""Tests for mention reports, using synthetic records with hand-computed expected results."""

from datetime import date

import pytest

from rxlattice.analytics import journals, network, trends
from rxlattice.schemas import ARTICLES, TRIALS
from tests.support import MENTIONS_SCHEMA, collect_sorted_rows

JAN, FEB, DEC = (date(2019, month, 1) for month in (1, 2, 12))
NEXT_JAN = date(2020, 1, 1)


def make_article(codes, day=None, journal="J"):
    return codes, ARTICLES, day, journal


def make_trial(codes, day=None, journal="J"):
    return codes, TRIALS, day, journal


@pytest.fixture
def mentions(frame):
    """Return a mentions DataFrame factory. Publications are numbered from 1; "-" is a null code."""
    return lambda *publications: frame(
        MENTIONS_SCHEMA,
        [
            (code.strip("-") or None, source, line_no, "id", "title", day, journal)
            for line_no, (codes, source, day, journal) in enumerate(publications, 1)
            for code in codes.split()
        ],
    )


def test_drug_journal_links_and_journals_per_drug(frame, mentions):
    mentions_df = mentions(
        make_article("A", FEB),
        make_article("A B"),
        make_trial("A", JAN),
        make_trial("A", DEC, "j"),
    )
    assert collect_sorted_rows(journals.drug_journal_links(mentions_df)) == [
        ("A", "J", 2, 1, JAN, FEB),
        ("A", "j", 0, 1, DEC, DEC),
        ("B", "J", 1, 0, None, None),
    ]
    assert collect_sorted_rows(
        journals.journals_per_drug(mentions_df, frame("atccode STRING", zip("ABC")))
    ) == [
        ("A", 2, 2, 2, JAN, DEC),
        ("B", 1, 1, 0, None, None),
        ("C", 0, 0, 0, None, None),
    ]


def test_top_drugs_per_journal(mentions):
    mentions_df = mentions(
        make_article("z a B C"), make_trial("z"), make_article("a", journal="K")
    )
    assert collect_sorted_rows(journals.top_drugs_per_journal(mentions_df)) == [
        ("J", 1, "z", 2, 0.4),
        ("J", 2, "B", 1, 0.2),
        ("J", 3, "C", 1, 0.2),
        ("K", 1, "a", 1, 1.0),
    ]


def test_monthly_trend(mentions):
    days = [JAN, date(2019, 1, 31), DEC, NEXT_JAN, None]
    mentions_df = mentions(
        *(make_article("- A", d) for d in days),
        *[make_trial("-", JAN)] * 2,
        make_trial("-", FEB),
    )
    assert collect_sorted_rows(trends.monthly_trend(mentions_df)) == [
        ("A", JAN, 2, 2, 0.5),
        ("A", DEC, 1, 3, 1.0),
        ("A", NEXT_JAN, 1, 2, 1.0),
    ]


def test_detect_mention_spikes(mentions):
    mentions_df = mentions(
        *[make_article("exactly short", date(2019, 1, 31))] * 20,
        make_article("short", DEC),
        *[make_article("early", DEC)] * 9,
        *[make_trial("exactly short new few", NEXT_JAN)] * 4,
        make_article("exactly short new", NEXT_JAN),
        make_article("few"),
    )
    assert collect_sorted_rows(trends.detect_mention_spikes(mentions_df)) == [
        ("exactly", NEXT_JAN, 5, 20 / 12),
        ("new", NEXT_JAN, 5, 0.0),
    ]


def test_class_rollup(mentions):
    mentions_df = mentions(
        make_article("A01X A01Y A2"), make_trial("A01X a", journal="K")
    )
    assert collect_sorted_rows(trends.class_rollup(mentions_df)) == [
        ("all", "", 5, 4, 2, 2),
        ("class", "A01", 3, 2, 2, 2),
        ("class", "A2", 1, 1, 1, 1),
        ("class", "a", 1, 1, 1, 1),
        ("code", "A01X", 2, 1, 2, 2),
        ("code", "A01Y", 1, 1, 1, 1),
        ("code", "A2", 1, 1, 1, 1),
        ("code", "a", 1, 1, 1, 1),
        ("group", "A", 4, 3, 2, 2),
        ("group", "a", 1, 1, 1, 1),
    ]


def test_trial_to_article_lag(mentions):
    mentions_df = mentions(
        *(make_trial("A", day) for day in (JAN, FEB, DEC, None)),
        *(make_article("A", day) for day in (None, FEB, FEB)),
        make_article("A", DEC, "K"),
        make_article("B", DEC),
    )
    assert collect_sorted_rows(trends.trial_to_article_lag(mentions_df)) == [
        ("A", 1, "J", JAN, 6, 31),
        ("A", 2, "J", FEB, 6, 0),
        ("A", 3, "J", DEC, None, None),
    ]


def test_co_mentions(mentions):
    mentions_df = mentions(
        make_article("a B"),
        make_article("a B C"),
        *[make_trial("- a")] * 2,
        *[make_trial("-")] * 6,
    )
    assert collect_sorted_rows(network.co_mentions(mentions_df)) == [
        ("B", "C", 1, 5.0),
        ("B", "a", 2, 2.5),
        ("C", "a", 1, 2.5),
    ]


def test_families_require_five_percent_co_mention_share_for_both_drugs(mentions):
    pairs = make_article("A B"), make_article("B C"), make_article("C D")
    mentions_df = mentions(*pairs, *[make_article("A")] * 19, *[make_article("D")] * 20)
    assert collect_sorted_rows(network.co_mention_families(mentions_df)) == [
        *((code, "A", 3) for code in "ABC"),
        ("D", "D", 1),
    ]
