"""Tests for data quality reports, using synthetic records with hand-computed expected results."""

from datetime import date, datetime

import pytest

from rxlattice.analytics import quality
from rxlattice.operators.dictionary import audit_dictionary
from rxlattice.operators.mentions import find_unlisted_terms
from rxlattice.schemas import DICTIONARY_SCHEMA, RAW_TRIAL_SCHEMA, TABLE_SCHEMAS
from tests.support import (
    PUBLICATIONS_SCHEMA,
    RESOLVED_DICTIONARY_SCHEMA,
    collect_sorted_rows,
)

RAW_PUBLICATIONS_SCHEMA = f"source STRING, {TABLE_SCHEMAS['pubmed']}"
DAY, NEXT_DAY = date(2020, 1, 2), date(2020, 1, 3)


@pytest.fixture
def dated(frame):
    """Return a factory that builds sequentially numbered raw rows from each journal's dates."""

    def build(dates):
        pairs = [
            (raw_date, journal)
            for journal in dates
            for raw_date in dates[journal].split("|")
        ]
        return frame(
            RAW_PUBLICATIONS_SCHEMA,
            [("a", n, None, None, *pair, None) for n, pair in enumerate(pairs, 1)],
        )

    return build


def test_quality_report(frame):
    early = datetime(2019, 12, 31, 23, 59)
    late = datetime(2020, 1, 1)
    raw_rows = [
        ("a", 1, "1", "t", "2020-01-02", "J", late),
        ("a", 2, "1", " t ", "01/02/2020", "J", early),
        ("a", 3, "NA", "t", "never", "J", early),
        ("a", 4, None, "t", None, "J", early),
        ("a", 5, None, " ", None, None, early),
        ("a", 6, None, "t", None, "N/A", early),
        ("b", 7, "1", "t", "2020-01-02", "J", late),
    ]
    assert collect_sorted_rows(
        quality.quality_report(frame(RAW_PUBLICATIONS_SCHEMA, raw_rows))
    ) == [
        ("a", 2019, 5, 1, 2, 2, 2, 2, 2),
        ("a", 2020, 1, 0, 0, 0, 0, 0, 0),
        ("b", 2020, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_find_conflicting_ids(frame):
    publications = [
        ("a", 9, "1", "t", None, "J"),
        ("a", 2, "1", "t", None, "J"),
        ("a", 5, "1", "T", None, "J"),
        ("a", 6, "1", "t", DAY, "J"),
        *(("a", n, "2", "same", None, "J") for n in (3, 4)),
        ("b", 1, "2", "other", None, "J"),
    ]
    conflicts = quality.find_conflicting_ids(frame(PUBLICATIONS_SCHEMA, publications))
    assert collect_sorted_rows(conflicts) == [("a", "1", 4, 3, 2, 9)]


def test_infer_journal_date_order(dated):
    dates = {
        "D": "13/1/2020|12/1/2020",
        " D ": "31/2/2020| 13/1/2020|2020-01-13",
        "M": "1/13/2020|1/13/2020",
        "X": "13/12/2020|12/13/2020",
        "U": "05/5/2020",
        "NA": "13/1/2020",
    }
    assert collect_sorted_rows(quality.infer_journal_date_order(dated(dates))) == [
        ("D", 1, 0, 1, "day_first"),
        ("M", 0, 2, 0, "month_first"),
        ("U", 0, 0, 0, "unknown"),
        ("X", 1, 1, 0, "mixed"),
    ]


def test_dates_are_reparsed_only_for_majority_day_first_journals(dated):
    dates = {
        "most": "3/4/2020|5/5/2020|13/1/2020|14/1/2020|1/15/2020",
        "tied": "3/4/2020|13/1/2020|1/15/2020",
    }
    assert collect_sorted_rows(
        quality.reparse_dates_by_journal_order(dated(dates))
    ) == [("a", 1, "most", "3/4/2020", date(2020, 3, 4), date(2020, 4, 3))]


def test_merge_split_trials(frame):
    trials = [
        (3, "late", "t", "2 January 2020", "Late"),
        (1, "NA", "t ", "2020-01-02", " First"),
        (2, "early", "t", "01/02/2020", ""),
        (4, None, "T", "2020-01-02", " "),
        *((n, "x", "t", None, "J") for n in (5, 6)),
        (7, "untitled", " ", "2020-01-02", "J"),
    ]
    assert collect_sorted_rows(
        quality.merge_split_trials(frame(RAW_TRIAL_SCHEMA, trials))
    ) == [
        (1, "early", "t", DAY, "First", 3),
        (4, None, "T", DAY, None, 1),
        (5, "x", "t", None, "J", 1),
        (6, "x", "t", None, "J", 1),
    ]


def test_journal_name_variants(frame):
    names = ["acta 1", "acta 1", "ACTA-1.", "acta 2", "Écho", "écho", "echo"]
    assert collect_sorted_rows(
        quality.journal_name_variants(frame("journal STRING", zip(names)))
    ) == [
        ("ACTA-1.", "acta 1", 1),
        ("acta 1", "acta 1", 2),
        ("acta 2", "acta 2", 1),
        ("echo", "echo", 1),
        ("Écho", "Écho", 1),
        ("écho", "Écho", 1),
    ]


def test_group_duplicate_publications(frame):
    publications = [
        ("a", 4, "x", "One", DAY, "J"),
        ("a", 3, "y", "ONE", DAY, "K"),
        ("a", 2, "y", "two", None, "J"),
        ("a", 5, "z", "two", None, "J"),
        ("a", 6, "w", "one", NEXT_DAY, "J"),
        ("b", 1, "x", "One", DAY, "J"),
    ]
    assert collect_sorted_rows(
        quality.group_duplicate_publications(frame(PUBLICATIONS_SCHEMA, publications))
    ) == [
        *(("a", n, 2, 3) for n in (2, 3, 4)),
        ("a", 5, 5, 1),
        ("a", 6, 6, 1),
        ("b", 1, 1, 1),
    ]


def test_find_unlisted_terms(frame):
    names = (
        [f"{c}ZUMAB" for c in "ABCDE"] + [f"{c}TINIB" for c in "ABCDd"] + ["ETINIB "]
    )
    titles = [
        ("Xzumab, xzumab; xtinib superazumab", "J"),
        ("XZUMAB xtinib superazumab", "J"),
        ("yzumab yzumab 5xzumab", "j"),
    ]
    dictionary = frame(RESOLVED_DICTIONARY_SCHEMA, zip(names, names))
    terms = find_unlisted_terms(
        frame("title STRING, journal STRING", titles), dictionary
    )
    assert collect_sorted_rows(terms) == [("xzumab", 3, 2)]


def test_audit_dictionary(frame):
    entries = zip(
        ["A", "NA", "B", "C", "D", "E", "A"], ["ol", "OL", "Ol", "OL", "ol ", "POL", ""]
    )
    audit = audit_dictionary(
        frame(DICTIONARY_SCHEMA, [(n, *entry) for n, entry in enumerate(entries, 1)])
    )
    assert collect_sorted_rows(audit.drop("atccode", "drug")) == [
        (1, "superseded", None, None),
        (2, "no_code", None, None),
        (3, "active", 1, 2),
        (4, "active", 1, 2),
        (5, "active", 0, 0),
        (6, "active", 0, 0),
        (7, "no_name", None, None),
    ]
