"""Tests for every streaming query, using a small synthetic dataset and hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from rxlattice.queries import streams
from tests.awkward_tables import write_tables
from tests.support import collect_sorted_rows

MONDAY = date(2019, 12, 30)
SUNDAY = date(2020, 1, 5)
NEXT_MONDAY = date(2020, 1, 6)
MARCH_1 = datetime(2020, 3, 1)
MARCH_31 = datetime(2020, 3, 31, 23)
APRIL_1 = datetime(2020, 4, 1)
CSV = b"id,title,journal\n7,Alpha,\n8,Beta and alpha,J\n"

TABLES = {
    "drugs": [(1, "A", "ALPHA"), (2, "B", "BETA")],
    "pubmed": [
        (1, "1", "alpha", "2020-01-05", "J", APRIL_1),
        (2, "1", " alpha ", "5 Jan 2020", "J", MARCH_31),
        (3, "2", "alpha beta", "2020-01-06", "K", MARCH_1),
        (4, "2", "nothing", None, "K", MARCH_1),
        (5, "3", "beta", None, "K", MARCH_1),
    ],
    "clinical_trials": [
        (1, "T1", "alpha", "2019-12-30", "K", MARCH_1),
        (2, "T2", "beta", None, "I", APRIL_1),
    ],
    "pubmed_files": [
        (1, "a", "CSV", CSV, MARCH_1),
        (2, "cut", "json", b'[{"title": "alpha", "journal": "J"}', MARCH_31),
        (3, "a", "csv", CSV, APRIL_1),
    ],
    "pubmed_revisions": [
        (1, "delete", "1", None, None, None, APRIL_1),
        (2, "upsert", "1", "too early", None, "J", MARCH_1),
        (3, "delete", "9", None, None, None, MARCH_1),
        (4, "upsert", "9", " new ", "2020-01-05", "J", MARCH_1),
        (5, "upsert", "3", "no journal", None, " ", APRIL_1),
    ],
    "transaction_lines": [
        (MONDAY, 1, 1, Decimal("0.10"), 3, datetime(2019, 12, 31, 23, 59)),
        (MONDAY, 1, 2, Decimal(5), -1, datetime(2020, 1, 1)),
        (MONDAY, 1, 9, Decimal(100), 1, APRIL_1),
        (SUNDAY, None, 1, None, 1, datetime(2020, 1, 5)),
        (None, 1, 1, Decimal(7), 1, APRIL_1),
    ],
    "product_nomenclature": [(1, "MEUBLE"), (2, "DECO"), (2, "DECO")],
}

EXPECTED = {
    streams.stream_article_files: [
        (file_no, 2, code, "8", "Beta and alpha", None, "J")
        for file_no in (1, 3)
        for code in "AB"
    ],
    streams.stream_distinct_articles: [
        ("1", "alpha", SUNDAY, "J"),
        ("2", "alpha beta", NEXT_MONDAY, "K"),
        ("2", "nothing", None, "K"),
        ("3", "beta", None, "K"),
    ],
    streams.stream_article_revisions: [
        ("2", "nothing", None, "K", None),
        ("3", "beta", None, "K", None),
        ("9", "new", SUNDAY, "J", 4),
    ],
    streams.stream_weekly_drug_mentions: [
        ("A", MONDAY, 2, 1),
        ("A", NEXT_MONDAY, 1, 0),
        ("B", NEXT_MONDAY, 1, 0),
    ],
    streams.stream_first_journal_mentions: [
        ("A", "J", "pubmed", "1", MARCH_31),
        ("A", "K", "pubmed", "2", MARCH_1),
        ("B", "I", "clinical_trials", "T2", APRIL_1),
        ("B", "K", "pubmed", "2", MARCH_1),
    ],
    streams.stream_top_journals: [(1, "K", 2), (2, "I", 1), (3, "J", 1)],
    streams.stream_trial_follow_up: [
        ("A", MARCH_1.date(), 1, 2),
        ("B", APRIL_1.date(), 1, 0),
    ],
    streams.stream_daily_sales: [(MONDAY, 3, 2, 95.3), (SUNDAY, 1, 0, None)],
    streams.stream_client_category_sales: [
        (1, 2019, 0.3, -10.0),
        (None, 2020, None, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    with ThreadPoolExecutor(5, initializer=spark.builder.getOrCreate) as pool:
        yield {query: pool.submit(query, spark, data_dir) for query in EXPECTED}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_final_result_matches_expected(results, query):
    assert collect_sorted_rows(results[query].result()) == EXPECTED[query]
