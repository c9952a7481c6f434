"""Tests for text expressions. The malformed strings are synthetic."""

import random
import re
import sys
import uuid

import pytest
from pyspark.sql.functions import col, lit

from rxlattice.functions import text
from rxlattice.functions.identifiers import fingerprint, uuid5
from rxlattice.queries.cleaning import decode_escaped_text
from rxlattice.queries.inputs import Inputs
from tests.support import column, collect_sorted_rows


@pytest.fixture
def check(frame):
    def assert_cases(function, cases):
        df = frame("value STRING", [(value,) for value in cases])
        assert dict(df.select("value", function(col("value"))).collect()) == cases

    return assert_cases


def decode_in_python(value):
    def decode_match(match):
        return bytes.fromhex(re.sub(r"\\+x", "", match[0])).decode("utf-8", "ignore")

    return re.sub(r"(?:\\\\?x[0-9a-fA-F]{2})+", decode_match, value)


def test_scrub_removes_escapes_and_one_following_space(check):
    cases = {
        r" \\xc3\\xc3": " ",
        r"splint or \xc3\xb1 cast": "splint or cast",
        r"care \xc3\x28": "care ",
        r"a\xAB  b": "a b",
        r"a\\\x41b": r"a\b",
        r"\X41 \x4 \xzz": r"\X41 \x4 \xzz",
        r"\x\x4141": r"\x41",
        "care": "care",
    }
    check(text.scrub_escapes, cases)


def test_clean_text_strips_whitespace_before_removing_escapes(check):
    cases = {
        "   Two  Words   ": "Two  Words",
        r"care\xc3\x28": "care",
        r" care \xe2\x29 ": "care ",
        "\u2003Hôpital™\n": "Hôpital™",
        "\u200bzero width": "\u200bzero width",
        None: "",
        "N/A": "",
        " NA ": "NA",
        "na": "na",
    }
    check(text.clean_text, cases)


def test_whitespace_matches_python_isspace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_decode_keeps_only_valid_utf8_sequences(check):
    cases = {
        r"caf\xc3\xa9": "café",
        r"\xe2\x29": ")",
        r" \\xC3\\xA9 x ": " é x ",
        r"\xc3 \xa9": " ",
        r"\x5cx41": r"\x41",
        r"\xf0\x9f\x92\x8a" * 3000: "💊" * 3000,
    }
    check(text.decode_escapes, cases)


def test_decode_matches_python_on_random_bytes(check):
    rng = random.Random(1)
    boundary_bytes = (
        "00 41 7f 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff".split()
    )
    tokens = [rf"\x{byte}" for byte in boundary_bytes] + ["a", "\\"]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(3000)]
    check(text.decode_escapes, {value: decode_in_python(value) for value in values})


def test_decodes_sample_titles_and_journals(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = [
        (row.source, row.line_no, field, decode_in_python(row[field]))
        for row in Inputs(spark, data_dir).raw_publications().collect()
        for field in ("title", "journal")
        if re.search(r"\\x[0-9a-fA-F]{2}", row[field] or "")
    ]
    assert expected and collect_sorted_rows(
        decode_escaped_text(spark, data_dir)
    ) == sorted(expected)


def test_whole_word_requires_an_occurrence_at_word_boundaries(check):
    cases = {
        "a.b": True,
        "xa.b then (a.b)": True,
        "_a.b-": True,
        "💊a.b💊": True,
        "axb": False,
        "éa.b": False,
        "a.b٣": False,
        "𝔸a.b": False,
        "a.b𝔸": False,
    }
    check(lambda value: text.contains_whole_word(value, lit("a.b")), cases)


def test_uuid5_matches_python(check):
    names = [f"é{n}" for n in range(200)]
    check(uuid5, {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names})


def test_fingerprint_distinguishes_nulls_and_field_boundaries(frame):
    df = frame(
        "a STRING, b STRING",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), ("x,", "")],
    )
    assert len({bytes(value) for value in column(df, fingerprint("a", "b"))}) == 5
