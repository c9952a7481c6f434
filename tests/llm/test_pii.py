"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rxlattice.llm.pii import BootstrapConfig, detect_pii, redact_pii
from rxlattice.llm.pii_mentions import BASE_KINDS, find_mentions
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import collect_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(extract_digits("".join(map(str, weighted_digits)))) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}
FRAGMENTS = [
    *"a@.+- (é😀\n0",
    *"b.c x@y.z 1.2 255. 256 0007 4111111111111111".split(),
    "+1 555",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_mentions_equal_validated_regex_matches(text):
    expected = {
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }
    mentions = [(m["kind"], m["start"], m["end"]) for m in find_mentions(text)]
    assert {m for m in mentions if m[0] in BASE_KINDS} == expected


def test_scans_long_repetitive_text_in_linear_time():
    text = " ".join(
        fragment * 200_000 for fragment in ("a", "7", "a@", "1 ", "1-", "a.")
    )
    text += "x me@example.org"
    assert [m["instance"] for m in find_mentions(text) if m["kind"]] == [
        "me@example.org"
    ]


def find_pii_values(frame, texts, **options):
    rows = detect_pii(
        frame(DOCUMENTS_SCHEMA, list(enumerate(texts))), **options
    ).collect()
    return {
        (row.doc_id, row.text[span.start : span.end], span.kind)
        for row in rows
        for span in row.spans
        if not span.base
    }


def test_bootstrapping_iteratively_learns_patterns_and_values(
    frame, without_broadcasts
):
    local_numbers = [f"030 5550 1{n:02}" for n in range(16)]
    texts = [
        "fax 030 5550 999",
        f"{prose(1, 30)} {local_numbers[0]} {prose(2, 30)}",
        "invoice 2024-001-77 of version 10.4.12",
        *(f"dial {number}\nfax {number}" for number in local_numbers),
        *(f"dial +49 30 5550 2{n:02}" for n in range(80)),
        *(f"write to user{n}@example.org" for n in range(200)),
    ]
    mentions = find_pii_values(frame, texts)
    assert {m for m in mentions if m[0] < 3} == {
        (0, "030 5550 999", "phone"),
        (1, local_numbers[0], "phone"),
    }
    first_iteration_mentions = find_pii_values(
        frame, texts, settings=BootstrapConfig(n_iterations=1)
    )
    assert first_iteration_mentions == {m for m in mentions if m[0]}


def test_ignores_ambiguous_rare_and_single_value_contexts(frame):
    texts = [
        "the A1B2C3D4 once E5F6G7H8",
        *["once +49 30 5550 100"] * 50,
        *(f"the user{n}@example.org\nthe 192.0.2.{n}" for n in range(40)),
    ]
    assert find_pii_values(frame, texts) == set()


def test_known_entities_seed_new_pii_kind(frame):
    texts = [
        f"patient PX-{n:05}\nmail a{n}@example.org b{n}@example.org" for n in range(30)
    ]
    known_df = frame(
        "instance STRING, kind STRING", [(f"PX-{n:05}", "patient") for n in range(25)]
    )
    expected = {(n, f"PX-{n:05}", "patient") for n in range(30)}
    assert find_pii_values(frame, texts, known=known_df) == expected


def test_spans_use_code_point_offsets_and_break_ties_by_kind(frame):
    [row] = detect_pii(
        frame(DOCUMENTS_SCHEMA, [(1, "😀 192.0.2.1@example.org")])
    ).collect()
    assert [span[:3] for span in row.spans] == [(2, 23, "email"), (2, 11, "ip")]


def test_redaction(frame):
    docs = [
        (1, "é 192.0.2.1@example.org, 4111 1111 1111 1111 and 4111 1111 1111 1112"),
        (1, 'token = "0123abcd" password=hunter22 token of 2020-01-01'),
        (None, "+1 (555) 555-0100!"),
        (2, None),
    ]
    assert collect_sorted_rows(redact_pii(frame(DOCUMENTS_SCHEMA, docs))) == [
        (1, 'token = "[SECRET]" password=[SECRET] token of 2020-01-01'),
        (1, "é [EMAIL], [CARD] and 4111 1111 1111 1112"),
        (2, None),
        (None, "[PHONE]!"),
    ]
