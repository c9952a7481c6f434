"""Extract seed entities, candidate identifiers and their context patterns from a single text."""

from __future__ import annotations

import bisect
import itertools
import re
import string
from collections.abc import Iterator

# Entity kinds recognized by format alone, in tie-breaking order.
BASE_KINDS = ("email", "ip", "card", "phone")

# Regexes for the base kinds. Emails are matched from the @ sign, and IP addresses only from the
# start of a digit run, so matching stays linear on long words and numbers.
_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Seed secrets are access key ids and values assigned to a credential name such as "password".
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
_SECRET_ASSIGNMENT = re.compile(
    r"(?:api[_-]?key|passwd|password|secret|token)[\"']? ?[=:] ?[\"']?\Z"
)

# Candidate identifiers: groups of digits, or a token containing a digit or an @ sign.
_CANDIDATE = re.compile(
    r"""(?<![\w./@+-])
        (?: [(+]?[0-9]+(?:[ ().-]{1,2}[0-9]+)+(?![\w/@+-])
          | (?=[\w./@+-]*[0-9@])[\w./@+-]*\w )""",
    re.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 6

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORD = re.compile(r"\w+")

Span = tuple[int, int, str | None]


def find_mentions(text: str) -> list[dict]:
    """Return seed mentions with their ``kind``, plus unlabeled candidates that overlap no seed."""
    seeds = sorted(_find_base_spans(text))
    return [
        {
            "start": start,
            "end": end,
            "kind": kind,
            "instance": text[start:end],
            "patterns": _extract_context_patterns(text, start, end),
        }
        for start, end, kind in itertools.chain(
            seeds, _find_candidate_spans(text, seeds)
        )
    ]


def _find_base_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end(), "email"
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, regex, is_valid in detectors:
        yield from (
            (*match.span(), kind)
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= sum(map(str.isdigit, value)) <= 15


def _find_candidate_spans(text: str, seeds: list[Span]) -> Iterator[Span]:
    seed_starts = [start for start, _, _ in seeds]
    running_max_end = [0, *itertools.accumulate((end for _, end, _ in seeds), max)]
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if (
            end - start >= _MIN_CANDIDATE_LENGTH
            and running_max_end[bisect.bisect_left(seed_starts, end)] <= start
        ):
            is_secret = _ACCESS_KEY.fullmatch(match[0]) or _SECRET_ASSIGNMENT.search(
                _left_context(text, start)
            )
            yield start, end, "secret" if is_secret else None


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return lexical patterns of up to two words from the same line, with ``*`` for the mention."""
    left = _CONTEXT_WORD.findall(_left_context(text, start))
    right = _CONTEXT_WORD.findall(
        text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0].lower()
    )
    return [
        " ".join([*left[len(left) - n_left :], "*", *right[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_left <= len(left) and n_right <= len(right)
    ]


def _left_context(text: str, start: int) -> str:
    return text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2].lower()
