"""Column expressions for parsing dates from text.

Each date format is a regex with the named groups ``y``, ``m`` and ``d``. All formats are combined
into a single regex that normalizes the text to ``y-m-d``, so each value is scanned and parsed
once, regardless of the number of formats.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    split,
    when,
)

_GROUP = re.compile(r"\(\?<([ymd])>")

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_MONTH_NUMBERS = {name[:3]: number for number, name in enumerate(_MONTHS, start=1)}
_MONTH_NAMES = "|".join([*_MONTHS, *_MONTH_NUMBERS])

# Year 0 is invalid: it is matched but not captured, so the date parses to null.
_YEAR = r"(?:0000|(?<y>\d{4}))"
_MONTH = r"(?<m>\d{1,2})"
_MONTH_UP_TO_12 = r"(?<m>0?\d|1[0-2])"
_MONTH_NAME = f"(?=(?:{_MONTH_NAMES})(?![a-z]))(?<m>[a-z]{{3}})[a-z]*+"
_DAY = r"(?<d>\d{1,2})"

_SHORT_OR_LONG_YEAR = r"(?:0000|'?(?<y>\d{4}|\d{2}(?!:)))"
_LOOSE_MONTH_NAME = _MONTH_NAME.replace(_MONTH_NAMES, f"{_MONTH_NAMES}|sept")
_ORDINAL_DAY = rf"{_DAY}(?!\d)(?:st|nd|rd|th)?"
_SEPARATOR = r"[\s,./-]*"
_OPTIONAL_TIME = r"(?:\d\d?:\d\d(?::\d\d)?\s+(?:[a-z]{1,5}\s+)?)?"

# Start month of each season and quarter.
_SEASON_STARTS = {"spring": 3, "summer": 6, "autumn": 9, "fall": 9, "winter": 12}
_QUARTER_STARTS = {"q1": 1, "q2": 4, "q3": 7, "q4": 10}
_PERIOD = f"(?<m>{'|'.join([*_SEASON_STARTS, *_QUARTER_STARTS])})"


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse the first complete date in the text, returning null if it is missing or invalid.

    Supports ``2019-4-23``, ``4/23/2019``, ``23 April 2019``, ``Apr 23, 2019`` and ``20190423``,
    and ignores surrounding words and times. ``3/4/2019`` is 4 March, or 3 April with
    ``day_first``; day and month are swapped only if the month would exceed 12.
    """
    return _to_date(
        _extract_date_parts(text, [_standard_date_patterns(day_first)]), _MONTH_NUMBERS
    )


def free_text_date_parts(text: Column, day_first: bool = False) -> Column:
    """Extract raw ``[year, month, day]`` strings from free text, with ``""`` for missing parts.

    The :func:`parse_date` formats always take precedence. Falls back to ordinals, dotted dates
    (day first by convention) and two-digit years, then to partial dates: a month, a season or
    quarter, or only a year.
    """
    full_date = [
        rf"{_YEAR}[./]{_MONTH}[./]{_DAY}",
        f"{_YEAR}{_SEPARATOR}{_LOOSE_MONTH_NAME}{_SEPARATOR}{_ORDINAL_DAY}",
        *_numeric_date_patterns(r"\. ?", _SHORT_OR_LONG_YEAR, day_first=True),
        *_numeric_date_patterns("[/-]", _SHORT_OR_LONG_YEAR, day_first),
        rf"{_ORDINAL_DAY}{_SEPARATOR}(?:of\s+)?{_LOOSE_MONTH_NAME}{_SEPARATOR}{_SHORT_OR_LONG_YEAR}",
        rf"{_LOOSE_MONTH_NAME}{_SEPARATOR}(?:the\s+)?{_ORDINAL_DAY}{_SEPARATOR}"
        f"{_OPTIONAL_TIME}{_SHORT_OR_LONG_YEAR}",
    ]
    without_day = [
        rf"{_LOOSE_MONTH_NAME}{_SEPARATOR}(?:of\s+)?{_YEAR}",
        f"{_LOOSE_MONTH_NAME}{_SEPARATOR}(?='){_SHORT_OR_LONG_YEAR}",
        f"{_YEAR}{_SEPARATOR}{_LOOSE_MONTH_NAME}",
        f"{_YEAR}[./-]{_MONTH_UP_TO_12}",
        f"{_MONTH_UP_TO_12}[./-]{_YEAR}",
        rf"{_PERIOD}{_SEPARATOR}(?:of\s+)?{_YEAR}",
        f"{_YEAR}{_SEPARATOR}{_PERIOD}",
    ]
    year_only = [r"(?<y>(?:1[6-9]|20)\d{2})"]
    pattern_tiers = [
        _standard_date_patterns(day_first),
        full_date,
        without_day,
        year_only,
    ]
    return split(_extract_date_parts(text, pattern_tiers), "-")


def period_start_date(parts: Column, latest_year: int = 2068) -> Column:
    """Return the start date of the period extracted by :func:`free_text_date_parts`.

    Two-digit years resolve to the 100-year window ending in ``latest_year``, so the result
    does not depend on the job's run date.
    """
    raw_year = parts[0]
    full_year = latest_year - pmod(latest_year - raw_year.try_cast("int"), lit(100))
    year = when(length(raw_year) == 2, full_year.cast("string")).otherwise(raw_year)
    month, day = (
        when(part == "", "1").otherwise(part) for part in (parts[1], parts[2])
    )
    month_numbers = {**_MONTH_NUMBERS, **_SEASON_STARTS, **_QUARTER_STARTS}
    return _to_date(concat_ws("-", year, month, day), month_numbers)


def infer_date_precision(parts: Column) -> Column:
    """Return the date's precision: ``day``, ``month``, ``quarter``, ``season`` or ``year``."""
    month, day = parts[1], parts[2]
    return (
        when(day != "", "day")
        .when(month == "", "year")
        .when(month.isin(*_QUARTER_STARTS), "quarter")
        .when(month.isin(*_SEASON_STARTS), "season")
        .otherwise("month")
    )


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, for month differences and ranges."""
    return F.year(date) * 12 + F.month(date)


def _standard_date_patterns(day_first: bool) -> list[str]:
    return [
        *_numeric_date_patterns("/", _YEAR, day_first),
        f"{_YEAR}-{_MONTH}-{_DAY}",
        f"{_DAY} {_MONTH_NAME} {_YEAR}",
        f"{_MONTH_NAME} {_DAY}, {_YEAR}",
        rf"{_YEAR}(?<m>\d\d)(?<d>\d\d)",
    ]


def _numeric_date_patterns(
    separator: str, year_pattern: str, day_first: bool
) -> list[str]:
    if day_first:
        field_orders = [(_DAY, _MONTH_UP_TO_12), (_MONTH, _DAY)]
    else:
        field_orders = [(_MONTH_UP_TO_12, _DAY), (_DAY, _MONTH)]
    return [separator.join((*order, year_pattern)) for order in field_orders]


def _extract_date_parts(text: Column, pattern_tiers: Sequence[Sequence[str]]) -> Column:
    """Extract ``y-m-d`` from the leftmost match of the first matching tier, or return ``--``."""
    regex = "|".join(
        rf".*?(?<![a-z\d])(?:{'|'.join(tier)})(?!\d)" for tier in pattern_tiers
    )
    groups = list(enumerate(_GROUP.findall(regex), start=1))
    replacement = "-".join(
        "".join(f"${n}" for n, name in groups if name == part) for part in "ymd"
    )
    return lower(
        regexp_replace(text, f"(?is)^(?:{_GROUP.sub('(', regex)})?.*", replacement)
    )


def _to_date(date_str: Column, month_numbers: Mapping[str, int]) -> Column:
    for name, number in month_numbers.items():
        date_str = replace(date_str, lit(name), lit(str(number)))
    return date_str.try_cast("date")
