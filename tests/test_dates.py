"""Tests for parsing dates from text."""

import calendar
import random
import re
from datetime import date

from pyspark.sql.functions import col

from rxlattice.analytics.quality import free_text_dates
from rxlattice.functions.dates import parse_date
from rxlattice.queries import cleaning
from tests.support import collect_sorted_rows

STANDARD_DATES = {
    "2022-01-01": date(2022, 1, 1),
    "2019-4-3T10:00:00": date(2019, 4, 3),
    "25/05/2020": date(2020, 5, 25),
    "02/01/2019": date(2019, 2, 1),
    "12/13/2019": date(2019, 12, 13),
    "27 April 2020": date(2020, 4, 27),
    "Posted on 5 MAY 2016": date(2016, 5, 5),
    "sep 9, 2017 (online)": date(2017, 9, 9),
    "\n 20190423 ": date(2019, 4, 23),
    "29/02/2020 or 2019-01-01": date(2020, 2, 29),
    "v2019-01-01, é2019-01-02": date(2019, 1, 2),
    "1582-10-15": date(1582, 10, 15),
    "9999-12-31": date(9999, 12, 31),
}
INVALID_DATES = [
    "31/02/2020",
    "29/02/1900",
    "13/13/2019",
    "00/00/2017",
    "0000-01-01",
    "20191301 1/1/2019",
]
NON_DATE_VALUES = [None, "", "NA", "pending", "?", "123456789", "mayor"]

FREE_TEXT_DATES = {
    "3rd of February 2020": (date(2020, 2, 3), "day"),
    "March the 21st, 2019": (date(2019, 3, 21), "day"),
    "Sept. 5 2019": (date(2019, 9, 5), "day"),
    "Tue Apr 23 10:00:00 CEST 2019": (date(2019, 4, 23), "day"),
    "1  May 2019": (date(2019, 5, 1), "day"),
    "04.01.2017": (date(2017, 1, 4), "day"),
    "2019/04/23": (date(2019, 4, 23), "day"),
    "2019 Apr 23": (date(2019, 4, 23), "day"),
    "23-Apr-19": (date(2019, 4, 23), "day"),
    "18/5/19": (date(2019, 5, 18), "day"),
    "4/2/99": (date(1999, 4, 2), "day"),
    "April 2018": (date(2018, 4, 1), "month"),
    "Oct '19": (date(2019, 10, 1), "month"),
    "2018-11": (date(2018, 11, 1), "month"),
    "11/2018": (date(2018, 11, 1), "month"),
    "Spring 2016": (date(2016, 3, 1), "season"),
    "2019 Q3": (date(2019, 7, 1), "quarter"),
    "in press (2020)": (date(2020, 1, 1), "year"),
}


def collect_parsed_dates(frame, texts, **options):
    df = frame("text STRING", [(text,) for text in texts])
    return dict(df.select("text", parse_date(col("text"), **options)).collect())


def test_parses_standard_formats(frame):
    assert collect_parsed_dates(frame, STANDARD_DATES) == STANDARD_DATES


def test_invalid_and_unsupported_values_parse_to_null(frame):
    texts = [*INVALID_DATES, *NON_DATE_VALUES, *FREE_TEXT_DATES, "2019-01-123"]
    assert collect_parsed_dates(frame, texts) == dict.fromkeys(texts)


def brute_force_find_date(text):
    months = {name.lower(): n for n, name in enumerate(calendar.month_name) if n}
    months |= {name[:3]: n for name, n in months.items()}
    month_pattern = f"(?P<m>{'|'.join(months)})"
    y = r"(?P<y>\d{4})"
    m = r"(?P<m>\d\d?)"
    d = r"(?P<d>\d\d?)"
    patterns = [
        f"{y}-{m}-{d}",
        f"{m}/{d}/{y}",
        f"{d} {month_pattern} {y}",
        f"{month_pattern} {d}, {y}",
    ]
    patterns.append(y + r"(?P<m>\d\d)(?P<d>\d\d)")
    for start in range(len(text)):
        for pattern in patterns:
            match = re.compile(rf"(?<![a-z\d]){pattern}(?!\d)", re.I | re.A).match(
                text, start
            )
            if match:
                year, month, day = (
                    int(months.get(v.lower(), v)) for v in match.group(*"ymd")
                )
                if "/" in pattern and month > 12:
                    month, day = day, month
                try:
                    return date(year, month, day)
                except ValueError:
                    return None
    return None


def test_random_date_like_strings_match_brute_force(frame):
    rng = random.Random(1)

    def generate_date_like_string():
        a, b = (
            rng.choice(["0", "1", "02", "12", "13", "29", "31", "007", "٣"])
            for _ in "ab"
        )
        year = rng.choice(["2019", "2020", "1900", "0000", "0001", "19", "20190"])
        month = rng.choice(["May", "feb", "SEPTEMBER", "Sept", "Marc", "june", "ſep"])
        candidates = [
            f"{year}-{a}-{b}",
            f"{a}/{b}/{year}",
            f"{a} {month} {year}",
            year + a + b,
        ]
        return rng.choice([*candidates, f"{month} {a}, {year}"]) + rng.choice(
            ["", *" x-/é\n_"]
        )

    texts = {
        "".join(generate_date_like_string() for _ in range(rng.randint(1, 3)))
        for _ in range(8000)
    }
    expected = {text: brute_force_find_date(text) for text in texts}
    assert sum(map(bool, expected.values())) > 500
    assert collect_parsed_dates(frame, texts) == expected


def test_day_first_changes_only_ambiguous_dates(frame):
    assert collect_parsed_dates(frame, STANDARD_DATES, day_first=True) == {
        **STANDARD_DATES,
        "02/01/2019": date(2019, 1, 2),
    }


def test_parsing_is_independent_of_session_time_zone(frame, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert collect_parsed_dates(frame, ["2011-12-30"]) == {
        "2011-12-30": date(2011, 12, 30)
    }


def test_parses_free_text_formats(frame):
    expected = {
        **{text: (parsed_date, "day") for text, parsed_date in STANDARD_DATES.items()},
        **FREE_TEXT_DATES,
        **dict.fromkeys(
            [*INVALID_DATES, *NON_DATE_VALUES, "30th February 2019"], (None, None)
        ),
    }
    raw_df = frame(
        "source STRING, line_no BIGINT, date STRING",
        [("s", 1, text) for text in expected],
    )
    rows = collect_sorted_rows(free_text_dates(raw_df), "raw_date", "date", "precision")
    assert {
        text: (parsed_date, precision) for text, parsed_date, precision in rows
    } == expected


def test_free_text_parsing_is_superset_of_standard_parsing(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    standard_rows = set(
        collect_sorted_rows(cleaning.normalize_dates(spark, data_dir).dropna())
    )
    assert standard_rows < set(
        collect_sorted_rows(
            cleaning.free_text_dates(spark, data_dir).drop("precision").dropna()
        )
    )
