"""Column expressions for cleaning, decoding and tokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    instr,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    substring,
    translate,
    unhex,
    when,
    zip_with,
)

# Strings that represent missing values in source files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Unicode White_Space and the separators U+001C to U+001F. Spark's trim only removes U+0020.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A literal byte escape left by an upstream export, such as \xc3 or \\xc3.
BYTE_ESCAPE = r"\\{1,2}x[0-9a-fA-F]{2}"

# Valid UTF-8 byte sequences (RFC 3629), with each byte written as x and two hex digits.
_CONTINUATION_BYTE = "(?:x[89ab].)"
_UTF8_SEQUENCES = (
    "x[0-7].",
    f"x(?:c[2-9a-f]|d.){_CONTINUATION_BYTE}",
    f"xe0x[ab].{_CONTINUATION_BYTE}",
    f"xe[1-9a-cef]{_CONTINUATION_BYTE}{{2}}",
    f"xedx[89].{_CONTINUATION_BYTE}",
    f"xf0x[9ab].{_CONTINUATION_BYTE}{{2}}",
    f"xf[1-3]{_CONTINUATION_BYTE}{{3}}",
    f"xf4x8.{_CONTINUATION_BYTE}{{2}}",
)

LETTER = r"\p{L}"
LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def is_missing(text: Column) -> Column:
    """Check whether the text is null or in ``MISSING_TOKENS``. The result is never null."""
    # Generates less code than isin, keeping the cleaning stage within codegen size limits.
    return array_contains(lit(list(MISSING_TOKENS)), coalesce(text, lit("")))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~is_missing(text), text)


def scrub_escapes(text: Column) -> Column:
    """Remove each byte escape and up to one space following it."""
    return regexp_replace(text, BYTE_ESCAPE + " ?", "")


def clean_text(text: Column) -> Column:
    """Replace missing values with ``""``, trim whitespace, then remove byte escapes.

    Trimming happens first, so a space before a trailing escape is preserved.
    """
    trimmed = btrim(coalesce(text, lit("")), lit(WHITESPACE))
    return (
        when(is_missing(text), "")
        .when(text.contains("\\x"), scrub_escapes(trimmed))
        .otherwise(trimmed)
    )


def has_escapes(text: Column) -> Column:
    """Check whether the text contains a byte escape."""
    return text.contains("\\x") & text.rlike(BYTE_ESCAPE)


def decode_escapes(text: Column) -> Column:
    """Decode each run of byte escapes as UTF-8, dropping invalid bytes."""
    escape_pattern = f"(?:{BYTE_ESCAPE})++"
    segments = zip_with(
        split(text, escape_pattern),
        regexp_extract_all(text, lit(escape_pattern), 0),
        lambda literal, escapes: concat_ws("", literal, _decode_run(escapes)),
    )
    return array_join(segments, "")


def _decode_run(escapes: Column) -> Column:
    hex_bytes = lower(translate(escapes, "\\", ""))
    valid_sequences = regexp_extract_all(hex_bytes, lit("|".join(_UTF8_SEQUENCES)), 0)
    return unhex(translate(array_join(valid_sequences, ""), "x", "")).cast("string")


def words(text: Column, char_class: str = LETTER) -> Column:
    """Tokenize text into distinct lowercase words (maximal runs of ``char_class`` characters)."""
    return array_distinct(regexp_extract_all(lower(text), lit(f"[{char_class}]+"), 0))


def normalize_name(text: Column) -> Column:
    """Lowercase a name and remove all non-alphanumeric characters."""
    return regexp_replace(lower(text), f"[^{LETTER_OR_DIGIT}]+", "")


def regex_quote(text: Column) -> Column:
    """Escape the text for use as a literal in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def contains_whole_word(text: Column, phrase: Column) -> Column:
    """Check whether ``phrase`` occurs in the text with no adjacent letter or digit."""
    # Fast path: checking the first occurrence usually suffices and avoids per-row regex compilation.
    first_pos = instr(text, phrase)
    prev_char = substring(text, first_pos - 1, least(first_pos - 1, lit(1)))
    next_char = substring(text, first_pos + length(phrase), 1)
    first_is_whole_word = ~concat(prev_char, next_char).rlike(f"[{LETTER_OR_DIGIT}]")
    word_start = lit(f"(?:^|[^{LETTER_OR_DIGIT}])")
    word_end = lit(f"(?![{LETTER_OR_DIGIT}])")
    any_is_whole_word = regexp_like(
        text, concat(word_start, regex_quote(phrase), word_end)
    )
    return (first_pos > 0) & (first_is_whole_word | any_is_whole_word)
