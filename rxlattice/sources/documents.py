"""Parse a single delivered file inside a task, accepting or rejecting it as a whole.

Spark's built-in readers take paths and recover partial data from malformed files. Delivered files
are stored in a table column, and a malformed file must not contribute any records.
"""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterator

Record = list[tuple[str, str | None]]

# A carriage return outside a CRLF is data. It is masked from the CSV reader with a surrogate
# placeholder, which cannot occur in decoded UTF-8.
_BARE_CR = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = "\udc0d"

_LINE = re.compile("[^\n]*\n|[^\n]+")
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_SURROGATE = re.compile("[\ud800-\udfff]")


class UnreadableFile(Exception):
    """Raised for a rejected file, with the error category in ``status`` and a detail message."""

    def __init__(self, status: str, detail: str) -> None:
        super().__init__(detail)
        self.status = status


class _RawJsonToken(str):
    """A JSON token kept verbatim, since numeric conversion could lose precision or overflow."""


def read_records(content: bytes | None, file_format: str | None) -> list[Record]:
    """Parse a CSV or JSON file into records, each a list of (column name, string value) pairs."""
    if content is None:
        raise UnreadableFile("missing", "the file could not be fetched")
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as error:
        raise UnreadableFile("bad_encoding", str(error)) from None
    parser = {"csv": _parse_csv_records, "json": _parse_json_records}.get((file_format or "").lower())
    if parser is None:
        raise UnreadableFile("unknown_format", f"no reader for the format {file_format!r}")
    try:
        return parser(text)
    except (ValueError, RecursionError, csv.Error) as error:
        raise UnreadableFile("malformed", str(error)) from None


def _parse_csv_records(text: str) -> list[Record]:
    rows = list(csv_rows(text.removeprefix("\N{BYTE ORDER MARK}")))
    if not rows:
        raise ValueError("the file has no header")
    header = rows[0]
    if any(len(row) > len(header) for row in rows):
        raise ValueError(f"a record has more than the header's {len(header)} fields")
    return [list(zip(header, row)) for row in rows[1:]]


def csv_rows(text: str) -> Iterator[list[str]]:
    """Parse CSV text into rows, skipping blank lines."""
    text, n_masked = _BARE_CR.subn(_CR_PLACEHOLDER, text)
    # The sentinel blank line becomes part of a record only if a quote is unterminated.
    lines = [*_LINE.findall(text), "\n"]
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    reader = csv.reader(lines)
    start_line = 0
    for row in reader:
        if lines[start_line].strip(" \t\r\n"):
            if reader.line_num == len(lines):
                raise ValueError("the file ends inside quotes")
            yield [field.replace(_CR_PLACEHOLDER, "\r") for field in row] if n_masked else row
        start_line = reader.line_num


def _parse_json_records(text: str) -> list[Record]:
    document = json.loads(text, parse_int=_RawJsonToken, parse_float=_RawJsonToken, parse_constant=_reject_json_constant)
    if not isinstance(document, list) or not all(isinstance(item, dict) for item in document):
        raise ValueError("the document is not an array of objects")
    records = [list(_flatten_record(item)) for item in document]
    if _SURROGATE_ESCAPE.search(text):
        return [[(_sanitize_surrogates(name), _sanitize_surrogates(value)) for name, value in r] for r in records]
    return records


def _flatten_record(record: dict) -> Iterator[tuple[str, str | None]]:
    stack = list(reversed(record.items()))
    while stack:
        name, value = stack.pop()
        if value is None or isinstance(value, str):
            yield name, value
        elif isinstance(value, dict):
            stack += ((f"{name}.{key}", child) for key, child in reversed(value.items()))
        else:
            yield name, "".join(_serialize_json(value))


def _serialize_json(value: object) -> Iterator[str]:
    stack = [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            members = [[key, _RawJsonToken(":"), child] for key, child in value.items()]
        elif isinstance(value, list):
            members = [[child] for child in value]
        else:
            yield value if isinstance(value, _RawJsonToken) else json.dumps(value, ensure_ascii=False)
            continue
        opening, closing = "{}" if isinstance(value, dict) else "[]"
        parts = [part for member in members for part in (_RawJsonToken(","), *member)]
        stack += _RawJsonToken(closing), *reversed(parts[1:])
        yield opening


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def _sanitize_surrogates(text: str | None) -> str | None:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text and _SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
