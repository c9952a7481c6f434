"""Task-side functions that parse CSV blocks and validate a file from its block summaries.

A block starts at a line boundary, which may fall inside a quoted field. The lines that complete
that record are the block's *head*, and those of an incomplete record at its end are its *tail*.
Rows are numbered from 1 in each block; a record reassembled from a tail and a head is row 0.
"""

from __future__ import annotations

import csv
import itertools
import re
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

from rxlattice.sources.documents import csv_rows

_BLOCK_LOCATION_SCHEMA = "block BIGINT, file STRING, start BIGINT"
QUOTE_STATE_SCHEMA = f"{_BLOCK_LOCATION_SCHEMA}, ends_in_quotes ARRAY<BOOLEAN>"
SUMMARY_SCHEMA = (
    f"{_BLOCK_LOCATION_SCHEMA}, reason STRING, head STRING, tail STRING,"
    " first_row ARRAY<STRING>, n_rows BIGINT, n_fields INT"
)
PLAN_SCHEMA = (
    f"{_BLOCK_LOCATION_SCHEMA}, reason STRING, header ARRAY<STRING>, joined ARRAY<STRING>,"
    " first_serial BIGINT, n_records BIGINT"
)
ROW_SCHEMA = "block BIGINT, serial BIGINT, fields ARRAY<STRING>"

_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = re.compile(_FIELD_PATTERN + rb"(?:," + _FIELD_PATTERN + rb")*+")


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[list[bytes]]]]:
    """Group scanned lines by ``block``, yielding each block's metadata and batches of lines."""

    def iter_chunks() -> Iterator[tuple[dict, list[bytes]]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["block"]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                [metadata] = batch.drop_columns("line").slice(start, 1).to_pylist()
                yield metadata, batch["line"][start:end].to_numpy(False).tolist()

    for metadata, chunks in itertools.groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        yield metadata, (lines for _, lines in chunks)


def endings(block: int, lines: Iterable[list[bytes]]) -> Iterator[dict]:
    """Whether a block ends inside quotes, if it begins outside and if it begins inside them."""
    quote_states = [False, True]
    for line in itertools.chain.from_iterable(lines):
        quote_states = [_ends_in_quotes(line, state) for state in quote_states]
    yield {"ends_in_quotes": [quote_states]}


def starting_in_quotes(file_endings: list[dict]) -> list[dict]:
    """Return the blocks that start inside quotes.

    The result is empty if the file ends inside quotes, since it will be rejected anyway.
    """
    quoted_blocks, in_quotes = [], False
    for block in file_endings:
        if in_quotes:
            quoted_blocks.append(block)
        in_quotes = block["ends_in_quotes"][in_quotes]
    return [] if in_quotes else quoted_blocks


def summarize(quoted: Collection[int], block: int, lines: Iterable[list[bytes]]) -> Iterator[dict]:
    """Yield the block summary used to validate the file."""
    reader = _BlockReader(block in quoted)
    summary = {"reason": None, "first_row": None, "n_rows": 0, "n_fields": 0}
    try:
        for row_batch in filter(None, map(reader.read, lines)):
            summary["first_row"] = summary["first_row"] or row_batch[0]
            summary["n_rows"] += len(row_batch)
            summary["n_fields"] = max(summary["n_fields"], *map(len, row_batch))
        summary |= {"head": _text(reader.head), "tail": _text(reader.tail)}
    except (ValueError, csv.Error) as error:
        summary |= {"reason": str(error), "head": "", "tail": ""}
    yield {name: [value] for name, value in summary.items()}


def judge(expected: Collection[str], summaries: list[dict]) -> list[dict]:
    """Validate a file and return its block read plans, or one row with the rejection reason."""
    try:
        return list(_build_block_plans(expected, summaries))
    except ValueError as error:
        return [summaries[0] | {"reason": str(error)}]


def rows(quoted: Collection[int], block: int, lines: Iterable[list[bytes]]) -> Iterator[dict]:
    """Yield batches of the rows fully contained in a block.

    Invalid UTF-8 is tolerated here because validation rejects the file.
    """
    reader, row_offset = _BlockReader(block in quoted, errors="replace"), 0
    for row_batch in filter(None, map(reader.read, lines)):
        yield {"serial": range(row_offset + 1, row_offset + len(row_batch) + 1), "fields": row_batch}
        row_offset += len(row_batch)


def _build_block_plans(expected: Collection[str], summaries: list[dict]) -> Iterator[dict]:
    header, partial_record = None, ""
    for block, next_block in zip(summaries, [*summaries[1:], None]):
        if block["reason"]:
            raise ValueError(block["reason"])
        boundary_row, partial_record = None, partial_record + block["head"]
        if block["head"] and not _ends_in_quotes(block["head"].encode(), True):
            [boundary_row], partial_record = csv_rows(partial_record), ""
        partial_record += block["tail"]
        if partial_record and not (next_block and (next_block["head"] or next_block["reason"])):
            raise ValueError("the file ends inside quotes")

        first_serial = 0 if boundary_row else 1
        if not header and (header := boundary_row or block["first_row"]):
            first_serial += 1
        if header:
            if max(block["n_fields"], len(boundary_row or ())) > len(header):
                raise ValueError(f"a record has more than the header's {len(header)} fields")
            counts = {"first_serial": first_serial, "n_records": block["n_rows"] + 1 - first_serial}
            yield block | {"header": header, "joined": boundary_row, **counts}
    if not header:
        raise ValueError("the file has no header")
    if expected and not set(expected) & set(header):
        raise ValueError(f"the header names none of the columns {list(expected)}")


class _BlockReader:
    """Parses a block's complete records, buffering its head and tail separately."""

    def __init__(self, starts_in_quotes: bool, errors: str = "strict") -> None:
        self.head, self.tail = [], []
        self._in_head, self._errors = starts_in_quotes, errors

    def read(self, lines: list[bytes]) -> list[list[str]]:
        record_lines = []
        for line in lines:
            if self._in_head:
                self.head.append(line)
                self._in_head = _ends_in_quotes(line, True)
            elif _ends_in_quotes(line, bool(self.tail)):
                self.tail.append(line)
            else:
                record_lines += *self.tail, line
                self.tail = []
        return list(csv_rows(_text(record_lines, self._errors)))


def _ends_in_quotes(line: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in line:
        return starts_in_quotes
    return not _COMPLETE_RECORD_PATTERN.fullmatch(b'"' * starts_in_quotes + line)


def _text(lines: list[bytes], errors: str = "strict") -> str:
    return b"\n".join([*lines, b""]).decode("utf-8", errors)
