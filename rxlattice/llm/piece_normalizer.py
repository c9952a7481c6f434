"""SentencePiece text normalization that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

# SentencePiece represents spaces as U+2581, so that character in the input also counts as a space.
SPACE_SYMBOL = "▁"

_SPACE_SYMBOL_PATTERN = re.compile(SPACE_SYMBOL.encode())
_EXTRA_SPACES = re.compile(rb"\A +|(?<= ) +")

Edit = tuple[int, int, bytes]


class CharacterMap:
    """Compiled normalization rules: a double-array trie over UTF-8, then the replacement strings.

    Each 32-bit trie unit stores its label in bits 0 to 7, an end-of-rule flag in bit 8, and its
    child offset in bits 10 and up. If bit 9 is set, the offset is multiplied by 256. Bit 31 marks
    a unit that stores the offset of a replacement string instead.
    """

    def __init__(self, compiled_map: bytes) -> None:
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_size // 4, 4).astype(np.int64)
        children = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
        self._units = memoryview(units)
        self._children = memoryview(children)
        self._replacements = compiled_map[4 + trie_size :]
        self._may_begin = np.zeros((256, 256), bool)
        for first_byte in range(256):
            if node := self._follow(0, first_byte):
                has_child = [
                    bool(self._follow(node, second_byte)) for second_byte in range(256)
                ]
                self._may_begin[first_byte] = self._ends_rule(node) or has_child

    def edits(self, text: bytes) -> Iterator[Edit]:
        """Yield non-overlapping edits from left to right, using the longest matching rule."""
        data = np.frombuffer(text + b"\0", np.uint8)
        end = 0
        for start in np.flatnonzero(self._may_begin[data[:-1], data[1:]]).tolist():
            if start < end:
                continue
            node, pos, longest_match = 0, start, 0
            while pos < len(text) and (node := self._follow(node, text[pos])):
                pos += 1
                if self._ends_rule(node):
                    longest_match, end = node, pos
            if longest_match:
                offset = self._units[self._children[longest_match]] & 0x7FFFFFFF
                yield start, end, self._replacements[
                    offset : self._replacements.index(0, offset)
                ]

    def _follow(self, node: int, byte: int) -> int:
        """Return the child of ``node`` with label ``byte``, or 0 if there is none."""
        child = self._children[node] ^ byte
        return child if self._units[child] & 0x800000FF == byte else 0

    def _ends_rule(self, node: int) -> bool:
        return bool(self._units[node] & 0x100)


class Normalizer:
    """Text normalizer configured from a model's normalizer spec."""

    def __init__(
        self, compiled_map: bytes, dummy_prefix: bool, remove_extra_spaces: bool
    ) -> None:
        self._map = CharacterMap(compiled_map) if compiled_map else None
        self._prefix = b" " * dummy_prefix
        self._remove_extra_spaces = remove_extra_spaces

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and a map from its byte offsets to offsets in ``text``.

        Each byte maps to the start of the character or rule match that produced it. The map has
        one extra entry for the end of the text.
        """
        offset_map = np.arange(len(text) + 1, dtype=np.int32)
        continuation_idx = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
        for _ in range(3):
            offset_map[continuation_idx] = offset_map[continuation_idx - 1]
        is_empty = not text
        if self._map:
            text, offset_map = _apply_edits(text, offset_map, self._map.edits(text))
        if self._remove_extra_spaces:
            text, offset_map = _apply_edits(
                text, offset_map, _find_edits(_EXTRA_SPACES, text, b"")
            )
        text, offset_map = _apply_edits(
            text, offset_map, _find_edits(_SPACE_SYMBOL_PATTERN, text, b" ")
        )
        if not is_empty:
            text, offset_map = _apply_edits(text, offset_map, [(0, 0, self._prefix)])
        if self._remove_extra_spaces:
            text = text.rstrip(b" ")
        return text, offset_map[: len(text) + 1]


def _find_edits(pattern: re.Pattern, text: bytes, replacement: bytes) -> Iterator[Edit]:
    return ((*match.span(), replacement) for match in pattern.finditer(text))


def _apply_edits(
    text: bytes, offset_map: np.ndarray, edits: Iterable[Edit]
) -> tuple[bytes, np.ndarray]:
    text_parts, offset_parts, pos = [], [], 0
    for start, end, replacement in edits:
        text_parts += text[pos:start], replacement
        offset_parts += offset_map[pos:start], offset_map[start].repeat(
            len(replacement)
        )
        pos = end
    if not text_parts:
        return text, offset_map
    return b"".join([*text_parts, text[pos:]]), np.concatenate(
        [*offset_parts, offset_map[pos:]]
    )
