"""Vectorized whitespace tokenization using offsets and hashes instead of Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxlattice.llm.arrays import sizes_to_offsets, enumerate_groups, mix_hash64

# Matches a single word, for use in Spark regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        data: UTF-8 bytes of all texts, each followed by a newline.
        text_starts: byte offset of each text in ``data``, followed by the length of ``data``.
        starts, ends: start and end byte offsets of each word in ``data``.
        first: index of each text's first word, followed by the total word count.
        counts: word count of each text.
        text_of: index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = terminated.buffers()
        self.text_starts = np.frombuffer(offsets, np.int32, len(terminated) + 1)
        self.data = np.frombuffer(data, np.uint8, self.text_starts[-1])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(terminated)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(self._edges, len(self.data)).astype(np.int32)
        with_separators = pa.StringArray.from_buffers(
            len(self._edges), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))

    def passages(self, start_idx: np.ndarray, end_idx: np.ndarray) -> list[str]:
        """Return the text of each word range ``[start_idx, end_idx)``, preserving whitespace."""
        spans = zip(self.starts[start_idx].tolist(), self.ends[end_idx - 1].tolist())
        return [str(self.data[start:stop], "utf-8") for start, stop in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed as a sum over its 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        word_idx, block_idx = enumerate_groups(n_blocks)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)[
            self.starts[word_idx] + 8 * block_idx
        ]
        bytes_left = lengths[word_idx] - 8 * block_idx
        blocks <<= (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        blocks += bytes_left.view(np.uint64) * _GOLDEN_RATIO_64
        return np.diff(
            np.cumsum(mix_hash64(blocks))[sizes_to_offsets(n_blocks)[1:] - 1],
            prepend=np.uint64(0),
        )

    def windows(self, n: int) -> np.ndarray:
        """Return the start index of every ``n``-word window that fits within a single text."""
        return np.flatnonzero(
            np.arange(n, len(self) + n) <= np.repeat(self.first[1:], self.counts)
        )


def sequence_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of every word n-gram, including those that cross text boundaries."""
    n_windows = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(n):
        hashes *= _GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_windows]
    return mix_hash64(hashes)
