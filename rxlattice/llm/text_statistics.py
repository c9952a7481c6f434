"""Text statistics: counts used by the quality rules and ratios used as model features."""

from __future__ import annotations

import string

import numpy as np

from rxlattice.llm.arrays import intervals_to_mask, mix_hash64
from rxlattice.llm.words import TokenizedTexts, sequence_hashes

COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
N_RATIOS = 8

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_SHORT_WORD_BYTES = 3
_UTF8_LEAD_BYTES = slice(0xC0, None)


def compute_text_statistics(
    words: TokenizedTexts, hashes: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-text counts keyed by ``COUNT_NAMES`` and a row of ``N_RATIOS`` ratios per text."""
    sizes = np.diff(words.text_starts)
    flat_indices = np.repeat(np.arange(len(sizes)) << 8, sizes) + words.data
    byte_counts = np.bincount(flat_indices, minlength=len(sizes) << 8).reshape(-1, 256)

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[mask], minlength=len(sizes))

    n_non_ascii = byte_counts[:, _UTF8_LEAD_BYTES].sum(axis=1)
    n_lines, n_distinct_lines = _count_lines(words)
    salted_hashes = hashes ^ mix_hash64(words.text_of.astype(np.uint64))
    counts = {
        "n_words": words.counts,
        "word_chars": byte_counts[:, :0x80].sum(axis=1)
        + n_non_ascii
        - count_chars(string.whitespace),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_words(_repeated_window_mask(words, salted_hashes)),
    }

    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_distinct = words.counts - count_words(_find_adjacent_duplicates(salted_hashes)[1])
    ratios = [
        counts["n_symbols"] / n_chars,
        counts["n_dup_lines"] / np.maximum(n_lines, 1),
        counts["n_repeat_words"] / n_words,
        count_chars(string.ascii_uppercase) / n_chars,
        (count_chars(string.ascii_letters) + n_non_ascii) / n_chars,
        np.log(n_chars / n_words),
        count_words(words.ends - words.starts <= _SHORT_WORD_BYTES) / n_words,
        np.log1p(n_distinct) / np.log1p(n_words),
    ]
    return counts, np.column_stack(ratios).astype(np.float32)


def _count_lines(words: TokenizedTexts) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines for each text."""
    texts = np.split(words.data, words.text_starts[1:-1])
    non_blank_lines = (
        [line for line in text.tobytes().split(b"\n") if line.strip()] for text in texts
    )
    return np.array([(len(lines), len(set(lines))) for lines in non_blank_lines]).T


def _repeated_window_mask(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    windows = words.windows(REPEAT_WINDOW)
    repeated = np.concatenate(
        _find_adjacent_duplicates(sequence_hashes(hashes, REPEAT_WINDOW)[windows])
    )
    return intervals_to_mask(
        windows[repeated], windows[repeated] + REPEAT_WINDOW, len(words)
    )


def _find_adjacent_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices of each pair of equal values that are adjacent after sorting."""
    order = np.argsort(values)
    pairs = np.flatnonzero(np.diff(values[order]) == 0)
    return order[pairs], order[pairs + 1]
