"""Word shingles as sets of 64-bit hashes, with MinHash signatures and exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxlattice.llm.arrays import (
    sizes_to_offsets,
    enumerate_groups,
    mix_hash64,
    find_run_starts,
)
from rxlattice.llm.words import TokenizedTexts, sequence_hashes

SIGNATURE_LENGTH = 128

_MATRIX_CELLS = 2**22


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, and the shingle count per text.

    ASCII letters are lowercased. A text shorter than ``n_words`` yields a single shingle, and a
    text without words yields none.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    pad_offsets = np.arange(len(texts)) * n_words
    padded = np.zeros(len(words) + len(texts) * n_words, np.uint64)
    padded[np.arange(len(words)) + pad_offsets[words.text_of]] = words.hashes()
    sizes = np.maximum(words.counts - n_words + 1, words.counts > 0)
    text_idx, position = enumerate_groups(sizes)
    shingles = sequence_hashes(padded, n_words)[
        (words.first[:-1] + pad_offsets)[text_idx] + position
    ]
    for text_shingles in np.split(shingles, sizes_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    distinct_idx = find_run_starts(shingles, text_idx)
    return shingles[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def compute_fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Return a 16-byte fingerprint for each shingle set."""
    sums = np.zeros((len(sizes), 2), np.uint64)
    for col_idx, hashes in enumerate((shingles, mix_hash64(shingles))):
        sums[sizes > 0, col_idx] = np.add.reduceat(
            hashes, sizes_to_offsets(sizes[sizes > 0])[:-1]
        )
    return [row.tobytes() for row in sums]


def compute_minhash_signatures(
    shingles: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return ``SIGNATURE_LENGTH`` 16-bit MinHash values per set, one for each permutation."""
    hashes = shingles.astype(np.uint32) | np.uint32(1)
    starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=SIGNATURE_LENGTH, dtype=np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(sizes), SIGNATURE_LENGTH), np.uint64)
    minima = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers
    ]
    signatures[sizes > 0] = np.column_stack(minima)
    return mix_hash64(signatures).astype(np.int16)


def count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix whose off-diagonal entries are the pairwise set intersection sizes."""
    order = np.argsort(shingles)
    doc_freq = np.diff(find_run_starts(shingles[order]), append=len(order))
    set_idx = enumerate_groups(sizes)[0][order][np.repeat(doc_freq > 1, doc_freq)]
    col_idx, _ = enumerate_groups(doc_freq[doc_freq > 1])
    n_columns = np.count_nonzero(doc_freq > 1)
    block_size = _MATRIX_CELLS // len(sizes)
    shared_counts = np.zeros((len(sizes), len(sizes)))
    for start in range(0, n_columns, block_size):
        block = slice(*np.searchsorted(col_idx, [start, start + block_size]))
        incidence = np.zeros(
            (len(sizes), min(block_size, n_columns - start)), np.float32
        )
        incidence[set_idx[block], col_idx[block] - start] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts
