"""Learn marker words that indicate a bad document, such as insults, from labelled texts.

A few such words barely affect a text's overall statistics, so the classifier uses their counts as
separate features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from rxlattice.llm.arrays import mix_hash64
from rxlattice.llm.frames import flat_map_chunks
from rxlattice.llm.words import TokenizedTexts

# Minimum ratio of bad to good texts containing a marker, with add-one smoothing on the good count.
_MIN_ODDS = 4
# When bad texts are common, words reach that ratio by chance, so also require lift over prior odds.
_MIN_LIFT = 12
# Fractions of the odds threshold. With few labels, most true markers reach only the lower grades.
MARKER_GRADES = (1, 0.75, 0.5)

# Treat every non-alphanumeric ASCII character as a word delimiter.
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Markers:
    """Word hashes, their document frequencies in bad and good texts, and the odds threshold."""

    words: np.ndarray
    n_bad: np.ndarray
    n_good: np.ndarray
    min_odds: float

    def count(self, texts: pa.Array, good: np.ndarray | None = None) -> np.ndarray:
        """Count marker words per text and grade, ignoring case and punctuation.

        For training texts, pass their labels as ``good``. This applies a leave-one-out correction
        that avoids target leakage, so their counts are comparable to those of unseen texts.
        """
        words = _tokenize_normalized(texts)
        marker_index = pc.index_in(words.hashes().view(np.int64), pa.array(self.words))
        text_index = words.text_of[np.asarray(marker_index.is_valid())]
        marker_index = marker_index.drop_null().to_numpy()
        n_bad, n_good = self.n_bad[marker_index], self.n_good[marker_index]
        if good is not None:
            n_bad, n_good = n_bad - ~good[text_index], n_good - good[text_index]
        hits_by_grade = (
            text_index[n_bad >= grade * self.min_odds * (n_good + 1)]
            for grade in MARKER_GRADES
        )
        return np.column_stack(
            [np.bincount(hits, minlength=len(texts)) for hits in hits_by_grade]
        )


def learn_markers(labelled_docs: DataFrame, max_markers: int) -> Markers:
    """Learn markers from deduplicated ``(text, good)`` rows, keeping those in the most bad texts."""
    prior_odds = labelled_docs.selectExpr(
        "count_if(NOT good) / (count_if(good) + 1)"
    ).first()[0]
    min_odds = max(_MIN_ODDS, _MIN_LIFT * prior_odds)
    distinct_docs = labelled_docs.select("text", "good").distinct()
    partial_counts = flat_map_chunks(
        distinct_docs,
        _count_document_frequencies,
        "word BIGINT, n_bad BIGINT, n_good BIGINT",
    )
    sums = (F.sum(name).alias(name) for name in ("n_bad", "n_good"))
    # Keep words that miss the threshold by one good text, as they qualify under leave-one-out.
    is_candidate = col("n_bad") >= min(MARKER_GRADES) * min_odds * greatest(
        "n_good", lit(1)
    )
    candidates = partial_counts.groupBy("word").agg(*sums).filter(is_candidate)
    top_markers = candidates.orderBy(desc("n_bad"), "word").limit(max_markers).toArrow()
    return Markers(*(column.to_numpy() for column in top_markers.columns), min_odds)


def _count_document_frequencies(texts: pa.Array, good: pa.Array) -> dict:
    words = _tokenize_normalized(texts)
    hashes = words.hashes()
    _, first_indices = np.unique(
        hashes ^ mix_hash64(words.text_of.astype(np.uint64)), return_index=True
    )
    unique_hashes, word_index, n_texts = np.unique(
        hashes[first_indices], return_inverse=True, return_counts=True
    )
    n_good = np.bincount(
        word_index[np.asarray(good)[words.text_of[first_indices]]],
        minlength=len(unique_hashes),
    )
    return {
        "word": unique_hashes.view(np.int64),
        "n_bad": n_texts - n_good,
        "n_good": n_good,
    }


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    _, offsets, data = lowercased.buffers()
    normalized = pa.py_buffer(_PUNCTUATION_TO_SPACE[np.frombuffer(data, np.uint8)])
    return TokenizedTexts(
        pa.StringArray.from_buffers(len(lowercased), offsets, normalized)
    )
