"""Route each span of text to the single document it must be compared with.

Each word window has an anchor: the minimum hash of its shorter n-grams (Schleimer et al.,
"Winnowing", 2003). Identical windows have the same anchor and adjacent windows usually share one,
so only a fraction of the positions is shuffled. An anchor's owner is the first document that
contains it. A window whose anchor occurs only once cannot be a duplicate.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, struct, xxhash64

from rxlattice.llm.arrays import enumerate_groups, find_run_starts
from rxlattice.llm.frames import sample_join_keys, flat_map_chunks, disable_broadcast
from rxlattice.llm.words import TokenizedTexts, sequence_hashes
from rxlattice.operators.joins import lookup_salted
from rxlattice.scratch import Store, working_tables

_RUNS_SCHEMA = "text STRING, id BIGINT, digest BIGINT, start BIGINT, owner BIGINT"


def route_passages(
    passages: DataFrame, window: int, anchor_words: int, store: Store
) -> DataFrame:
    """Split ``(text, id, digest, start)`` rows into runs of windows with the same ``owner``.

    ``start`` is the offset of the first word within its document. Each potentially duplicated
    window belongs to exactly one run, and all occurrences of a window have the same owner. The
    result is materialized with ``store``.
    """
    passages = passages.select(
        "text", "id", "digest", "start", xxhash64("text").alias("passage")
    )
    with working_tables() as temp_store:
        anchors = temp_store(
            flat_map_chunks(
                passages.select("text", "id", "passage"),
                partial(_extract_anchors, window, anchor_words),
                "anchor BIGINT, id BIGINT, passage BIGINT",
            )
        )
        anchor_stats = anchors.groupBy("anchor").agg(
            F.min("id").alias("owner"), count("*").alias("n")
        )
        duplicate_anchors = disable_broadcast(anchor_stats.filter("n > 1"))
        routes = temp_store(
            lookup_salted(
                anchors, duplicate_anchors, "anchor", census=sample_join_keys(anchors)
            )
            .groupBy("passage")
            .agg(collect_set(struct("anchor", "owner")).alias("routes"))
        )
        # Anchor count is proportional to passage length, so it estimates skew without reading text.
        routed = lookup_salted(
            passages, disable_broadcast(routes), "passage", census=anchors
        ).drop("passage")
        return store(
            flat_map_chunks(
                routed,
                partial(_split_runs_by_owner, window, anchor_words),
                _RUNS_SCHEMA,
            )
        )


def _find_anchor_runs(
    words: TokenizedTexts, hashes: np.ndarray, window: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first word index and window count of each run of same-anchor windows."""
    min_hashes, span_words = hashes, anchor_words
    while span_words < window:
        step = min(span_words - anchor_words + 1, window - span_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span_words = span_words + step
    window_starts = words.windows(window)
    anchors = min_hashes[window_starts]
    run_starts = find_run_starts(anchors, words.text_of[window_starts])
    return (
        anchors[run_starts],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def _extract_anchors(
    window: int, anchor_words: int, texts: pa.Array, ids: pa.Array, passages: pa.Array
) -> dict:
    """Emit one row per run, or two if its anchor recurs within it (a possible internal duplicate)."""
    words = TokenizedTexts(texts)
    hashes = sequence_hashes(words.hashes(), anchor_words).view(np.int64)
    anchors, first_word, n_windows = _find_anchor_runs(
        words, hashes, window, anchor_words
    )
    run_idx, offsets = enumerate_groups(n_windows + window - anchor_words)
    occurrences = np.bincount(
        run_idx[hashes[first_word[run_idx] + offsets] == anchors[run_idx]]
    )
    output_runs, _ = enumerate_groups(np.minimum(occurrences, 2))
    text_idx = words.text_of[first_word[output_runs]]
    return {
        "anchor": anchors[output_runs],
        "id": ids.take(text_idx),
        "passage": passages.take(text_idx),
    }


def _split_runs_by_owner(
    window: int,
    anchor_words: int,
    texts: pa.Array,
    ids: pa.Array,
    digests: pa.Array,
    starts: pa.Array,
    routes: pa.Array,
) -> dict:
    words = TokenizedTexts(texts)
    hashes = sequence_hashes(words.hashes(), anchor_words).view(np.int64)
    anchors, first_word, n_windows = _find_anchor_runs(
        words, hashes, window, anchor_words
    )
    route_anchors, route_owners = routes.flatten().flatten()
    route_idx = pc.index_in(anchors, route_anchors).fill_null(-1).to_numpy()
    owners = route_owners.to_numpy()[route_idx]
    text_idx = words.text_of[first_word]
    run_starts = find_run_starts(route_idx >= 0, owners, text_idx)
    run_ends = np.append(run_starts, len(route_idx))[1:] - 1
    run_starts = run_starts[route_idx[run_starts] >= 0]
    run_ends = run_ends[route_idx[run_ends] >= 0]
    text_idx = text_idx[run_starts]
    return {
        "text": words.passages(
            first_word[run_starts], (first_word + n_windows)[run_ends] + window - 1
        ),
        "id": ids.take(text_idx),
        "digest": digests.take(text_idx),
        "start": starts.to_numpy()[text_idx]
        + first_word[run_starts]
        - words.first[text_idx],
        "owner": owners[run_starts],
    }
