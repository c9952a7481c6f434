"""Exact substring deduplication using suffix automata.

The reference text consists of the first occurrences of all candidate duplicates. It is split into
shards of bounded size, and a suffix automaton is built for each. Later text (the probe side) is
streamed through its shard's automaton to compute matching statistics, and maximal matches of at
least ``min_words`` words are removed. Each passage is routed to the only shard that can match it,
so the work is linear in the corpus size.

Hot automata, such as those for boilerplate and large duplicate groups, are broadcast so that their
probe rows are not shuffled. The broadcast size is capped; all other automata are built in the
tasks that use them. Hashes are only used for routing: matching always compares the actual words.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rxlattice.llm.arrays import intervals_to_mask, find_run_starts, find_true_runs
from rxlattice.llm.frames import (
    KEY,
    add_computed_columns,
    join_on_document_key,
    join_group_values,
    chunks,
    document_key,
    flat_map_groups,
)
from rxlattice.llm.passage_routing import route_passages
from rxlattice.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from rxlattice.llm.words import TokenizedTexts
from rxlattice.scratch import Store, materialize, working_tables

# Each row is either a duplicate word span (null text) or an unresolved passage (with its text).
_MATCH_SCHEMA = "text STRING, id BIGINT, digest BIGINT, start BIGINT, end BIGINT"
_RUN_COLUMNS = ["text", "id", "digest", "start"]
_MAX_HOT_OWNERS = 16_384


@dataclass(frozen=True)
class ShardingConfig:
    """Size settings that affect performance but never the result.

    Attributes:
        shard_bytes: average size of the reference text per shard. A document is never split.
        broadcast_bytes: maximum size of the reference text whose automata are broadcast. The
            automata are about 7 times as large as the text, and at most 26 times.
        stream_bytes: size of each text chunk that a task streams through an automaton.
    """

    shard_bytes: int = 2**18
    broadcast_bytes: int = 2**21
    stream_bytes: int = 2**22


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that has an earlier occurrence.

    An occurrence is earlier if, in the input, it has a smaller ``doc_id`` or starts earlier in the
    same document. The remaining words keep their whitespace. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed``, the maximal spans as ``(start, end)`` word offsets.

    No rows are dropped, even if all their text is removed, and null texts stay null. Duplicate
    rows are not deduplicated against each other. The package conventions for ids, long texts,
    extra columns and empty tables apply.
    """
    with working_tables() as store:
        spans = _find_repeated_spans(docs, min_words, sharding, store)
        spans_agg = collect_set(struct("start", "end")).alias("removed")
        spans_by_doc = materialize(spans.groupBy(*KEY).agg(spans_agg))
    with_spans = join_on_document_key(docs, spans_by_doc)
    added_schema = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start BIGINT, end BIGINT>>"
    return add_computed_columns(
        with_spans, _remove_spans, f"text STRING, {added_schema}", "text", "removed"
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, sharding: ShardingConfig, store: Store
) -> DataFrame:
    """Return the spans to remove, which may overlap.

    A window that is missing from its anchor's owner may still be repeated in later documents. All
    its occurrences then stay unresolved and are rerouted with the whole window as the anchor.
    """
    passages = docs.select(
        "text", *document_key(), lit(0).cast("bigint").alias("start")
    )
    anchor_words = max(min_words * 2 // 5, 1)
    spans = []
    while True:
        with working_tables() as iteration_store:
            runs = route_passages(passages, min_words, anchor_words, iteration_store)
            is_hot, hot_bytes = _find_hot_owners(runs, sharding.broadcast_bytes)
            results = _match_by_shuffle(
                runs.filter(~is_hot), min_words, sharding, iteration_store
            )
            if hot_bytes:
                hot_runs = runs.filter(is_hot).withColumn(
                    "shard", _shard_id(hot_bytes, sharding)
                )
                results = results.union(
                    _match_by_broadcast(hot_runs, min_words, sharding)
                )
            results = store(results)
        spans.append(results.filter("text IS NULL"))
        passages = results.filter("text IS NOT NULL")
        anchor_words = min_words
        if passages.isEmpty():
            return reduce(DataFrame.union, spans)


def _find_hot_owners(runs: DataFrame, max_bytes: int) -> tuple[Column, int]:
    """Select the owners with the highest ratio of probe to reference bytes, up to ``max_bytes``.

    Return a predicate that matches them and the total size of their reference text.
    """
    owner_sizes = runs.groupBy("owner").agg(
        _sum_text_bytes("id = owner").alias("own"), _sum_text_bytes().alias("all")
    )
    min_bytes = owner_sizes.select(F.sum("all") / _MAX_HOT_OWNERS).scalar()
    candidates = owner_sizes.filter(col("all") > greatest("own", min_bytes)).collect()
    owners, n_bytes = [], 0
    for owner, reference_bytes, _ in sorted(
        candidates, key=lambda row: (row.own / row["all"], row.owner)
    ):
        if n_bytes + reference_bytes <= max_bytes:
            owners.append(f"{owner}L")
            n_bytes += reference_bytes
    return expr(f"owner IN ({', '.join(owners)})" if owners else "false"), n_bytes


def _match_by_broadcast(
    runs: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    def build_shard_automaton(reference: pa.Table) -> pa.Table:
        automaton, _ = build_automaton(
            TokenizedTexts(reference["text"].combine_chunks())
        )
        return pa.table(
            {"shard": reference["shard"][:1], "automaton": [pickle.dumps(automaton)]}
        )

    shards = runs.filter("id = owner").distinct().groupBy("shard")
    serialized = shards.applyInArrow(
        build_shard_automaton, "shard BIGINT, automaton BINARY"
    ).collect()
    sc = runs.sparkSession.sparkContext
    automata = sc.broadcast(
        {shard: pickle.loads(automaton) for shard, automaton in serialized}
    )

    def match_batches(batches):
        for batch in batches:
            for shard, automaton in automata.value.items():
                probe_runs = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
                for results in _stream_match_spans(
                    automaton, probe_runs, min_words, sharding
                ):
                    yield from results.to_batches()

    self_matches = flat_map_groups(
        shards, partial(_match_shard, min_words, sharding), _MATCH_SCHEMA
    )
    return (
        runs.filter("id <> owner")
        .mapInArrow(match_batches, _MATCH_SCHEMA)
        .union(self_matches)
    )


def _match_by_shuffle(
    runs: DataFrame, min_words: int, sharding: ShardingConfig, store: Store
) -> DataFrame:
    """Match runs by shard, salting skewed shards and replicating their reference for each salt."""
    n_bytes = runs.agg(_sum_text_bytes("id = owner")).first()[0] or 0
    runs = runs.withColumn("shard", _shard_id(n_bytes, sharding))
    n_parts = ceil(_sum_text_bytes() / sharding.stream_bytes).alias("n_parts")
    skewed_shards = store(runs.groupBy("shard").agg(n_parts).filter("n_parts > 1"))
    runs = join_group_values(runs, skewed_shards, col("shard"), ["id", "start"]).fillna(
        1, "n_parts"
    )
    salts_expr = "if(id = owner, sequence(0, n_parts - 1), array(pmod(xxhash64(id, start), n_parts)))"
    salted_groups = (
        runs.withColumn("part", explode(expr(salts_expr)))
        .distinct()
        .groupBy("shard", "part")
    )
    return flat_map_groups(
        salted_groups, partial(_match_shard, min_words, sharding), _MATCH_SCHEMA
    )


def _sum_text_bytes(condition: str = "true") -> Column:
    return expr(f"sum(if({condition}, octet_length(text), 0))")


def _shard_id(reference_bytes: int, sharding: ShardingConfig) -> Column:
    return pmod(xxhash64("owner"), reference_bytes // sharding.shard_bytes + 1)


def _match_shard(min_words: int, sharding: ShardingConfig, runs: pa.Table) -> pa.Table:
    """Match a shard's reference text against itself and against any probe rows in ``runs``."""
    is_reference = pc.field("id") == pc.field("owner")
    reference = runs.filter(is_reference).sort_by(
        [(name, "ascending") for name in _RUN_COLUMNS[1:]]
    )
    words = TokenizedTexts(reference["text"].combine_chunks())
    automaton, match_lengths = build_automaton(words)
    self_matches = _spans(
        reference, words, np.flatnonzero(match_lengths >= min_words), min_words
    )
    probe_runs = runs.filter(~is_reference)
    return pa.concat_tables(
        [self_matches, *_stream_match_spans(automaton, probe_runs, min_words, sharding)]
    )


def _stream_match_spans(
    automaton: Automaton, probe_runs: pa.Table, min_words: int, sharding: ShardingConfig
):
    """Yield tables of matched spans and unresolved passages.

    The reference always precedes the probe text, so every match is a duplicate.
    """
    for batch in probe_runs.select(_RUN_COLUMNS).to_batches():
        for runs in chunks(batch, sharding.stream_bytes):
            words = TokenizedTexts(runs["text"])
            last_word_idx = words.windows(min_words) + min_words - 1
            matched = matching_statistics(automaton, words)[last_word_idx] >= min_words
            yield _spans(runs, words, last_word_idx[matched], min_words)
            yield _spans(
                runs, words, last_word_idx[~matched], min_words, with_text=True
            )


def _spans(
    runs: pa.Table,
    words: TokenizedTexts,
    last_word_idx: np.ndarray,
    min_words: int,
    with_text: bool = False,
) -> pa.Table:
    """Merge consecutive windows, identified by their last word index, into document spans."""
    group_starts = find_run_starts(
        last_word_idx - np.arange(len(last_word_idx)), words.text_of[last_word_idx]
    )
    starts = last_word_idx[group_starts] - min_words + 1
    ends = last_word_idx[group_starts] + np.diff(
        group_starts, append=len(last_word_idx)
    )
    run_idx = words.text_of[starts]
    offsets = runs["start"].to_numpy()[run_idx] - words.first[run_idx]
    texts = words.passages(starts, ends) if with_text else [None] * len(run_idx)
    columns = {
        "text": pa.array(texts, pa.string()),
        **{name: runs[name].take(run_idx) for name in KEY},
    }
    return pa.table({**columns, "start": starts + offsets, "end": ends + offsets})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    deduped_texts = texts.to_pylist()
    removed = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(spans.is_valid()):
        bounds = (field.to_numpy() for field in spans[row].values.flatten())
        starts, ends = find_true_runs(intervals_to_mask(*bounds, words.counts[row]))
        removed[row] = list(zip(starts.tolist(), ends.tolist()))
        # Removing a word also removes its trailing whitespace.
        text_start = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        byte_offsets = np.append(
            words.starts[words.first[row] : words.first[row + 1]], text_end
        )
        retained_ranges = zip(
            [text_start, *byte_offsets[ends]], [*byte_offsets[starts], text_end]
        )
        deduped_texts[row] = b"".join(
            words.data[start:end] for start, end in retained_ranges
        )
    n_removed = [sum(end - start for start, end in row_spans) for row_spans in removed]
    return {
        "text": deduped_texts,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed,
    }
