"""Score whole documents with a recurrent language model trained on the corpus.

Each document is tokenized into ASCII-lowercased words followed by an EOS token. The network's
vocabulary holds the most frequent words plus one out-of-vocabulary (OOV) token, whose probability
is split among the remaining words by their add-one smoothed corpus counts. Both the counts and the
network use every training token. The network is trained with truncated backpropagation on all
partitions in parallel, and the weights are averaged after each of several slices of the corpus
(McDonald et al., 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from rxlattice.llm.arrays import to_list_array, sizes_to_offsets
from rxlattice.llm.frames import (
    KEY,
    add_computed_columns,
    join_on_document_key,
    chunks,
    document_key,
    flat_map_chunks,
    disable_broadcast,
)
from rxlattice.llm.gru import EOS_TOKEN, Trainer, Weights, init_weights, log_likelihoods
from rxlattice.llm.words import TokenizedTexts
from rxlattice.scratch import materialize, working_tables

_OTHER_WORD = EOS_TOKEN + 1
_FIRST_WORD = EOS_TOKEN + 2

# The network processes a chunk's documents as one batch, so large chunks are more efficient.
_CHUNK_BYTES = 2**23

# Use fixed-point sums so that results do not depend on task completion order.
_WEIGHT_UNIT = 2.0**-40
_SCORE_UNIT = 2.0**-32


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters.

    Attributes:
        n_tokens: vocabulary size of the network, including the EOS and OOV tokens.
        hidden_size: dimension of the hidden state and the word embeddings.
        window: number of time steps for truncated backpropagation.
        n_slices: number of weight-averaging rounds. Each slice is as large as all previous
            slices combined.
        learning_rate: initial learning rate. Decays linearly with each slice.
    """

    n_tokens: int = 1024
    hidden_size: int = 16
    window: int = 16
    n_slices: int = 4
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Training unigram counts ``(word, count)``, plus the network's vocabulary and weights."""

    counts: DataFrame
    n_documents: int
    n_words: int
    n_distinct_words: int
    network_words: pa.Table
    weights: Weights


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every row's ``text``, including duplicates. A null text is a single EOS token."""

    def count_words(texts: pa.Array) -> dict:
        word, count = pc.value_counts(
            TokenizedTexts(pc.ascii_lower(texts)).strings()
        ).flatten()
        return {"word": word, "count": count}

    partial_counts = flat_map_chunks(
        docs.select("text"), count_words, "word STRING, count BIGINT", _CHUNK_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).fillna(0).first()
    n_documents = docs.count()
    vocabulary = _get_top_words(counts, n_words, config.n_tokens - _FIRST_WORD)
    vocab_counts = vocabulary["count"].to_numpy()
    token_counts = (
        np.append([n_documents, n_words - vocab_counts.sum()], vocab_counts) + 1
    )
    weights = init_weights(token_counts, config.hidden_size, config.seed)

    bucket = pmod(
        xxhash64(lit(config.seed), "doc_id", "text"), 2 ** (config.n_slices - 1)
    )
    for slice_index in range(config.n_slices):
        texts = docs.filter(
            bucket.between(2**slice_index // 2, 2**slice_index - 1)
        ).select("text")
        learning_rate = config.learning_rate * (1 - slice_index / config.n_slices)
        trainer = Trainer(weights, learning_rate, config.window)
        weights = _train_and_average(
            texts, trainer, vocabulary["word"], n_words + n_documents
        )
    return LanguageModel(counts, n_documents, n_words, n_distinct, vocabulary, weights)


def score_documents(
    docs: DataFrame, model: LanguageModel, n_broadcast_words: int = 2**18
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``score`` and ``base_score``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training.
    Counts for the top ``n_broadcast_words`` words are broadcast; the rest are looked up by a join.

    A null or empty text is scored as a single EOS token. The package's conventions for ids, long
    texts, duplicate rows, other columns and empty DataFrames apply.
    """
    with working_tables() as store:
        scored = store(_score_partitions(docs, model, n_broadcast_words))
        rare_words = scored.select("row", explode("rare").alias("word"))
        rare_words = rare_words.join(disable_broadcast(model.counts), "word")
        fixed_point_log = F.round(log10(col("count") + 1) / _SCORE_UNIT).cast("bigint")
        rare_aggs = F.count("*").alias("n_rare"), (
            F.sum(fixed_point_log) * _SCORE_UNIT
        ).alias("rare_logs")
        joined = scored.join(
            disable_broadcast(rare_words.groupBy("row").agg(*rare_aggs)), "row", "left"
        ).fillna(0)

        smoothed_total = model.n_words + model.n_distinct_words + 1
        smoothed_vocab_counts = model.network_words["count"].to_numpy() + 1
        oov_log_total = math.log10(smoothed_total - smoothed_vocab_counts.sum())
        base_log_total = math.log10(
            smoothed_total + model.n_documents + (model.n_documents > 0)
        )
        output_cols = {
            "n_tokens": col("n_tokens"),
            "n_known": expr("n_frequent + n_rare") + int(model.n_documents > 0),
            "score": expr("network + other_logs + rare_logs")
            - col("n_other") * oov_log_total,
            "base_score": expr("frequent_logs + rare_logs")
            + math.log10(model.n_documents + 1)
            - col("n_tokens") * base_log_total,
        }
        dedup_aggs = (F.min(value).alias(name) for name, value in output_cols.items())
        return join_on_document_key(
            docs, materialize(joined.groupBy(*KEY).agg(*dedup_aggs))
        )


def _get_top_words(counts: DataFrame, n_words: int, n: int) -> pa.Table:
    """Return up to ``n`` most frequent words. Long words are excluded and treated as rare.

    Filtering by a minimum frequency relative to ``n_words`` bounds the number of rows to sort.
    """
    candidates = counts.filter(
        (32.0 * n * col("count") >= n_words) & (octet_length("word") <= 64)
    )
    return candidates.orderBy(desc("count"), "word").limit(n).toArrow().combine_chunks()


def _to_token_ids(words: TokenizedTexts, vocab_indices: pa.Array) -> np.ndarray:
    """Convert vocabulary indices to a flat array of token ids, with EOS after each text."""
    ids = vocab_indices.fill_null(_OTHER_WORD - _FIRST_WORD).to_numpy() + _FIRST_WORD
    return np.insert(ids, words.first[1:], EOS_TOKEN)


def _train_and_average(
    texts: DataFrame, trainer: Trainer, vocabulary: pa.Array, total_tokens: int
) -> Weights:
    """Train one replica per partition and average the parameters, weighted by token count."""

    def train_partition(batches):
        token_fraction = 0
        for batch in batches:
            for chunk in chunks(batch, _CHUNK_BYTES):
                words = TokenizedTexts(pc.ascii_lower(chunk["text"]))
                tokens = _to_token_ids(words, pc.index_in(words.strings(), vocabulary))
                trainer.learn(tokens)
                token_fraction += len(tokens) / total_tokens
        if token_fraction:
            values = np.concatenate(
                [*trainer.weights.values(), [1.0]], axis=None, dtype=float
            )
            quantized = np.rint(values * token_fraction / _WEIGHT_UNIT).astype(np.int64)
            yield pa.record_batch(
                {"place": np.arange(len(quantized)), "units": quantized}
            )

    replica_weights = texts.mapInArrow(train_partition, "place BIGINT, units BIGINT")
    sums = (
        replica_weights.groupBy("place")
        .sum("units")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    if not len(sums):
        return trainer.weights
    offsets = sizes_to_offsets([values.size for values in trainer.weights.values()])[1:]
    means = dict(
        zip(trainer.weights, np.split((sums / sums[-1]).astype(np.float32), offsets))
    )
    return {
        name: means[name].reshape(param.shape)
        for name, param in trainer.weights.items()
    }


def _score_partitions(
    docs: DataFrame, model: LanguageModel, n_broadcast_words: int
) -> DataFrame:
    """Compute each row's network score, frequent-word aggregates and list of ``rare`` words."""
    weights = model.weights
    n_network_words = len(model.network_words)
    # Both tables have the same sort order, so the network's vocabulary is a prefix of the longer.
    top_words = _get_top_words(model.counts, model.n_words, n_broadcast_words)
    top_words = max(top_words, model.network_words, key=len)
    log_counts = np.append(np.log10(top_words["count"].to_numpy() + 1), 0)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (top_words["word"], log_counts)
    )

    def score_batch(texts: pa.Array) -> dict:
        vocabulary, log_counts = broadcast_vocab.value
        words = TokenizedTexts(pc.ascii_lower(texts))
        strings = words.strings()
        rank = pc.index_in(strings, vocabulary).fill_null(len(vocabulary)).to_numpy()
        is_oov = rank >= n_network_words
        is_rare = rank == len(vocabulary)
        word_log_counts = log_counts[rank]
        tokens = _to_token_ids(words, pa.array(rank, mask=is_oov))
        n_rare = np.bincount(words.text_of[is_rare], minlength=len(texts))
        return {
            "n_tokens": words.counts + 1,
            "network": log_likelihoods(weights, tokens, words.counts + 1)
            / math.log(10),
            "n_other": np.bincount(words.text_of[is_oov], minlength=len(texts)),
            "other_logs": np.bincount(
                words.text_of, word_log_counts * is_oov, len(texts)
            ),
            "n_frequent": words.counts - n_rare,
            "frequent_logs": np.bincount(words.text_of, word_log_counts, len(texts)),
            "rare": to_list_array(strings.filter(is_rare), n_rare),
        }

    schema = (
        "n_tokens BIGINT, network DOUBLE, n_other BIGINT, other_logs DOUBLE,"
        " n_frequent BIGINT, frequent_logs DOUBLE, rare ARRAY<STRING>"
    )
    keyed = docs.select(*document_key(), "text")
    scored = add_computed_columns(
        keyed, score_batch, schema, "text", chunk_bytes=_CHUNK_BYTES
    ).drop("text")
    return scored.withColumn("row", monotonically_increasing_id())
