"""Jaccard similarity join on word sets, using prefix filtering and MinHash LSH.

Words are sorted by ascending frequency. Two sets that meet the threshold can differ in only a few
words, so their first shared words fall within a short prefix of both. Every combination of a few
prefix words forms a signature, and only sets that share a signature are compared. Multi-word
signatures stay selective where single words do not, such as in templated titles. See Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008), and Wang et al., "Local
Similarity Search for Unstructured Text" (2016).

Signatures take far more space than the sets, so each set is shuffled once per possible first word
of a signature, and the combinations are generated after the shuffle. A bitmap filter then prunes
false positives; see Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2017).

Prefix filtering is exact, but long sets produce too many combinations. They use MinHash LSH
instead, with a false negative rate of 1 in 100,000 at the threshold. All candidates are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from rxlattice.functions.identifiers import fingerprint
from rxlattice.operators.joins import join_salted, lookup_salted
from rxlattice.scratch import materialize
from rxlattice.session import defaults

# (max left set size, words per signature), chosen to limit the number of combinations.
_SIGNATURE_WORDS = ((29, 3), (54, 2))
_LONGEST_SIGNATURE = max(length for _, length in _SIGNATURE_WORDS)
_LARGEST_SHORT_SET = max(size for size, _ in _SIGNATURE_WORDS)

# Probabilities that a pair at the threshold matches in a given LSH band, and in no band at all.
_BAND_MATCH_PROBABILITY = 0.2
_FALSE_NEGATIVE_RATE = 1e-5

# Maximum size of the broadcast vocabulary of frequent words; all other words are treated as rare.
_MAX_COMMON_WORDS = 1_000_000

# Target word count per task, small enough for the resulting signatures to be sorted in memory.
_WORDS_PER_TASK = 1_000_000

# In larger files, Parquet falls back from dictionary encoding to plain encoding for the words.
_SMALL_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": "100000"}

# Avoids another shuffle when both sides are already partitioned by one of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for all pairs at or above ``threshold``.

    Both inputs need an ``id`` column and a ``words`` array without duplicates. Empty sets never
    match. Rows with identical word sets are deduplicated for the comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    share = Fraction(str(threshold))
    combined = left.select("id", "words", lit(True).alias("is_left")).union(
        right.select("id", "words", lit(False))
    )
    normalized = combined.withColumn("words", sort_array("words"))
    # A hash collision only adds candidate pairs, which are verified later.
    hashed = normalized.withColumn("set_no", xxhash64("words"))
    with defaults(left.sparkSession, _SMALL_FILES_CONF):
        non_empty = materialize(hashed).filter(F.size("words") > 0)
    candidates = _signature_candidates(non_empty, share).union(
        _minhash_candidates(non_empty, share)
    )
    rows = materialize(
        _filter_to_candidates(candidates, non_empty).withColumn(
            "set", fingerprint("words")
        )
    )
    sets = rows.drop("id").distinct()

    overlap = F.size(array_intersect("left_words", "right_words"))
    similarity = overlap / (F.size("left_words") + F.size("right_words") - overlap)
    left_sets, right_sets = _split_by_side(sets, "set_no", "set", "words")
    verified_pairs = materialize(
        candidates.join(left_sets, "left_set_no")
        .join(right_sets, "right_set_no")
        .select("left_set", "right_set", similarity.alias("similarity"))
        .filter(col("similarity") >= threshold)
    )
    left_rows, right_rows = _split_by_side(rows, "set", "id")
    joined = join_salted(
        join_salted(left_rows, verified_pairs, "left_set"), right_rows, "right_set"
    )
    return joined.select("left_id", "right_id", "similarity")


def _split_by_side(df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` on ``is_left``, prefixing ``columns`` with ``left_`` or ``right_``."""

    def prefix_columns(side: str) -> list[Column]:
        return [col(name).alias(f"{side}_{name}") for name in columns]

    left = df.filter("is_left")
    right = df.filter("NOT is_left")
    return left.select(prefix_columns("left")), right.select(prefix_columns("right"))


def _min_overlap(share: Fraction, size: Column) -> Column:
    """Return the minimum required overlap, ``ceil(share * size)``."""
    return ceil(size.cast("bigint") * share.numerator / share.denominator).cast("int")


def _signature_length(left_size: Column, share: Fraction) -> Column:
    length_cases = (
        when(left_size <= size, length) for size, length in _SIGNATURE_WORDS
    )
    return least(coalesce(*length_cases), _min_overlap(share, left_size))


def _count_frequent_words(
    sets: DataFrame, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and counts of the frequent words, sorted by ascending count."""
    words = sets.select(explode("words").alias("word"))
    counts = words.groupBy(F.hash("word").alias("hash")).count()
    frequent = counts.filter(col("count") > n_words / _MAX_COMMON_WORDS).toArrow()
    frequent = frequent.sort_by([("count", "ascending"), ("hash", "ascending")])
    return frequent["hash"].to_numpy(), frequent["count"].to_numpy()


def _build_prefixes(
    sets: DataFrame, frequent_hashes: np.ndarray, share: Fraction
) -> DataFrame:
    """Compute each set's ``size``, ``bitmap`` and ``prefix`` (the word ranks used in signatures).

    A word's rank is its index in ``frequent_hashes`` or, if absent, a negative number derived from
    its hash. Each word toggles one bit, so the Hamming distance between two bitmaps is a lower
    bound on the size of their sets' symmetric difference.
    """
    hash_order = np.argsort(frequent_hashes).astype(np.int32)
    vocabulary = sets.sparkSession.sparkContext.broadcast(
        (frequent_hashes[hash_order], hash_order)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_hashes, vocab_ranks = vocabulary.value
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy()
            sizes = batch["size"].to_numpy()
            indices = np.searchsorted(vocab_hashes, hashes)
            in_vocab = indices < len(vocab_hashes)
            in_vocab[in_vocab] = vocab_hashes[indices[in_vocab]] == hashes[in_vocab]
            ranks = np.minimum(hashes, ~hashes)
            ranks[in_vocab] = vocab_ranks[indices[in_vocab]]

            offsets = np.append(0, np.cumsum(sizes))
            order = np.argsort((np.repeat(np.arange(len(sizes)), sizes) << 32) + ranks)
            bitmaps = np.bitwise_xor.reduceat(
                1 << (hashes.astype(np.int64) & 63), offsets[:-1]
            )
            yield (
                batch.drop_columns("hashes")
                .append_column("bitmap", pa.array(bitmaps))
                .append_column(
                    "prefix", pa.ListArray.from_arrays(offsets, ranks[order])
                )
            )

    hashed = sets.selectExpr(
        "is_left",
        "set_no",
        "size(words) AS size",
        "transform(words, w -> hash(w)) AS hashes",
    )
    schema = (
        "is_left BOOLEAN, set_no BIGINT, size INT, bitmap BIGINT, prefix ARRAY<INT>"
    )
    size = col("size")
    prefix = F.slice("prefix", 1, size - _min_overlap(share, size) + _LONGEST_SIGNATURE)
    return hashed.mapInArrow(encode_batches, schema).withColumn("prefix", prefix)


def _explode_signature_lengths(prefixes: DataFrame, share: Fraction) -> DataFrame:
    """Explode each set into one row per required signature ``length``."""
    size = col("size")
    # The length depends on the left set's size, so a right set must cover every size it can match.
    max_left_size = floor(
        size.cast("bigint") * share.denominator / share.numerator
    ).cast("int")
    left_sizes = when(col("is_left"), array(size)).otherwise(
        sequence(
            _min_overlap(share, size), least(max_left_size, lit(_LARGEST_SHORT_SET))
        )
    )
    lengths = array_distinct(
        transform(left_sizes, lambda n: _signature_length(n, share))
    )
    return prefixes.withColumn("length", explode(lengths)).filter("length <= size")


def _max_skipped_words(share: Fraction) -> Column:
    size = col("size")
    return size - greatest(_min_overlap(share, size), "length")


def _explode_signature_starts(prefixes: DataFrame, share: Fraction) -> DataFrame:
    """Emit one row per first signature word (``opening``), with the remaining prefix (``rest``)."""
    return (
        prefixes.withColumn(
            "skipped", explode(sequence(lit(0), _max_skipped_words(share)))
        )
        .selectExpr(
            "*",
            "prefix[skipped] AS opening",
            "slice(prefix, skipped + 2, size) AS rest",
        )
        .drop("prefix")
    )


def _build_signatures(starts: DataFrame, share: Fraction) -> DataFrame:
    """Generate a join ``key`` per signature, with the number of rarer words it ``skipped``."""
    size, skipped = col("size"), col("skipped")
    signatures = starts.select(
        "*",
        col("opening").alias("signature"),
        (skipped + 1).alias("rest_start"),
        _max_skipped_words(share).alias("may_skip"),
        (size - _min_overlap(2 * share / (1 + share), size)).alias("smaller_may_skip"),
    )
    for position in range(1, _LONGEST_SIGNATURE):
        needs_word = col("length") > position
        skip_counts = sequence(
            skipped, when(needs_word, col("may_skip")).otherwise(skipped)
        )
        word = when(needs_word, col("rest")[skipped + position - col("rest_start")])
        signatures = signatures.withColumn("skipped", explode(skip_counts))
        signatures = signatures.withColumn("signature", xxhash64("signature", word))
    # The smaller set of a pair has a tighter skip limit. Adding the lane to the join key prevents
    # a match when both signatures exceed that limit; those consist of the most frequent words.
    within_limit = skipped <= col("smaller_may_skip")
    lanes = when(col("is_left"), array(within_limit)).otherwise(
        when(within_limit, lit([True, False])).otherwise(lit([True]))
    )
    signatures = signatures.withColumn("lane", explode(lanes))
    return signatures.withColumn("key", xxhash64("signature", "lane"))


def _signature_candidates(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return pairs with a short left set that share a signature and may meet the threshold."""
    spark = sets.sparkSession
    max_size = when(col("is_left"), _LARGEST_SHORT_SET).otherwise(
        _LARGEST_SHORT_SET // share
    )
    sets = sets.filter(F.size("words") <= max_size)
    n_sets, n_words = sets.selectExpr(
        "count(*)", "coalesce(sum(size(words)), 0)"
    ).first()
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, math.ceil(n_words / _WORDS_PER_TASK))
    frequent_hashes, counts = _count_frequent_words(sets, n_words)
    prefixes = materialize(
        _explode_signature_lengths(_build_prefixes(sets, frequent_hashes, share), share)
    )
    starts = _explode_signature_starts(prefixes, share)

    # A word whose count exceeds half the average number of sets per partition would cause skew.
    # Signatures starting with such a hot key are generated first and shuffled individually.
    is_hot = col("opening") >= int((counts <= n_sets / n_partitions / 2).sum())
    hot_signatures = _build_signatures(
        materialize(starts.filter(is_hot).distinct()), share
    )
    cold_signatures = _build_signatures(
        starts.filter(~is_hot).repartition(n_tasks, "opening").distinct(), share
    )
    pruning_columns = "size", "skipped", "bitmap"
    left, right = _split_by_side(
        cold_signatures, "opening", "key", "set_no", *pruning_columns
    )
    join_condition = expr("left_opening = right_opening AND left_key = right_key")
    pairs = _prune_candidates(
        left.join(right.hint("merge"), join_condition), share
    ).union(
        _prune_candidates(_join_sides_on_key(hot_signatures, *pruning_columns), share)
    )
    with defaults(spark, _COPARTITIONED_JOIN_CONF):
        return materialize(pairs.distinct())


def _prune_candidates(candidates: DataFrame, share: Fraction) -> DataFrame:
    """Apply positional and bitmap filters to drop pairs that cannot meet the threshold."""
    total_size = col("left_size") + col("right_size")
    max_overlap = least(
        expr("left_size - left_skipped"),
        expr("right_size - right_skipped"),
        (total_size - expr("bit_count(left_bitmap ^ right_bitmap)")) / 2,
    )
    required_overlap = _min_overlap(share / (1 + share), total_size)
    return candidates.filter(max_overlap >= required_overlap).select(
        "left_set_no", "right_set_no"
    )


def _minhash_candidates(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return pairs with a long left set that match in at least one MinHash LSH band."""
    collision_prob = min(float(share), 0.9)
    n_hashes = (
        math.ceil(math.log(_BAND_MATCH_PROBABILITY) / math.log(collision_prob)) - 1 or 1
    )
    n_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-(collision_prob**n_hashes))
    )
    minhash_exprs = (
        f"array_min(transform(words, w -> xxhash64(w, band, {n})))"
        for n in range(n_hashes)
    )

    min_left_size = _LARGEST_SHORT_SET + 1
    min_size = when(col("is_left"), min_left_size).otherwise(
        math.ceil(min_left_size * share)
    )
    band_keys = materialize(
        sets.filter(F.size("words") >= min_size)
        .select("is_left", "set_no", "words")
        .distinct()
        .repartition(sets.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", f"explode(sequence(1, {n_bands})) AS band")
        .selectExpr("is_left", "set_no", f"xxhash64({', '.join(minhash_exprs)}) AS key")
    )
    return materialize(
        _join_sides_on_key(band_keys).select("left_set_no", "right_set_no").distinct()
    )


def _join_sides_on_key(df: DataFrame, *columns: str) -> DataFrame:
    """Join the left and right sets on ``key``, using salting to handle skew."""
    left, right = _split_by_side(df, "key", "set_no", *columns)
    return join_salted(
        left, right.withColumnRenamed("right_key", "left_key"), "left_key"
    )


def _filter_to_candidates(candidates: DataFrame, df: DataFrame) -> DataFrame:
    """Keep the rows whose set appears in at least one candidate pair."""
    set_ids = candidates.select(
        explode(array("left_set_no", "right_set_no")).alias("set_no")
    )
    # Serializing the words to JSON halves their shuffle size, and a hash join avoids a sort.
    serialized = df.withColumn("words", to_json("words"))
    matched = lookup_salted(
        serialized, set_ids.distinct().hint("shuffle_hash"), "set_no"
    )
    return matched.withColumn("words", from_json("words", df.schema["words"].dataType))
