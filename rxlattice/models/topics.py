"""Topic modelling of publication titles with latent Dirichlet allocation (LDA).

A single title is too short to capture word co-occurrence, so the titles of each drug and of each
journal are pooled into one bag-of-words document. The model is then fitted on one row per drug
and journal, regardless of the number of titles. Every word is feature-hashed into that row, with
boilerplate words down-weighted.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from rxlattice.functions.text import words
from rxlattice.operators.joins import lookup_join
from rxlattice.scratch import materialize, create_scratch_folder

# Weight of a word that is randomly distributed across the documents.
_MIN_WORD_WEIGHT = 0.01

# Pseudocount of occurrence pairs that shrinks a word's burstiness towards 1 (chance level).
_PAIR_SMOOTHING = 20

# Number of random initializations for a small corpus; the fit with the best likelihood is kept.
_N_STARTS = 3


def title_topics(
    mentions: DataFrame,
    n_topics: int = 12,
    n_buckets: int = 2**15,
    n_top_words: int = 8,
    iterations: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each drug's and journal's topic mix as ``(kind, name, topic, top_words, share)``.

    In addition to the mentions, the input contains every publication once with a null code. The
    shares of a drug or journal sum to 1; those whose titles contain no words are omitted.
    """
    kind = expr("if(atccode IS NULL, 'journal', 'drug')")
    name = coalesce("atccode", "journal")
    tokens = mentions.select(kind, name, explode(words(col("title"))))
    counts = materialize(
        tokens.toDF("kind", "name", "word").groupBy("kind", "name", "word").count()
    )
    if counts.isEmpty():
        defaults = (
            lit(0).alias("topic"),
            lit("").alias("top_words"),
            lit(0.0).alias("share"),
        )
        return counts.select("kind", "name", *defaults)

    # Log-scale the counts so that no single drug or journal dominates the fit.
    value = (log1p("count") * col("weight")).alias("value")
    bucket = pmod(F.hash("word"), n_buckets).alias("bucket")
    weighted = lookup_join(counts, _word_weights(counts), "word")
    doc_terms = materialize(weighted.select("kind", "name", "word", bucket, value))

    documents = _build_document_vectors(doc_terms, n_buckets)
    lda = LDA(
        k=n_topics,
        maxIter=iterations,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=seed,
    )
    if doc_terms.agg(F.sum("value")).first()[0] >= n_buckets / n_topics:
        buckets, model = range(n_buckets), lda.fit(documents)
    else:
        # The prior gives every bucket a weight of 1 / n_topics. When that outweighs the data,
        # merging two topics fits as well as separating them, so drop the empty buckets.
        buckets = sorted(
            row.bucket for row in doc_terms.select("bucket").distinct().collect()
        )
        slicer = VectorSlicer(inputCol="hashed", outputCol="features", indices=buckets)
        documents = slicer.transform(documents.withColumnRenamed("features", "hashed"))
        models = (
            lda.fit(documents, {lda.seed: seed + restart})
            for restart in range(_N_STARTS)
        )
        model = max(models, key=lambda candidate: candidate.logLikelihood(documents))
    topic_rows = sorted(model.describeTopics(n_top_words).collect())
    topics = [[buckets[term] for term in topic.termIndices] for topic in topic_rows]

    topic_mix = vector_to_array(col("topicDistribution"))
    shares = model.transform(documents).select(
        "*", posexplode(topic_mix).alias("topic", "share")
    )
    top_words = lit(_build_topic_labels(topics, doc_terms))[col("topic")].alias(
        "top_words"
    )
    return shares.select("kind", "name", "topic", top_words, "share")


def _word_weights(counts: DataFrame) -> DataFrame:
    """Return ``(word, weight)``, with weights up to 1 for words concentrated in a few documents.

    ``burstiness`` measures how often two occurrences of a word fall in the same document, relative
    to chance. It is about 1 for boilerplate phrases in any language.
    """
    doc_lengths = counts.groupBy("kind", "name").agg(F.sum("count").alias("length"))
    shares = doc_lengths.withColumn(
        "share", col("length") / counts.select(F.sum("count")).scalar()
    )
    n = col("count").cast("double")
    observed = F.sum(n * (n - 1) / col("share"))
    expected = F.sum(n) * (F.sum(n) - 1)
    burstiness = (observed + _PAIR_SMOOTHING) / (expected + _PAIR_SMOOTHING)
    weight = least(greatest(burstiness - 1.5, lit(_MIN_WORD_WEIGHT)), lit(1.0))
    return (
        lookup_join(counts, shares, ["kind", "name"])
        .groupBy("word")
        .agg(weight.alias("weight"))
    )


def _build_document_vectors(doc_terms: DataFrame, n_buckets: int) -> DataFrame:
    """Build one sparse vector per document by writing Parquet in Spark's ``VectorUDT`` layout."""
    spark = doc_terms.sparkSession
    entries = sort_array(collect_list(struct("bucket", "value"))).alias("entries")
    vector = f"struct(0Y type, {n_buckets} size, entries.bucket indices, entries.value values)"
    documents = (
        doc_terms.groupBy("kind", "name", "bucket")
        .agg(F.sum("value").alias("value"))
        .repartition(spark.sparkContext.defaultParallelism, "name")
        .groupBy("kind", "name")
        .agg(entries)
        .sortWithinPartitions("kind", "name")
    )
    folder = create_scratch_folder(spark, "vectors")
    documents.selectExpr("kind", "name", f"{vector} AS features").write.parquet(
        folder, "append"
    )
    schema = documents.select("kind", "name").schema.add("features", VectorUDT())
    return spark.read.schema(schema).parquet(folder)


def _build_topic_labels(topics: list[list[int]], doc_terms: DataFrame) -> list[str]:
    """Label each topic with the highest-weighted word from each of its top hash buckets."""
    top_terms = doc_terms.filter(
        col("bucket").isin([bucket for topic in topics for bucket in topic])
    )
    totals = top_terms.groupBy("bucket", "word").agg(F.sum("value").alias("total"))
    vocab = dict(
        totals.groupBy("bucket").agg(F.max(struct("total", "word"))["word"]).collect()
    )
    return [
        ", ".join(vocab[bucket] for bucket in topic if bucket in vocab)
        for topic in topics
    ]
