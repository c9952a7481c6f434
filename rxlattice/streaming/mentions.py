"""Streaming jobs for drug mentions. Each consumes the output of :func:`mention_stream`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    desc,
    lit,
    min_by,
    size,
    some,
    struct,
    to_date,
    unix_date,
    weekday,
)

from rxlattice.functions.columns import counts_by_source, source_rank
from rxlattice.operators.cleaning import clean_table, union_publications
from rxlattice.operators.mentions import find_mentions
from rxlattice.operators.ordering import top_overall
from rxlattice.scratch import materialize
from rxlattice.sources.keyed_table import KeyedTable
from rxlattice.streaming import jobs
from rxlattice.streaming.jobs import StreamJob


def mention_stream(
    articles: DataFrame, trials: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Union and clean the raw streams, then match them against a snapshot of the dictionary."""
    return find_mentions(
        clean_table(union_publications(articles, trials)), materialize(dictionary)
    )


def start_weekly_counts(
    mentions: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Maintain counts of dated mentions per drug, week and source. Weeks start on Monday."""
    week_start = date_sub("date", weekday("date")).alias("week_start")
    dated_mentions = mentions.filter("date IS NOT NULL")
    counts = dated_mentions.groupBy("atccode", week_start).agg(*counts_by_source())
    return jobs.start_aggregate_upsert(
        counts, ["atccode", "week_start"], output_dir, every
    )


def start_first_mentions(
    mentions: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Maintain the earliest received mention per drug and journal, even with out-of-order input."""
    earliest = min_by(
        struct("source", "id", "received_at"),
        struct("received_at", source_rank(), "line_no"),
    )
    keys = ["atccode", "journal"]
    first_mentions = (
        mentions.groupBy(keys).agg(earliest.alias("first")).select(*keys, "first.*")
    )
    return jobs.start_aggregate_upsert(first_mentions, keys, output_dir, every)


def start_top_journals(
    mentions: DataFrame, output_dir: str, every: str | None = None, k: int = 10
) -> StreamJob:
    """Publish the top ``k`` journals by distinct drug count after each micro-batch.

    The state per journal is its set of ATC codes, bounded by the dictionary size. Counts never
    decrease, so only the previous top ``k`` and the journals updated in the batch need ranking.
    """
    schema = "rank INT, journal STRING, n_drugs BIGINT"
    leaderboard = KeyedTable(
        mentions.sparkSession, f"{output_dir}/table", schema, ["rank"]
    )

    def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(leaderboard.read().drop("rank"))
        counts = candidates.groupBy("journal").agg(F.max("n_drugs").alias("n_drugs"))
        top_journals = top_overall(counts, [desc("n_drugs"), "journal"], k)
        leaderboard.replace(top_journals, jobs.batch_label(batch_id))

    drug_counts = mentions.groupBy("journal").agg(
        size(collect_set("atccode")).alias("n_drugs")
    )
    writer = drug_counts.writeStream.outputMode("update").foreachBatch(
        update_leaderboard
    )
    return StreamJob(
        jobs.start(leaderboard.spark, writer, output_dir, every), leaderboard.read
    )


def start_trial_follow_up(
    mentions: DataFrame,
    output_dir: str,
    every: str | None = None,
    window_days: int = 30,
) -> StreamJob:
    """For each drug and trial arrival date, count articles received 0 to ``window_days`` days later.

    Both streams are aggregated per drug and day instead of joined row by row. This avoids a join
    explosion on hot drugs and makes the result independent of which stream is ahead.
    """
    spark = mentions.sparkSession
    keys = ["atccode", "day"]
    counts = mentions.groupBy("atccode", to_date("received_at").alias("day"))
    counts = counts.agg(*counts_by_source())
    arrivals = KeyedTable(
        spark, f"{output_dir}/arrivals", jobs.nullable_ddl(counts), keys
    )
    schema = "atccode STRING, day DATE, n_trials BIGINT, n_articles BIGINT"
    follow_up = KeyedTable(spark, f"{output_dir}/table", schema, keys)

    def update_follow_up(batch_df: DataFrame, batch_id: int) -> None:
        jobs.upsert_batch(arrivals, batch_df, batch_id)
        label = jobs.batch_label(batch_id)
        changed = arrivals.changed_by(label).withColumn("changed", lit(True))
        window = (
            Window.partitionBy("atccode")
            .orderBy(unix_date("day"))
            .rangeBetween(0, window_days)
        )
        rolling_counts = (
            arrivals.read()
            .join(changed, keys, "left")
            .select(
                *keys,
                col("n_clinical_trials").alias("n_trials"),
                F.sum("n_pubmed").over(window).alias("n_articles"),
                some("changed").over(window).alias("affected"),
            )
        )
        follow_up.upsert(rolling_counts.filter("affected AND n_trials > 0"), label)

    writer = counts.writeStream.outputMode("update").foreachBatch(update_follow_up)
    return StreamJob(jobs.start(spark, writer, output_dir, every), follow_up.read)
