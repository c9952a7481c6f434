"""Streaming jobs for incoming articles, article files and revisions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxlattice import schemas
from rxlattice.functions.identifiers import fingerprint
from rxlattice.operators.cleaning import clean_table
from rxlattice.operators.mentions import find_mentions
from rxlattice.plans.article_store import ArticleStore
from rxlattice.scratch import materialize
from rxlattice.sources import filesystem
from rxlattice.sources.deliveries import parse_deliveries, explode_records
from rxlattice.sources.outputs import write_parquet
from rxlattice.sources.tables import empty_table
from rxlattice.streaming.jobs import StreamJob, start

_FILE_MENTION_SCHEMA = (
    f"file_no BIGINT, record_no BIGINT, atccode STRING, {schemas.PUBLICATION_SCHEMA}"
)


def start_file_mentions(
    files: DataFrame, dictionary: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Append drug mentions from incoming files to ``mentions`` and invalid files to ``quarantine``.

    In both outputs, each micro-batch is written once to its own partition directory.
    """
    spark, dictionary = files.sparkSession, materialize(dictionary)
    empty_mentions = empty_table(spark, _FILE_MENTION_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_deliveries(batch_df).persist()
        partition = f"batch={batch_id}"
        try:
            mentions = find_mentions(clean_table(explode_records(parsed)), dictionary)
            write_parquet(
                mentions.select(empty_mentions.columns),
                f"{output_dir}/mentions/{partition}",
            )
            rejected = parsed.filter("status <> 'ok'").select(
                "file_no", "status", "reason"
            )
            write_parquet(
                batch_df.join(rejected, "file_no"),
                f"{output_dir}/quarantine/{partition}",
            )
        finally:
            parsed.unpersist()

    def read_mentions() -> DataFrame:
        if not filesystem.exists(spark, f"{output_dir}/mentions"):
            return empty_mentions
        return (
            spark.read.schema(_FILE_MENTION_SCHEMA)
            .parquet(f"{output_dir}/mentions")
            .drop("batch")
        )

    return StreamJob(
        start(spark, files.writeStream.foreachBatch(process_batch), output_dir, every),
        read_mentions,
    )


def start_distinct_articles(
    articles: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Clean raw articles and append them to ``articles``, dropping duplicates however late.

    The state store holds one fingerprint per article. Each task deduplicates locally before the
    shuffle, so a heavily duplicated article does not skew the partition for its fingerprint.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["content"]), batch["content"]))

    spark = articles.sparkSession
    path = f"{output_dir}/articles"
    fields = schemas.PUBLICATION_FIELDS
    hashed = clean_table(articles).select(
        *fields, fingerprint(*fields).alias("content")
    )
    deduplicated = (
        hashed.mapInArrow(deduplicate_batches, hashed.schema)
        .dropDuplicates(["content"])
        .drop("content")
    )
    writer = deduplicated.writeStream.format("parquet").option("path", path)
    query = start(spark, writer, output_dir, every)
    return StreamJob(
        query, lambda: spark.read.schema(schemas.PUBLICATION_SCHEMA).parquet(path)
    )


def start_revisions(
    revisions: DataFrame, store: ArticleStore, output_dir: str, every: str | None = None
) -> StreamJob:
    """Merge each micro-batch of raw revisions into the article store."""
    writer = revisions.writeStream.foreachBatch(
        lambda batch_df, _: store.merge(batch_df)
    )
    return StreamJob(
        start(revisions.sparkSession, writer, output_dir, every), store.current
    )
