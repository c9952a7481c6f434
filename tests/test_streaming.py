"""Tests that streaming jobs produce exact results after restarting and replaying the last batch."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rxlattice.operators.joins import lookup_from_stream
from rxlattice.operators.substring_join import join_contained
from rxlattice.plans.article_store import ArticleStore
from rxlattice.queries import duckdb_sql
from rxlattice.queries.inputs import Inputs
from rxlattice.schemas import TABLE_SCHEMAS
from rxlattice.streaming import articles, mentions, sales
from rxlattice.streaming.jobs import start_aggregate_upsert, read_stream, replay
from tests.awkward_tables import EdgeCaseTableGenerator, write_tables
from tests.support import assert_same_rows, column, connect_duckdb, collect_sorted_rows


class StreamFeeder(Inputs):
    """Writes each table to a streaming source folder, one half at a time."""

    def __init__(self, spark, data_dir, folder):
        super().__init__(spark, data_dir)
        self.folder = folder
        self.output = f"{folder}/output"

    def deliver(self, batch_index):
        for name in TABLE_SCHEMAS:
            table = pq.read_table(f"{self.data_dir}/{name}.parquet")
            (self.folder / name).mkdir(exist_ok=True)
            staging_path = self.folder / name / "_arriving"
            pq.write_table(table[batch_index::2], staging_path)
            staging_path.rename(staging_path.with_name(f"{batch_index}.parquet"))

    def forget_last_batch(self):
        """Delete checkpoint commit markers to simulate a crash between batch write and commit."""
        for marker in (self.folder / "output" / "checkpoint" / "commits").iterdir():
            marker.unlink()

    def stream(self, name):
        return read_stream(
            self.spark, f"{self.folder}/{name}", TABLE_SCHEMAS[name], files_per_batch=1
        )

    def mention_stream(self):
        streams = self.stream("pubmed"), self.stream("clinical_trials")
        return mentions.mention_stream(*streams, self.dictionary())

    def store(self):
        store = ArticleStore(self.spark, self.output)
        if not (self.folder / "output").exists():
            store.initialize(self.articles())
        return store


JOBS = {
    "stream_article_files": lambda feeder: articles.start_file_mentions(
        feeder.stream("pubmed_files"), feeder.dictionary(), feeder.output
    ),
    "stream_distinct_articles": lambda feeder: articles.start_distinct_articles(
        feeder.stream("pubmed"), feeder.output
    ),
    "stream_article_revisions": lambda feeder: articles.start_revisions(
        feeder.stream("pubmed_revisions"), feeder.store(), feeder.output
    ),
    "stream_weekly_drug_mentions": lambda feeder: mentions.start_weekly_counts(
        feeder.mention_stream(), feeder.output
    ),
    "stream_first_journal_mentions": lambda feeder: mentions.start_first_mentions(
        feeder.mention_stream(), feeder.output
    ),
    "stream_top_journals": lambda feeder: mentions.start_top_journals(
        feeder.mention_stream(), feeder.output
    ),
    "stream_trial_follow_up": lambda feeder: mentions.start_trial_follow_up(
        feeder.mention_stream(), feeder.output
    ),
    "stream_daily_sales": lambda feeder: sales.start_daily_sales(
        feeder.stream("transaction_lines"), feeder.output
    ),
    "stream_client_category_sales": lambda feeder: sales.start_client_category_sales(
        feeder.stream("transaction_lines"), feeder.products(), feeder.output
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), EdgeCaseTableGenerator(11).tables()
    )


@pytest.fixture(scope="module")
def resumed(spark, tables, tmp_path_factory):
    """Run the jobs concurrently and yield a future for each job's output folder and final rows."""

    def run_with_restart(start_job, feeder):
        feeder.deliver(0)
        start_job(feeder).finish()
        feeder.forget_last_batch()
        feeder.deliver(1)
        job = start_job(feeder)
        result = job.finish().collect()
        assert [progress["batchId"] for progress in job.query.recentProgress] == [0, 1]
        state_operators = job.query.lastProgress["stateOperators"]
        assert all(
            "rocksdbGetCount" in operator["customMetrics"]
            for operator in state_operators
        )
        return feeder.output, result

    with ThreadPoolExecutor(5, initializer=spark.builder.getOrCreate) as pool:
        yield {
            name: pool.submit(
                run_with_restart,
                start_job,
                StreamFeeder(spark, tables, tmp_path_factory.mktemp(name)),
            )
            for name, start_job in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_without_data_loss_or_duplicates(resumed, tables, name):
    _, result = resumed[name].result()
    assert_same_rows(
        result, connect_duckdb(tables).execute(duckdb_sql(name)).fetchall()
    )


def test_unreadable_files_are_quarantined_once(spark, resumed, tables):
    output, _ = resumed["stream_article_files"].result()
    report_sql = duckdb_sql("file_load_report")
    rejected_sql = f"SELECT file_no, status FROM ({report_sql}) WHERE status <> 'ok'"
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "file_no", "status"
    )
    assert quarantined == sorted(
        connect_duckdb(tables).execute(rejected_sql).fetchall()
    )


def test_replay_splits_table_into_micro_batches(spark, tables, tmp_path):
    lines = Inputs(spark, tables).lines()
    job = sales.start_daily_sales(
        replay(lines, f"{tmp_path}/in", "received_at"), f"{tmp_path}/out"
    )
    job.finish()
    batch_sizes = [progress["numInputRows"] for progress in job.query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == lines.count()


def test_processing_time_trigger_updates_result_as_data_arrives(
    spark, tables, tmp_path
):
    feeder = StreamFeeder(spark, tables, tmp_path)
    feeder.deliver(0)
    lines = feeder.stream("transaction_lines")
    job = sales.start_daily_sales(lines, feeder.output, every="100 milliseconds")
    try:
        job.query.processAllAvailable()
        n_first_batch = sum(column(job.read(), "n_lines"))
        feeder.deliver(1)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    n_dated = feeder.lines().dropna(subset="date").count()
    assert 0 < n_first_batch < sum(column(job.read(), "n_lines")) == n_dated


def test_stream_joins_terms_and_tables_too_large_to_broadcast(spark, frame, tmp_path):
    texts = frame("key BIGINT, text STRING", [(n % 2, f"a{n}b") for n in range(30)])
    terms = frame("term STRING", [(f"a{n}b",) for n in range(25)])
    stream = replay(texts, f"{tmp_path}/in", "text", n_batches=1)
    odd_rows = lookup_from_stream(
        stream, frame("key BIGINT", [(1,)]), "key", max_broadcast_rows=0
    )
    matches = join_contained(odd_rows, col("text"), terms, "term", max_index_bytes=3000)
    job = start_aggregate_upsert(
        matches.groupBy("term").count(), ["term"], f"{tmp_path}/out"
    )
    assert collect_sorted_rows(job.finish()) == sorted(
        (f"a{n}b", 1) for n in range(1, 25, 2)
    )
