"""Tests for the physical plan properties required at scale and for intermediate data storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rxlattice import scratch
from rxlattice.operators.cleaning import clean_table
from rxlattice.operators.joins import (
    lookup_join,
    lookup_from_stream,
    lookup_materialized,
)
from rxlattice.operators.mentions import find_mentions
from rxlattice.queries import cleaning, graph, mentions, sales
from rxlattice.queries.inputs import Inputs
from rxlattice.sources import filesystem
from rxlattice.sources.merging import Source, merge_sources
from rxlattice.sources.tables import table_path
from tests.support import collect_sorted_rows


@pytest.fixture
def plan(spark, data_root, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(query):
        query(spark, f"{data_root}/sf0.001").explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_needs_no_shuffle(plan):
    assert "Exchange" not in plan(cleaning.fill_missing_ids)


def test_matching_uses_hash_join_and_shuffles_only_dictionary(plan):
    plan_text = plan(mentions.drug_mentions)
    publications_plan, _ = plan_text.split("BroadcastExchange")
    assert (
        "BroadcastHashJoin" in publications_plan and "Exchange" not in publications_plan
    )
    assert not any(
        node in plan_text for node in ("NestedLoop", "Cartesian", "Python", "Arrow")
    )


def test_whole_stage_codegen_stays_below_jit_method_size_limit(
    spark, data_root, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    data_dir = f"{data_root}/sf0.001"
    formats = {"pubmed": "parquet", "pubmed_files": "deliveries"}
    sources = [
        Source(name, table_path(data_dir, name), fmt) for name, fmt in formats.items()
    ]
    articles = clean_table(merge_sources(spark, sources, further_columns=False))
    find_mentions(articles, Inputs(spark, data_dir).dictionary()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_reports_prune_unused_columns(plan):
    assert "ReadSchema: struct<title:string,journal:string>" in plan(graph.top_journal)


@pytest.mark.parametrize("query", [sales.daily_sales, sales.client_category_sales])
def test_date_filter_is_pushed_down_to_scan(plan, query):
    assert (
        "GreaterThanOrEqual(date,2019-01-01), LessThanOrEqual(date,2019-12-31)"
        in plan(query)
    )


def test_top_products_are_limited_before_the_shuffle(plan):
    assert "row_number(), 10, Partial" in plan(sales.top_products_per_category)


def test_lookup_join_splits_skewed_partition_when_broadcast_is_disabled(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    joined = lookup_join(facts, facts.groupBy("key").count(), "key").agg(F.sum("id"))
    assert joined.collect()[0][0] == sum(range(100_000))
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salted_lookup_matches_broadcast_lookup(spark):
    facts = spark.range(100, numPartitions=8).selectExpr("id % 7 AS key", "id")
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value")
    salted = lookup_from_stream(
        facts, lookup_df, "key", max_broadcast_rows=1, n_salts=3
    )
    assert (
        collect_sorted_rows(salted)
        == collect_sorted_rows(lookup_from_stream(facts, lookup_df, "key"))
        != []
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with scratch.working_tables() as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        materialized_df = scratch.materialize(temp_df)
    assert not any(filesystem.exists(spark, path) for path in temp_df.inputFiles())
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "row_bytes, join", [(64, "BroadcastHashJoin"), (2**20, "SortMergeJoin")]
)
def test_materialized_table_is_broadcast_only_when_small(
    spark, capsys, row_bytes, join
):
    materialized_df = scratch.materialize(spark.range(100))
    lookup_materialized(
        spark.range(10), materialized_df, "id", row_bytes=row_bytes
    ).explain()
    assert join in capsys.readouterr().out


def test_intermediate_results_are_written_to_checkpoint_folder(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.get_checkpoint_folder(spark).removeprefix("file:") in f for f in files
    )


def test_cluster_requires_explicit_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
