"""Tests that hot keys (word, product, id, title) spread across tasks without AQE or auto-broadcast."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rxlattice.analytics import quality
from rxlattice.models import recommendation, title_groups
from rxlattice.operators import similarity_join
from rxlattice.operators.joins import join_salted, lookup_salted
from tests.support import RESOLVED_DICTIONARY_SCHEMA, collect_sorted_rows


@pytest.fixture(autouse=True)
def plain_session(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def tasks_by_key(monkeypatch):
    """Record, per join key column, the maximum number of tasks spanned by a single key value."""
    max_tasks = {}

    def join_salted_spy(left, right, key, how="inner"):
        joined_df = join_salted(left, right, key, how)
        key_partitions = (
            joined_df.select(key, spark_partition_id()).distinct().collect()
        )
        max_tasks[key] = max(
            [
                max_tasks.get(key, 0),
                *Counter(str(row[0]) for row in key_partitions).values(),
            ]
        )
        return joined_df

    for module in (quality, recommendation, title_groups, similarity_join):
        monkeypatch.setattr(module, "join_salted", join_salted_spy)
    return max_tasks


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(4000).selectExpr(
        "if(id < 2000, 0, nullif(id, 3000)) AS key", "id AS a"
    )
    right_df = spark.range(5000).selectExpr("if(id > 3500, 2222, id) AS key", "id AS b")
    assert collect_sorted_rows(
        join_salted(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize(("n_counted", "is_spread"), [(1500, True), (0, False)])
def test_key_frequency_sample_affects_partitioning_but_not_result(
    spark, n_counted, is_spread
):
    left_df = spark.range(4000).selectExpr(
        "if(id < 2000, 0, nullif(id, 3000)) AS key", "id AS a"
    )
    right_df = spark.range(3500).selectExpr("id AS key", "-id AS b")
    key_sample_df = left_df.filter(col("a") < n_counted)
    joined_df = lookup_salted(
        left_df, right_df, "key", "left", census=key_sample_df, deal_by=["a"]
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == 0}) > 4
    ) == is_spread


def test_word_in_nearly_every_title_is_spread_across_tasks(spark, frame, tasks_by_key):
    publications_df = spark.range(3000).selectExpr(
        "'s' source",
        "id line_no",
        "if(id > 0, 'the', 'alpha') title",
        "DATE'2019' received_at",
    )
    dictionary_df = frame(RESOLVED_DICTIONARY_SCHEMA, [("A1", "ALPHA")])
    classified_df = title_groups.classify_titles(
        publications_df, dictionary_df, date(2020, 1, 1)
    )
    assert classified_df.count() == 2999 and tasks_by_key["word"] > 4


def test_widely_recommended_product_is_spread_across_tasks(spark, tasks_by_key):
    history_df = spark.range(3000).selectExpr("id AS user", "greatest(id, 5) AS item")
    top_items_df = recommendation.rank_unseen_items(
        history_df, history_df.selectExpr("*", "0D AS score"), k=1
    )
    assert top_items_df.filter("item = 5").count() == 2994
    assert tasks_by_key["place"] > 4 and tasks_by_key["item"] > 4


def test_duplicate_id_is_spread_across_tasks(spark, tasks_by_key):
    publications_df = spark.range(3000).selectExpr(
        "'s' source",
        "id line_no",
        "string(least(id, 9)) id",
        "string(id) title",
        "DATE'2019' date",
    )
    assert (
        quality.group_duplicate_publications(publications_df)
        .filter("group_size = 2991")
        .count()
        == 2991
    )
    assert tasks_by_key["node"] > 4 and tasks_by_key["group"] > 4


def test_duplicate_title_is_spread_across_tasks(spark, tasks_by_key):
    titles_df = spark.range(3000).selectExpr("id", "array('a', 'b') AS words")
    assert (
        similarity_join.jaccard_join(titles_df.limit(1), titles_df, 0.8).count() == 3000
    )
    assert tasks_by_key["right_set"] > 4
