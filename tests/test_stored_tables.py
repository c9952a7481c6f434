"""Tests for KeyedTable and the article and mention stores built on it."""

from datetime import datetime

import pytest
from pyspark.sql.functions import isnull

from rxlattice.operators.mentions import find_mentions
from rxlattice.operators.revisions import version_history
from rxlattice.plans import mention_store
from rxlattice.plans.article_store import ArticleStore
from rxlattice.schemas import TABLE_SCHEMAS
from rxlattice.sources import filesystem
from rxlattice.sources.keyed_table import KeyedTable
from tests.support import (
    PUBLICATIONS_SCHEMA,
    RESOLVED_DICTIONARY_SCHEMA,
    snapshot_files,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "key INT, value STRING"
REVISIONS_SCHEMA = TABLE_SCHEMAS["pubmed_revisions"]


def make_article(line_no, article_id, title):
    return ("pubmed", line_no, article_id, title, None, "J")


def make_revision(revision_no, day, article_id, title=None, change="upsert"):
    return (revision_no, change, article_id, title, None, "J", datetime(2020, 1, day))


@pytest.fixture
def store(spark, frame, tmp_path):
    articles = [
        make_article(1, "a", "stale"),
        make_article(2, "a", "alpha"),
        make_article(3, "b", "alpha beta"),
    ]
    store = ArticleStore(spark, f"{tmp_path}/store")
    store.initialize(
        frame(PUBLICATIONS_SCHEMA, [*articles, make_article(4, "c", "beta")])
    )
    return store


def test_compaction_preserves_upserts_and_deletes(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_change_sets=3
    )
    assert collect_sorted_rows(table.read()) == []
    table.replace(frame(KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]))
    table.upsert(frame(KEY_VALUE_SCHEMA, [(None, "d"), (3, "e")]), label="first")
    table.upsert(
        frame(KEY_VALUE_SCHEMA, [(1, None), (3, None), (2, "f")]),
        delete_where=isnull("value"),
    )
    assert collect_sorted_rows(table.read()) == [(2, "f"), (None, "d")]

    table.upsert(frame(KEY_VALUE_SCHEMA, [(1, "g")]))
    assert len(list(tmp_path.glob("*.snapshot"))) == 2
    assert collect_sorted_rows(table.read()) == [(1, "g"), (2, "f"), (None, "d")]
    assert collect_sorted_rows(table.read(as_of="first")) == [
        (1, "a"),
        (2, "b"),
        (3, "e"),
        (None, "d"),
    ]


def test_small_changes_read_and_compact_only_affected_bucket(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_change_sets=2, n_buckets=8
    )
    table.replace(frame(KEY_VALUE_SCHEMA, [(key, "old") for key in range(400)]))
    files_before = set(table.read().inputFiles())
    for value in ("newer", "newest"):
        table.upsert(frame(KEY_VALUE_SCHEMA, [(7, value)]))
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )

    reopened = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    bucket_rows = collect_sorted_rows(reopened.read_around(frame("key BIGINT", [(7,)])))
    assert (
        (7, "newest") in bucket_rows
        and len(bucket_rows) < 100
        and reopened.read().count() == 400
    )


def test_directory_listings_do_not_grow_with_write_history(
    spark, frame, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for load_no in range(7):
        table.replace(
            frame(KEY_VALUE_SCHEMA, [(load_no, "a")]), label=f"load-{load_no}"
        )
        assert collect_sorted_rows(table.read()) == [(load_no, "a")]

    def list_names_with_size_check(spark, folder, list_names=filesystem.list_names):
        assert len(names := list_names(spark, folder)) <= 2
        return names

    monkeypatch.setattr(filesystem, "list_names", list_names_with_size_check)
    table.upsert(frame(KEY_VALUE_SCHEMA, [(6, "b")]), label="last")
    assert table.has("load-0") and collect_sorted_rows(table.read()) == [(6, "b")]


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(frame(KEY_VALUE_SCHEMA, [(1, "a")]))
    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS key", "raise_error('stop') AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, label="load")
    assert collect_sorted_rows(table.read()) == [(1, "a")] and not table.has("load")
    table.upsert(frame(KEY_VALUE_SCHEMA, [(1, "b")]), label="load")
    assert collect_sorted_rows(table.read()) == [(1, "b")] and table.has("load")


def test_merge_keeps_latest_revision_with_out_of_order_and_duplicate_input(
    frame, store
):
    later = [
        make_revision(1, 9, "a", change="delete"),
        make_revision(5, 9, "b", " new "),
        make_revision(6, 9, "c"),
    ]
    earlier = [
        make_revision(2, 8, "a", "back"),
        make_revision(4, 9, "b", change="delete"),
    ]
    earlier += [
        make_revision(7, 1, "d", "added"),
        make_revision(8, 1, "NA", "x"),
        make_revision(9, 1, "c", "x", "?"),
    ]
    for revisions in (later, earlier, later + earlier + later):
        store.merge(frame(REVISIONS_SCHEMA, revisions))
    current = collect_sorted_rows(store.current(), "id", "title", "revision_no")
    assert current == [("b", "new", 5), ("c", "beta", None), ("d", "added", 7)]
    rejected = collect_sorted_rows(store.quarantine.read(), "revision_no", "reason")
    assert rejected == [(6, "no_title"), (8, "no_id"), (9, "unknown_change_type")]


@pytest.mark.usefixtures("many_partitions")
def test_version_history_for_id_spanning_many_partitions(frame):
    titles = ["start"] * 150 + ["other"] * 150 + [None] * 150 + ["other", "last"]
    revisions = [
        make_revision(n, 1 + n // 150, "a", title, "upsert" if title else "delete")
        for n, title in enumerate(titles)
    ]
    history = version_history(
        frame(PUBLICATIONS_SCHEMA, [make_article(1, "a", "start")]),
        frame(REVISIONS_SCHEMA, revisions * 2),
    )
    jan_2, jan_3, jan_4 = (datetime(2020, 1, day) for day in (2, 3, 4))
    assert collect_sorted_rows(
        history, "version_no", "title", "valid_from", "valid_to"
    ) == [
        (1, "start", None, jan_2),
        (2, "other", jan_2, jan_3),
        (3, "other", jan_4, jan_4),
        (4, "last", jan_4, None),
    ]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, frame, store, tmp_path):
    dictionary = frame(RESOLVED_DICTIONARY_SCHEMA, [("A", "ALPHA"), ("B", "BETA")])
    edges = mention_store.article_edge_table(spark, f"{tmp_path}/edges")
    edges.replace(find_mentions(store.current(), dictionary))
    revisions = frame(
        REVISIONS_SCHEMA,
        [make_revision(1, 1, "a", "beta"), make_revision(2, 1, "b", "alpha only")],
    )
    store.merge(revisions)

    changes = mention_store.refresh_revised_articles(
        edges, store.current(), revisions, dictionary
    )
    assert collect_sorted_rows(changes, "atccode", "id", "change", "title") == [
        ("A", "a", "removed", "alpha"),
        ("A", "b", "updated", "alpha only"),
        ("B", "a", "added", "beta"),
        ("B", "b", "removed", "alpha beta"),
    ]
    stored_edges = edges.read()
    files_before = snapshot_files(edges.path)
    assert collect_sorted_rows(stored_edges) == collect_sorted_rows(
        find_mentions(store.current(), dictionary), *stored_edges.columns
    )
    rerun_changes = mention_store.refresh_revised_articles(
        edges, store.current(), revisions, dictionary
    )
    assert rerun_changes.isEmpty()
    assert snapshot_files(edges.path) == files_before


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, frame, tmp_path):
    publications = frame(
        PUBLICATIONS_SCHEMA,
        [make_article(1, "a", "alpha"), make_article(2, "b", "alpha beta")],
    )
    old_dictionary = frame(
        RESOLVED_DICTIONARY_SCHEMA, [("A", "ALPHA"), ("B", "BETA"), ("C", "BETA")]
    )
    new_dictionary = frame(
        RESOLVED_DICTIONARY_SCHEMA,
        [("A", "alpha"), ("B", None), ("C", "ALPHA"), ("D", "BETA")],
    )
    table = mention_store.mention_table(spark, str(tmp_path))
    table.replace(find_mentions(publications, old_dictionary))

    changes = mention_store.backfill_dictionary(
        table, publications, old_dictionary, new_dictionary
    )
    expected = [("B", 2, "removed"), ("C", 1, "added"), ("D", 2, "added")]
    assert collect_sorted_rows(changes, "atccode", "line_no", "change") == expected
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        find_mentions(publications, new_dictionary), *table.read().columns
    )
    assert mention_store.backfill_dictionary(
        table, publications, old_dictionary, new_dictionary
    ).isEmpty()
