import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from rxlattice.llm import queries
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def read_columns(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*arrow_table.select(columns).to_pydict().values()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["repeated_passages", "nearest_vectors", "near_duplicates"]
)
def test_query_matches_duckdb(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.duckdb_sql(name)).fetchall()
    assert_same_rows(getattr(queries, name)(spark, data_dir).collect(), expected)


def test_classifier_keeps_good_non_toxic_documents(spark, data_dir):
    predictions = dict(
        collect_sorted_rows(queries.quality_scores(spark, data_dir), "doc_id", "kept")
    )
    labels = read_columns(data_dir, "labels", "doc_id", "quality", "toxic")
    n_correct = sum(
        predictions[doc_id] == (is_good and not is_toxic)
        for doc_id, is_good, is_toxic in labels
    )
    assert n_correct >= 0.98 * len(labels)


def test_quality_rules_match_labels(spark, data_dir):
    predictions = dict(
        collect_sorted_rows(queries.quality_rules(spark, data_dir), "doc_id", "kept")
    )
    labels = read_columns(data_dir, "labels", "doc_id", "quality")
    assert sum(
        predictions[doc_id] == is_good for doc_id, is_good in labels
    ) >= 0.95 * len(labels)


def test_language_model_outperforms_word_count_baseline_on_held_out_text(
    spark, data_dir
):
    held_out = (
        queries.language_model_scores(spark, data_dir).where("held_out").collect()
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 0


def test_piece_digests_match_sentencepiece(spark, data_dir, piece_model):
    processor = SentencePieceProcessor(model_proto=piece_model)
    expected = []
    for doc_id, text in read_columns(data_dir, "documents", "doc_id", "text"):
        ids = processor.encode(text)
        digests = sha256(",".join(map(str, ids))), sha256(processor.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_same_rows(queries.piece_round_trip(spark, data_dir).collect(), expected)


def test_personal_data_report(spark, frame, tmp_path):
    # The addresses and the secret are synthetic.
    docs_df = frame(
        "doc_id BIGINT, text STRING", [(1, "192.0.2.1 token=abc123 a@b.cd"), (2, None)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256("ip:0:9,email:23:29"),
            "ip:0:9,secret:16:22,email:23:29",
        ),
        (2, 0, 0, 0, 0, sha256(""), ""),
    ]


def test_source_mix_is_within_tolerance_of_targets(spark, data_dir):
    mix_pdf = queries.source_mix(spark, data_dir).toPandas()
    by_source = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        (by_source["taken"] - by_source["target"]).abs() <= by_source["size"] / 2 + 1
    ).all()
    assert by_source["target"].sum() == pytest.approx(mix_pdf["size"].sum())
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()


def test_page_texts_contain_no_markup(spark, data_dir):
    texts = [row.text for row in queries.page_texts(spark, data_dir).collect()]
    assert len(texts) == len(read_columns(data_dir, "pages", "page_id"))
    assert all(text and "</" not in text for text in texts)
