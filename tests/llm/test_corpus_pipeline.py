from pyspark.sql.functions import asc_nulls_last, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rxlattice.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    FULL_LABELS_SCHEMA,
    replace_random_words,
    insulting,
    junk,
    prose,
)

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_produces_expected_output(spark, frame, tmp_path, piece_model):
    texts = {n: (prose if n < 60 else junk)(n, 40 + 30 * (n % 11)) for n in range(90)}
    texts |= {
        90: texts[0],
        91: replace_random_words(texts[1], 0, 1),
        92: None,
        93: "",
        None: prose(94, 20_000),
    }
    texts |= {n: insulting(n, 40 + 30 * (n % 11)) for n in range(100, 140)}
    # The email address is synthetic.
    texts[2] += " someone@example.org"
    records = [
        (n, text, None, "rare" if n in (2, 3) else None, None)
        for n, text in texts.items()
    ]
    docs = frame(CORPUS_SCHEMA, [*records, records[5]])
    docs = docs.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    labelled_ids = [*range(0, 90, 2), *range(100, 140, 2)]
    labels = frame(
        FULL_LABELS_SCHEMA,
        [(n, int(not 60 <= n < 90), int(n >= 100)) for n in labelled_ids],
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append(docs.orderBy(asc_nulls_last("doc_id")).collect())
    filtered, deduplicated, redacted, mixed, encoded = outputs

    assert [row.doc_id for row in filtered] == [*sorted([*range(60), 5, 90, 91]), None]
    assert [row.doc_id for row in deduplicated] == [*range(60), None]
    changed = [
        (row.text, row.n_chars) for row in redacted if row.text != texts[row.doc_id]
    ]
    assert changed == [(f"{prose(2, 100)} [EMAIL]", len(prose(2, 100)) + 8)]
    assert [row.doc_id for row in mixed if row.source] == [2, 2, 2, 3, 3, 3]
    tokenizer = SentencePieceProcessor(model_proto=piece_model)
    assert [tokenizer.decode(row.ids) for row in encoded] == [row.text for row in mixed]


def test_empty_tables(spark, frame, tmp_path):
    frame(CORPUS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(FULL_LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
        == []
    )
