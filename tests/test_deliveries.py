"""Tests for parsing and merging delivered files. The malformed files are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from rxlattice import cli
from rxlattice.functions.columns import MAX_COLUMNS
from rxlattice.plans.ingest import read_merged, run_merge_job
from rxlattice.sources import deliveries
from rxlattice.sources.documents import UnreadableFile, read_records
from rxlattice.sources.merging import Source, load_source
from tests.support import collect_sorted_rows

FILES_SCHEMA = "file_no BIGINT, file_key STRING, file_format STRING, content BINARY"


@pytest.mark.parametrize(
    "body, expected",
    [
        ("", []),
        ("1,2", [["1", "2"]]),
        ("1,2\r\n\r\n \t\n3\n", [["1", "2"], ["3"]]),
        ('"x,""y""\r\n\n z", b\\\n', [['x,"y"\r\n\n z', " b\\"]]),
        ('5" disk, "q"\n', [['5" disk', ' "q"']]),
        ('" "\n""\n,\n', [[" "], [""], ["", ""]]),
        ("x\ry,\0\u2028\n", [["x\ry", "\0\u2028"]]),
        ('"x"y,z', [["xy", "z"]]),
        pytest.param("x" * 200_000, [["x" * 200_000]], id="long field"),
    ],
)
def test_parses_csv_records(body, expected):
    records = read_records(f"\ufeff\n a,b\n{body}".encode(), "CSV")
    assert records == [list(zip([" a", "b"], values)) for values in expected]


def test_flattens_json_to_strings_with_dotted_names():
    content = rb"""[{"id": 1, "id": 12345678901234567890123, "a": {"b": {"c": true}, "e": {}},
        "a.b.c": "\u00e9", "list": [1, {"k": "v w"}], "none": null, "half": "\ud800"}, {}]"""
    first_record = [
        ("id", "12345678901234567890123"),
        ("a.b.c", "true"),
        ("a.b.c", "é"),
    ]
    first_record += [("list", '[1,{"k":"v w"}]'), ("none", None), ("half", "\ufffd")]
    assert read_records(content, "json") == [first_record, []]


@pytest.mark.parametrize(
    "content, file_format, status",
    [
        (None, "xml", "missing"),
        (b"\xed\xa0\x80", "xml", "bad_encoding"),
        (b"id\n1", " csv", "unknown_format"),
        (b"id\n1", None, "unknown_format"),
        *(
            (text, "csv", "malformed")
            for text in [b"", b" \n", b'id\n"1\n', b'"id', b"id\n1\n2,"]
        ),
        *(
            (text, "json", "malformed")
            for text in [
                b"",
                b"{}",
                b"[1]",
                b"[{},]",
                b"[{}",
                b"[][]",
                b'[{"a":NaN}]',
                b"[" * 9999,
            ]
        ),
    ],
    ids=lambda value: repr(value)[:20],
)
def test_rejects_unreadable_file_with_status(content, file_format, status):
    with pytest.raises(UnreadableFile) as exc_info:
        read_records(content, file_format)
    assert exc_info.value.status == status


def test_preserves_numeric_literals_and_flattens_deep_nesting():
    digits = "9" * 4400
    arrays = "[" * 1100 + '1e999,true,{"a":null,"b":{}}' + "]" * 1100
    objects = '{"k":' * 1100 + "0.10" + "}" * 1100
    content = f'[{{"id": {digits}, "list": {arrays}, "k": {objects}}}]'
    [record] = read_records(content.encode(), "json")
    assert record == [("id", digits), ("list", arrays), (".".join("k" * 1101), "0.10")]


def test_every_extra_key_becomes_a_column(frame):
    extra_fields = {f"key{n:03}": str(n) for n in range(250)}
    content = json.dumps([extra_fields]).encode()
    [row] = deliveries.scan_all_columns(
        frame(FILES_SCHEMA, [(1, "k", "json", content)])
    ).collect()
    assert dict(list(row.asDict().items())[6:]) == extra_fields


def test_merge_fails_when_column_limit_is_exceeded(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps([{n: 1 for n in range(MAX_COLUMNS + 1)}])
    )
    with pytest.raises(OverflowError, match="column names"):
        run_merge_job(
            spark, [Source("a", f"{tmp_path}/a.json", "json")], f"{tmp_path}/merged"
        )


def test_logs_malformed_csv_files_and_merges_valid_files_by_column_name(
    spark, tmp_path, caplog
):
    header = b"id,title,date,journal\n"
    malformed_files = {
        "open.csv": (header + b'1,a,d,j\n2,"b,d,j\n3,c,d,j\n', "ends inside quotes"),
        "wide.csv": (
            header + b"1,Aspirin, pain,1/1/2020,J\n",
            "more than the header's 4",
        ),
        "latin.csv": (header + b"1,caf\xe9,d,j\n", "can't decode"),
        "json.csv": (
            b'[{"id": 1, "title": "t"},\n{"id": 2, "title": "t"}]',
            "names none",
        ),
    }
    valid_files = {
        "a.csv": b'id,title\r\n1,"x\r\ny"\r\n',
        "b.csv": b"title,lang,id\nz,en,2",
    }
    (tmp_path / "in").mkdir()
    for name, content in (
        valid_files | {name: spec[0] for name, spec in malformed_files.items()}
    ).items():
        (tmp_path / "in" / name).write_bytes(content)

    cli.main(
        ["merge", "--sources", f"csv={tmp_path}/in", "--output", f"{tmp_path}/merged"]
    )
    merged_rows = collect_sorted_rows(
        read_merged(spark, f"{tmp_path}/merged"), "origin_no", "id", "title", "lang"
    )
    assert merged_rows == [(1, "1", "x\r\ny", None), (2, "2", "z", "en")]
    for name, (_, reason) in malformed_files.items():
        assert any(name in message and reason in message for message in caplog.messages)


@pytest.mark.parametrize(
    "file_format, error", [("csv", AnalysisException), ("xml", ValueError)]
)
def test_invalid_source_raises_or_is_skipped(
    spark, tmp_path, caplog, file_format, error
):
    source = Source("lost", str(tmp_path / "absent"), file_format)
    with pytest.raises(error):
        load_source(spark, source)
    assert load_source(spark, source, skip_errors=True).isEmpty()
    assert "Skipping source lost" in caplog.text


def test_malformed_file_raises_or_is_skipped(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"id": 1},]')
    (tmp_path / "b.json").write_text('[{"id": 2}]')
    source = Source("folder", str(tmp_path), "json")
    with pytest.raises(ValueError, match="a.json"):
        load_source(spark, source)
    assert collect_sorted_rows(
        load_source(spark, source, skip_errors=True), "origin_no", "id"
    ) == [(2, "2")]


def test_merge_unions_sources_with_different_schemas_in_order(spark, frame, tmp_path):
    file_contents = {
        "z.csv": "title,id,lang\nfirst,NA,en\nsecond,007\n\t",
        "a.json": '[{"id": 9, "meta": {"pages": 3}, "Title": "x"}, {"id": "", "title": " t "}]',
        "cut.json": '[{"id": 1},',
        "ragged.csv": "id\n1\n2,3\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    nested_df = frame(
        "id INT, meta STRUCT<pages: INT, tags: ARRAY<INT>>", [(5, (7, [1, 2]))]
    )
    nested_df.write.parquet(str(tmp_path / "n.parquet"))
    sources = [
        Source(name, str(tmp_path / name), name.split(".")[1].upper())
        for name in [*file_contents, "absent.json", "n.parquet"]
    ]

    assert run_merge_job(spark, sources, str(tmp_path / "merged"))
    assert not run_merge_job(spark, [], str(tmp_path / "merged"))
    merged_df = read_merged(spark, str(tmp_path / "merged"))
    ordered_df = merged_df.orderBy("origin_rank", "origin_no", "record_no").select(
        "origin", "id", "title", "lang", "`meta.pages`", "`meta.tags`", "Title_2"
    )
    assert [tuple(row) for row in ordered_df.collect()] == [
        ("z.csv", None, "first", "en", None, None, None),
        ("z.csv", "007", "second", None, None, None, None),
        ("a.json", "9", None, None, "3", None, "x"),
        ("a.json", None, " t ", None, None, None, None),
        ("n.parquet", "5", None, None, "7", "[1,2]", None),
    ]


def test_merge_propagates_write_failure(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(Exception, match="not a directory|Mkdirs failed"):
        run_merge_job(spark, [], str(tmp_path / "file" / "merged"))
