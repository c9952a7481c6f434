"""Tests for CSV reads and writes, including the handling of existing output."""

import datetime as dt
import random

import pytest

from rxlattice.queries.files import csv_write_modes
from rxlattice.sources.checked_csv import read_checked_csv
from rxlattice.sources.csv_files import read_csv, read_numbered_csv, write_csv
from rxlattice.sources.documents import UnreadableFile, read_records
from rxlattice.sources.tables import read_table
from tests.support import collect_sorted_rows, read_part_files


def test_round_trip_preserves_arbitrary_text(spark, frame, tmp_path):
    rng = random.Random(1)
    fragments = [*'a ,"\\\n\r\t#é\0\ufeff\u2028💊', "\r\n", "NA", '\\"']
    records = [
        (
            n,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 5))) or None
                for _ in range(2)
            ),
        )
        for n in range(3000)
    ]
    write_csv(frame("n INT, a STRING, b STRING", records), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), "n INT")) == records


def test_writes_header_and_escapes_quotes_by_doubling(frame, tmp_path):
    write_csv(
        frame("a STRING, b STRING, c STRING", [('é "x"', " \\", "")]), str(tmp_path)
    )
    assert read_part_files(tmp_path) == 'a,b,c\n"é ""x""", \\,\n'


def test_applies_schema_by_column_name_and_defaults_to_string(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\ufeffcode,n\r\n007,1\r\n\r\n,\r\n", encoding="utf-8"
    )
    df = read_csv(spark, str(tmp_path), "n INT, absent DATE")
    assert collect_sorted_rows(df, "code", "n") == [("007", 1), (None, None)]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,title\n1,x\n")
    (tmp_path / "b.csv").write_text("title,id\ny,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    for name, numbers in {
        "a": range(1, 50),
        "b": range(50, 1500),
        "c": range(1500, 1600),
    }.items():
        (tmp_path / f"{name}.csv").write_text("n\n" + "\n".join(map(str, numbers)))
    numbered_df = read_numbered_csv(spark, str(tmp_path), "n BIGINT")
    assert collect_sorted_rows(numbered_df) == [(n, n) for n in range(1, 1600)]


def test_split_reads_match_whole_file_parsing_and_validation(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng, expected, n_rejected = random.Random(2), [], 0
    fields = [
        "",
        "é",
        '5" disk',
        '"x"y',
        '"a,""\r\n,b"',
        '"\n\n"',
        '"' + "long\n" * 150 + '"',
    ]
    for file_index in range(12):
        lines = [",".join(rng.choices(fields, [9] * 6 + [1], k=2)) for _ in range(25)]
        # Some files are intentionally malformed.
        ending = {3: '1,"open' + "\nx" * 400, 5: '1,"\n",3', 7: "\udcff"}.get(
            file_index, " "
        )
        text = "\r\n".join(["\ufeff" + "\n" * 40 * file_index, "a,b", *lines, ending])
        content = text.encode("utf-8", "surrogateescape")
        (tmp_path / f"{file_index:02}.csv").write_bytes(content)
        try:
            expected += [
                [text or None for _, text in row]
                for row in read_records(content, "csv")
            ]
        except UnreadableFile:
            n_rejected += 1
    df = read_checked_csv(spark, str(tmp_path), skip_errors=True)
    assert collect_sorted_rows(df) == [
        (n, *values) for n, values in enumerate(expected, start=1)
    ]
    assert n_rejected == 3 and df.rdd.getNumPartitions() > 24


def test_preserves_completed_output_and_logs_warning(spark, frame, tmp_path, caplog):
    assert write_csv(frame("a STRING", [("old",)]), str(tmp_path))
    assert not write_csv(frame("a STRING", [("new",)]), str(tmp_path))
    assert "Keeping the existing output" in caplog.text
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [("old",)]


def test_overwrites_partial_output(spark, frame, tmp_path):
    (tmp_path / "part-00000.csv").write_text("a\nhalf\n")
    assert write_csv(frame("a STRING", [("new",)]), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [("new",)]


@pytest.mark.parametrize("overwrite", [False, True])
def test_never_overwrites_directory_with_unrelated_files(frame, tmp_path, overwrite):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(frame("a STRING", [("new",)]), str(tmp_path), overwrite=overwrite)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_write_modes_return_each_article_once_and_unchanged(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = [
        (
            "keep" if received_at < dt.datetime(2020, 1, 1) else "overwrite",
            n,
            *(t or None for t in texts),
        )
        for n, *texts, received_at in read_table(spark, data_dir, "pubmed").collect()
    ]
    assert collect_sorted_rows(csv_write_modes(spark, data_dir)) == sorted(expected)
