"""End-to-end flow tests on synthetic raw files with typical data quality issues."""

import dataclasses
import json
import logging

import pytest

from rxlattice import cli
from rxlattice.plans import flow
from rxlattice.plans.flow import FlowInputs, run_flow
from rxlattice.plans.graph_job import run_graph_job
from rxlattice.sources.merging import Source
from tests.support import (
    expected_id,
    snapshot_files,
    collect_sorted_rows,
    read_part_files,
)

RAW_FILES = {
    "drugs.csv": "atccode,drug\nK01,OLDNAME\n0042,ETOLAN\nA07,UNSEEN\nK01,VELOZUMAB",
    "trials.csv": (
        "id,scientific_title,date,journal\n"
        'T1,"Velozumab™ or \\xc3\\xb1 rest","1 January 2020","Hôpital\\xc3\\x28"\n'
        'T2,"  ","1 January 2020",Acta\n'
        'T3,Etolan drip,25/05/2020,""\n'
    ),
    "articles.csv": (
        "id,title,date,journal\n"
        '2,"Metolan, velozumab and more velozumab",02/01/2019,Acta\n'
        "1,Etolan at night,2018-01-01,Zeta\n\t"
    ),
    "articles.json": json.dumps(
        [
            {"id": 9, "title": "No drug", "date": "01/01/2020", "journal": "Acta"},
            {
                "id": "",
                "title": "VELOZUMAB",
                "date": "01/03/2020",
                "journal": "Zeta",
                "pages": 3,
            },
        ],
        indent=2,
    ),
}

ARTICLE_WITH_BOTH_DRUGS = [
    "2",
    "Metolan, velozumab and more velozumab",
    "2019-02-01",
    "Acta",
]
ARTICLE_WITH_GENERATED_ID = [
    expected_id("2020-01-03", "Zeta", "VELOZUMAB"),
    "VELOZUMAB",
    "2020-01-03",
    "Zeta",
]
EXPECTED_GRAPH = [
    (
        "K01",
        [ARTICLE_WITH_BOTH_DRUGS, ARTICLE_WITH_GENERATED_ID],
        [["T1", "Velozumab™ or rest", "2020-01-01", "Hôpital"]],
    ),
    (
        "0042",
        [ARTICLE_WITH_BOTH_DRUGS, ["1", "Etolan at night", "2018-01-01", "Zeta"]],
        [],
    ),
    ("A07", [], []),
]


@pytest.fixture
def inputs(tmp_path):
    for name, text in RAW_FILES.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    articles = [
        Source(fmt, f"{tmp_path}/articles.{fmt}", fmt) for fmt in ("csv", "json")
    ]
    return FlowInputs(f"{tmp_path}/drugs.csv", f"{tmp_path}/trials.csv", articles)


def read_graph_records(path):
    return [
        (
            code,
            *(
                [list(e.values()) for e in part[key]]
                for key in ("pubmed", "clinical_trials")
            ),
        )
        for line in read_part_files(path).splitlines()
        for code, part in json.loads(line).items()
    ]


def test_cli_builds_and_queries_graph(spark, inputs, tmp_path):
    sources = [f"{source.file_format}={source.path}" for source in inputs.articles]
    input_args = [
        "--drugs",
        inputs.drugs,
        "--trials",
        inputs.trials,
        "--articles",
        *sources,
    ]
    cli.main(["flow", *input_args, "--output", f"{tmp_path}/out"])
    graph_path = f"{tmp_path}/out/{flow.GRAPH}"
    assert read_graph_records(graph_path) == EXPECTED_GRAPH
    assert [path.name for path in (tmp_path / "out").iterdir()] == [flow.GRAPH]

    cli.main(["top-journal", "--graph", graph_path, "--output", f"{tmp_path}/top"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/top")) == [
        ("Acta", 2, 2)
    ]


def test_cli_runs_individual_stages_with_regex_matching(spark, inputs, tmp_path):
    (tmp_path / "drugs.csv").write_text(
        "atccode,drug\nK01,VELO.UMAB\n0042,ETOLAN|ZZ\nA07,(UNSEEN"
    )
    sources = [f"{source.file_format}={source.path}" for source in inputs.articles]
    merged_path, articles_path, trials_path, graph_path = (
        f"{tmp_path}/{name}" for name in "matg"
    )
    cli.main(["merge", "--sources", *sources, "--output", merged_path])
    paths_by_title_col = {
        "title": (merged_path, articles_path),
        "scientific_title": (inputs.trials, trials_path),
    }
    for title_col, (raw_path, cleaned_path) in paths_by_title_col.items():
        column_args = [
            "--text",
            title_col,
            "journal",
            "--required",
            title_col,
            "journal",
            "--dates",
            "date",
        ]
        column_args += ["--id-from", "date", "journal", title_col]
        path_args = ["--source", raw_path, "--output", cleaned_path]
        cli.main(
            ["clean", *path_args, *column_args, "--rename", "scientific_title=title"]
        )
    path_args = [
        "--drugs",
        inputs.drugs,
        "--articles",
        articles_path,
        "--trials",
        trials_path,
    ]
    cli.main(["graph", *path_args, "--matching", "regex", "--output", graph_path])
    assert read_graph_records(graph_path) == EXPECTED_GRAPH


def test_flow_applies_date_options_and_skips_malformed_source(spark, inputs, tmp_path):
    (tmp_path / "damaged.csv").write_text(
        'id,title,date,journal\n7,Etolan,1/1/2020,J\n8,"Etolan'
    )
    sources = [f"csv={tmp_path}/damaged.csv", f"csv={inputs.articles[0].path}"]
    input_args = [
        "--drugs",
        inputs.drugs,
        "--trials",
        inputs.trials,
        "--articles",
        *sources,
    ]
    cli.main(["flow", *input_args, "--day-first", "--output", f"{tmp_path}/out"])
    _, articles, _ = read_graph_records(f"{tmp_path}/out/{flow.GRAPH}")[1]
    assert [date for _, _, date, _ in articles] == ["2019-01-02", "2018-01-01"]


@pytest.mark.parametrize("destination", ["drugs.csv", "sub/../drugs.csv/", "link", "."])
def test_graph_job_does_not_overwrite_inputs(spark, inputs, tmp_path, destination):
    (tmp_path / "link").symlink_to(inputs.trials)
    snapshot = snapshot_files(tmp_path)
    input_paths = (f"{tmp_path}/dr*.csv", inputs.trials, inputs.trials)
    with pytest.raises(ValueError, match="both an input and the output"):
        run_graph_job(spark, *input_paths, f"file://{tmp_path}/{destination}")
    assert snapshot_files(tmp_path) == snapshot


@pytest.mark.parametrize("write_stages", [False, True])
def test_flow_rejects_input_inside_output_directory(
    spark, inputs, tmp_path, write_stages
):
    overlapping_inputs = dataclasses.replace(
        inputs, drugs=f"{tmp_path}/{flow.GRAPH}/part-0.csv"
    )
    with pytest.raises(ValueError, match="both an input and the output"):
        run_flow(spark, overlapping_inputs, str(tmp_path), write_stages=write_stages)


def test_failed_run_resumes_after_completed_stages(spark, inputs, tmp_path, caplog):
    output = f"{tmp_path}/out"
    (tmp_path / "broken.csv").write_text(
        "line_no,id,title,date,journal\nnot a number,1,t,d,j\n"
    )
    invalid_inputs = dataclasses.replace(
        inputs, articles=[Source("b", f"{tmp_path}/broken.csv", "csv")]
    )
    with pytest.raises(Exception, match="not a number"):
        run_flow(spark, invalid_inputs, output, write_stages=True)
    assert (tmp_path / "out" / flow.MERGED_ARTICLES).exists()
    trials_snapshot = snapshot_files(f"{output}/{flow.CLEANED_TRIALS}")

    (tmp_path / "trials.csv").write_text(
        "id,scientific_title,date,journal\nT9,Etolan,1/1/2020,J\n"
    )
    with caplog.at_level(logging.INFO, "rxlattice"):
        assert (
            read_graph_records(run_flow(spark, inputs, output, write_stages=True))
            == EXPECTED_GRAPH
        )
    assert snapshot_files(f"{output}/{flow.CLEANED_TRIALS}") == trials_snapshot
    assert (
        "cleaned_trials was kept" in caplog.text
        and "merged_articles ran" in caplog.text
    )

    graph_snapshot = snapshot_files(f"{output}/{flow.GRAPH}")
    assert (
        read_graph_records(run_flow(spark, inputs, output, write_stages=True))
        == EXPECTED_GRAPH
    )
    assert snapshot_files(f"{output}/{flow.GRAPH}") != graph_snapshot
