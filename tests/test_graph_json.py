"""Tests for writing, reading and querying the mention graph."""

import json
import random
from datetime import date

import pytest

from rxlattice.analytics import journals
from rxlattice.operators.graph import build_graph, graph_edges, numbered_mentions
from rxlattice.plans import graph_export, graph_questions
from rxlattice.sources.csv_files import write_csv
from rxlattice.sources.graph_json import read_graph, write_graph
from tests.support import MENTIONS_SCHEMA, collect_sorted_rows, read_part_files

CODES_SCHEMA = "atccode STRING, drug_position BIGINT"


def entries(*specs):
    """Build graph entries from two-character specs, e.g. ``"1X"`` for id 1 in journal X."""
    return [
        {"id": entry_id, "title": "t", "date": "2020-01-01", "journal": journal}
        for entry_id, journal in specs
    ]


@pytest.fixture
def stored(tmp_path):
    def write_graph_file(graph):
        path = tmp_path / "my graph.json"
        path.write_text(json.dumps(graph, indent=2))
        return str(path)

    return write_graph_file


def test_writes_graph_as_json_lines(frame, tmp_path):
    mentions = [
        ("007", "pubmed", 9, "02", "Hôpital™", date(2019, 3, 4), "J"),
        ("007", "pubmed", 2, "1", "t", None, "J"),
    ]
    graph = build_graph(
        frame(MENTIONS_SCHEMA, mentions), frame(CODES_SCHEMA, [("007", 80), ("Z", 3)])
    )
    write_graph(graph, str(tmp_path))
    expected_entries = [
        {"id": "1", "title": "t", "date": None, "journal": "J"},
        {"id": "02", "title": "Hôpital™", "date": "2019-03-04", "journal": "J"},
    ]
    assert "Hôpital™" in read_part_files(tmp_path)
    assert [json.loads(line) for line in read_part_files(tmp_path).splitlines()] == [
        {"Z": {"drug_position": 1, "offset": 0, "pubmed": [], "clinical_trials": []}},
        {
            "007": {
                "drug_position": 2,
                "offset": 0,
                "pubmed": expected_entries,
                "clinical_trials": [],
            }
        },
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [25, 5])
def test_skewed_drug_is_split_into_parts_and_read_back_in_order(
    spark, frame, tmp_path, size
):
    lines = [("pubmed", n) for n in range(250)] + [
        ("clinical_trials", n) for n in range(250, 290)
    ]
    mentions = [("A", source, n * 2**40, str(n), "t", None, "J") for source, n in lines]
    random.Random(1).shuffle(mentions)
    graph = build_graph(
        frame(MENTIONS_SCHEMA, mentions),
        frame(CODES_SCHEMA, [("A", 1)]),
        entries_per_part=size,
    )
    write_graph(graph, str(tmp_path), compact=True)
    parts = [json.loads(line)["A"] for line in read_part_files(tmp_path).splitlines()]
    # A long list spans eight range slices, each of which may end with a partially filled part.
    part_sizes = [len(part["pubmed"]) for part in parts if "pubmed" in part]
    assert max(part_sizes) == size and len(part_sizes) <= 250 / size + 8 * (size == 5)
    loaded_graph = read_graph(spark, str(tmp_path))
    assert collect_sorted_rows(numbered_mentions(loaded_graph), "mention_no", "id") == [
        (n + 1, str(n)) for n in range(290)
    ]
    assert graph_edges(loaded_graph, keep_empty_lists=True).count() == 290


@pytest.mark.parametrize("name", ["target", "target/part-00000.csv"])
@pytest.mark.parametrize("content", ["my notes", '{"settings": {"colour": 1}}'])
def test_write_graph_only_overwrites_graph_files(spark, frame, tmp_path, name, content):
    graph = build_graph(frame(MENTIONS_SCHEMA, []), frame(CODES_SCHEMA, [("A", 1)]))
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text(content)
    with pytest.raises(FileExistsError, match="other than a graph"):
        write_graph(graph, f"{tmp_path}/target")
    assert (tmp_path / name).read_text() == content

    (tmp_path / name).write_text(json.dumps({"B": {}, "C": {"pubmed": []}}, indent=2))
    write_graph(graph, f"{tmp_path}/target")
    assert collect_sorted_rows(read_graph(spark, f"{tmp_path}/target"), "atccode") == [
        ("A",)
    ]


def test_external_json_and_json_lines_are_numbered_in_file_order(spark, tmp_path):
    document = {"Z": {"pubmed": entries("1X", "2X")}, "007": {}}
    lines = [
        {"B": {"clinical_trials": entries("3X")}},
        {"Z": {"pubmed": entries("4X")}},
    ]
    (tmp_path / "a.json").write_text(json.dumps(document, indent=0))
    (tmp_path / "b.json").write_text("\n\n".join(map(json.dumps, lines)))
    edges_df = graph_edges(read_graph(spark, str(tmp_path)))
    assert collect_sorted_rows(
        edges_df, "drug_position", "atccode", "source", "position", "id"
    ) == [
        (1, "Z", "pubmed", 1, "1"),
        (1, "Z", "pubmed", 2, "2"),
        (1, "Z", "pubmed", 3, "4"),
        (3, "B", "clinical_trials", 1, "3"),
    ]


def test_truncated_graph_file_raises(spark, tmp_path):
    (tmp_path / "graph.json").write_text('{"A": {"pubmed": [')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_graph(spark, str(tmp_path)).collect()


def test_top_journal_counts_drugs_not_mentions(spark, stored):
    path = stored(
        {
            "A": {"pubmed": entries("1W", "2W", "3W", "4Y", "5X")},
            "B": {"pubmed": entries("6Y"), "clinical_trials": entries("7X")},
        }
    )
    assert collect_sorted_rows(graph_questions.top_journal(spark, path)) == [
        ("X", 2, 2)
    ]


@pytest.mark.parametrize(
    "trials, expected",
    [(["2Y", "2Y"], ("Z", 2, "Y", 2)), (["2Y", "3Y"], ("Z", 2, "X", 1))],
)
def test_most_covered_drug_journal_counts_identical_mentions_and_breaks_ties_by_order(
    spark, stored, trials, expected
):
    first_drug = {"clinical_trials": entries(*trials), "pubmed": entries("9X")}
    path = stored({"Z": first_drug, "A": {"pubmed": entries("4V", "5W")}})
    assert collect_sorted_rows(graph_questions.widest_drug_journal(spark, path)) == [
        expected
    ]


def test_related_drugs_for_single_target(spark, stored):
    path = stored(
        {
            "A": {"pubmed": entries("1X", "2Y")},
            "B": {"pubmed": entries("3X")},
            "C": {"pubmed": entries("4Y", "5Y"), "clinical_trials": entries("6Z")},
            "D": {"clinical_trials": entries("7X")},
        }
    )
    assert collect_sorted_rows(graph_questions.related_drugs(spark, path, "A")) == [
        ("A", "B", 1),
        ("A", "C", 1),
    ]
    edges_df = graph_edges(read_graph(spark, path))
    assert collect_sorted_rows(
        journals.related_drugs(edges_df, "A", exclude_trial_journals=True)
    ) == [("A", "C", 1)]
    assert collect_sorted_rows(journals.related_drugs(edges_df, "D")) == []
    assert collect_sorted_rows(journals.related_drugs(edges_df, "?")) == []
    assert collect_sorted_rows(journals.shared_journals(edges_df, "C", "A")) == [
        ("C", "A", "Y")
    ]


def test_export_deduplicates_nodes_and_detects_dangling_edges(spark, frame, tmp_path):
    mentions = [
        ("A", "pubmed", n, "1", "t", None, journal) for n, journal in enumerate("XXY")
    ]
    graph_export.export_graph(frame(MENTIONS_SCHEMA, mentions), str(tmp_path))
    nodes = collect_sorted_rows(graph_export.read_nodes(spark, str(tmp_path)))
    assert nodes == [
        ("drug:A", "Drug"),
        ("journal:X", "Journal"),
        ("journal:Y", "Journal"),
        ("pubmed:1", "Publication"),
    ]
    write_csv(
        frame("key STRING, label STRING", nodes[1:]),
        f"{tmp_path}/nodes",
        overwrite=True,
    )
    with pytest.raises(ValueError, match="drug:A"):
        graph_export.validate_export(spark, str(tmp_path))
