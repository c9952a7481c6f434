"""Tests for spec-driven cleaning and the cleaning job. The raw records are synthetic."""

import dataclasses
from datetime import date

import pytest

from rxlattice.analytics.quality import find_invalid_rows
from rxlattice.operators import cleaning
from rxlattice.operators.cleaning import TRIAL_SPEC, CleaningSpec, clean_table
from rxlattice.plans.ingest import CleaningReport, read_cleaned, run_cleaning_job
from rxlattice.schemas import RAW_ARTICLE_SCHEMA
from tests.support import column, expected_id, snapshot_files, collect_sorted_rows

RAW_TRIALS = r"""id,scientific_title,date,journal
007," Splints, ""soft"" or \xc3\xb1 hard ",1 January 2020,Hôpital™
T2,"  ",junk,Acta
T3,Split record,25/05/2020,""
"",Split record,25/05/2020,Acta \xc3\x28
T5,"Two
lines\",soon,Acta
	"""


@pytest.fixture
def raw_trials(tmp_path):
    (tmp_path / "trials.csv").write_text(RAW_TRIALS, encoding="utf-8")
    return str(tmp_path / "trials.csv")


def test_generates_ids_from_cleaned_content_and_preserves_existing_ids(frame):
    raw_rows = [
        (1, None, " Café ", "3/4/2019", "Acta"),
        (2, "NaN", "Café", "2019-03-04", r"Acta\xc3"),
        (3, "", "Café", "junk", "Acta"),
        (4, " 007", "Café", None, "Acta"),
    ]
    id_with_date = expected_id("2019-03-04", "Acta", "Café")
    ids = column(clean_table(frame(RAW_ARTICLE_SCHEMA, raw_rows)), "id")
    assert ids == [
        id_with_date,
        id_with_date,
        expected_id("nan", "Acta", "Café"),
        " 007",
    ]


def test_generated_id_is_backward_compatible(frame):
    title = (
        "Comparison of pressure BETAMETHASONE release, phonophoresis and dry needling in treatment "
        "of latent myofascial trigger point of upper trapezius ATROPINE muscle."
    )
    raw_rows = [
        (
            1,
            "",
            title,
            "01/03/2020",
            "The journal of maternal-fetal & neonatal medicine",
        )
    ]
    ids = column(clean_table(frame(RAW_ARTICLE_SCHEMA, raw_rows)), "id")
    assert ids == ["1e5361a6-edbe-58a4-bf9a-6a4ad5ffe973"]


def test_parses_free_text_and_day_first_dates(frame):
    raw_df = frame(
        "seen STRING", [("3rd of May '19",), ("3/4/19",), ("Spring 2019",), ("soon",)]
    )
    spec = CleaningSpec(
        date_columns=["seen"], id_column=None, day_first=True, free_text_dates=True
    )
    expected = [date(2019, 5, 3), date(2019, 4, 3), date(2019, 3, 1), None]
    assert column(clean_table(raw_df, spec), "seen") == expected


def test_generated_ids_use_all_content_columns_by_default(frame):
    raw_df = frame(
        "z STRING, id STRING, line_no BIGINT, `a.b` STRING",
        [("last", None, 9, "first")],
    )
    assert column(cleaning.fill_missing_ids(raw_df), "id") == [
        expected_id("first", "last")
    ]


def test_drop_incomplete_drops_only_empty_strings(frame):
    df = frame("a STRING", [("",), (" ",), (None,)])
    assert column(cleaning.drop_incomplete(df, ["a"]), "a") == [" ", None]


def test_renames_columns_simultaneously_and_ignores_unknown_names(frame):
    renamed_df = cleaning.rename_columns(
        frame("a INT, b INT", [(1, 2)]), {"a": "b", "b": "a", "": ""}
    )
    assert renamed_df.first().asDict() == {"b": 1, "a": 2}


@pytest.mark.parametrize("role", ["text_columns", "date_columns", "required_columns"])
def test_missing_column_error_includes_column_name(frame, role):
    with pytest.raises(ValueError, match="abstract"):
        clean_table(frame(RAW_ARTICLE_SCHEMA, []), CleaningSpec(**{role: ["abstract"]}))


def test_invalid_rows_include_raw_values_and_all_rejection_reasons(frame):
    raw_rows = [
        (1, "1", " ", "soon", "NA"),
        (2, "2", " t ", None, "J"),
        (3, None, "t", "1/1/2020", "J"),
    ]
    assert collect_sorted_rows(
        find_invalid_rows(frame(RAW_ARTICLE_SCHEMA, raw_rows))
    ) == [
        (*raw_rows[0], "no_title,no_journal,bad_date"),
        (*raw_rows[1], "bad_date"),
    ]


def test_job_cleans_file_and_reports_unparseable_dates(
    spark, raw_trials, tmp_path, caplog
):
    output_path = str(tmp_path / "cleaned")
    assert run_cleaning_job(
        spark, raw_trials, output_path, TRIAL_SPEC
    ) == CleaningReport(3, 1)
    assert "1 dates" in caplog.text
    generated_id = expected_id("2020-05-25", "Acta ", "Split record")
    assert collect_sorted_rows(
        read_cleaned(spark, output_path), "line_no", "id", "title", "date", "journal"
    ) == [
        (1, "007", 'Splints, "soft" or hard', date(2020, 1, 1), "Hôpital™"),
        (4, generated_id, "Split record", date(2020, 5, 25), "Acta "),
        (5, "T5", "Two\nlines\\", None, "Acta"),
    ]


def test_job_preserves_existing_output_unless_overwrite_is_set(
    spark, raw_trials, tmp_path
):
    output_path = str(tmp_path / "cleaned")
    run_cleaning_job(spark, raw_trials, output_path, TRIAL_SPEC)
    snapshot = snapshot_files(output_path)
    permissive_spec = dataclasses.replace(TRIAL_SPEC, required_columns=())
    assert run_cleaning_job(spark, raw_trials, output_path, permissive_spec) is None
    assert snapshot_files(output_path) == snapshot
    assert (
        run_cleaning_job(
            spark, raw_trials, output_path, permissive_spec, overwrite=True
        ).n_rows
        == 5
    )


def test_job_rejects_input_path_as_output(spark, raw_trials):
    with pytest.raises(ValueError, match="both an input and the output"):
        run_cleaning_job(spark, raw_trials, raw_trials, TRIAL_SPEC, overwrite=True)


def test_job_fails_on_unparseable_date_in_strict_mode(spark, raw_trials, tmp_path):
    strict_spec = dataclasses.replace(TRIAL_SPEC, fail_on_bad_dates=True)
    with pytest.raises(Exception, match="Unreadable date in column date: soon"):
        run_cleaning_job(spark, raw_trials, str(tmp_path / "cleaned"), strict_spec)
    assert not (tmp_path / "cleaned" / "_SUCCESS").exists()
