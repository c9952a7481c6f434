import numpy as np
import pyarrow as pa
import pytest

from rxlattice.llm.labels import is_good_and_non_toxic, resolve_labels
from rxlattice.llm.marker_words import learn_markers
from rxlattice.llm.quality_classifier import (
    classify_quality,
    fit_quality_classifier,
    url_levels,
)
from tests.llm.corpus import (
    FULL_LABELS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    insulting,
    junk,
    prose,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "doc_id BIGINT, text STRING, url STRING"


def test_rejects_held_out_junk_and_keeps_clean_text(frame):
    pages = [
        (n, (prose if n % 5 else junk)(n, 40 + n), f"//s{n % 7}.test/")
        for n in range(400)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    pages = frame(PAGES_SCHEMA, pages)
    model = fit_quality_classifier(
        pages, frame(LABELS_SCHEMA, labels), url_levels("url"), "quality", 120
    )
    predictions = collect_sorted_rows(classify_quality(pages, model), "doc_id", "kept")
    assert predictions[200:] == [(n, n % 5 > 0) for n in range(200, 400)]


def test_rejects_held_out_toxic_text_and_keeps_clean_text(frame):
    generators = [prose, prose, prose, junk, insulting]
    pages_df = frame(
        PAGES_SCHEMA,
        [(n, generators[n % 5](n, 40 + 7 * (n % 61)), None) for n in range(600)],
    )
    labels_df = frame(
        FULL_LABELS_SCHEMA, [(n, int(n % 5 != 3), int(n % 5 == 4)) for n in range(300)]
    )
    model = fit_quality_classifier(
        pages_df, labels_df, ["url"], is_good_and_non_toxic()
    )
    predictions = collect_sorted_rows(
        classify_quality(pages_df, model), "doc_id", "kept"
    )
    assert predictions[300:] == [(n, n % 5 < 3) for n in range(300, 600)]


def test_toxic_label_overrides_quality_unless_null(frame):
    labels = [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, None),
        (4, None, 1),
        (5, None, 0),
        (6, 0, None),
    ]
    resolved_df = resolve_labels(
        frame(FULL_LABELS_SCHEMA, labels), is_good_and_non_toxic()
    )
    assert collect_sorted_rows(resolved_df) == [
        (1, True),
        (2, False),
        (3, True),
        (4, False),
        (6, False),
    ]


def test_marker_requires_four_distinct_bad_texts_excluding_scored_text(frame):
    # Made-up words stand in for toxic terms.
    bad_texts = [
        "a glumph",
        "a GLUMPH!",
        "a (glumph) glumph",
        "glumph, a",
        *["a snarb"] * 9,
    ]
    good_texts = [*EDGE_CASE_TEXTS, *(f"a {n}" for n in range(40))]
    labelled_texts = [(text, text in good_texts) for text in bad_texts + good_texts]
    markers = learn_markers(frame("text STRING, good BOOLEAN", labelled_texts), 100)
    texts = pa.array(["left out glumph", "Glumph.glumph a snarb", None, "", "glumphs"])[
        1:
    ]
    assert markers.count(texts).tolist() == [[2, 2, 2], *[[0, 0, 0]] * 3]
    assert markers.count(pa.array(bad_texts[:1]), np.array([False])).tolist() == [
        [0, 1, 1]
    ]


def test_site_quality_determines_prediction_for_identical_texts(
    frame, without_broadcasts
):
    sites = [
        *((f"good{host}.test/{path}", 30, 28) for host in range(4) for path in "ab"),
        *((f"poor{host}.test/{path}", 30, 3) for host in range(4) for path in "ab"),
        ("good0.test/forum", 30, 2),
        ("tiny.test/a", 1, 1),
    ]
    site_labels = [
        (site, int(n < n_good))
        for site, n_pages, n_good in sites
        for n in range(n_pages)
    ]
    text = prose(0, 50)
    pages_df = frame(
        PAGES_SCHEMA,
        [(n, text, f"https://{site}/{n}") for n, (site, _) in enumerate(site_labels)],
    )
    labels_df = frame(
        LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(site_labels)]
    )
    model = fit_quality_classifier(pages_df, labels_df, url_levels("url"))

    test_sites = [
        "WWW.good1.test/a",
        "good1.test/new",
        "tiny.test/a",
        "new.test/a",
        "good0.test/forum",
    ]
    test_df = frame(
        PAGES_SCHEMA,
        [(n, text, f"https://{site}/x") for n, site in enumerate(test_sites)],
    )
    predictions = classify_quality(test_df, model).orderBy("doc_id").collect()
    known, new_path, sparse, unseen, forum = (row.site_quality for row in predictions)
    assert known > new_path > sparse > unseen > 0.2 > forum
    assert unseen == pytest.approx(251 / 511, abs=0.01)
    assert [row.kept for row in predictions] == [True, True, True, False, False]


def test_single_class_model_rejects_only_empty_texts(frame):
    pages_df = frame(
        PAGES_SCHEMA,
        [(1, "a b", None), (2, "###", "not a url"), (3, None, None), (4, " ", "")],
    )
    model = fit_quality_classifier(
        pages_df, frame(LABELS_SCHEMA, [(1, 1)]), url_levels("url")
    )
    predictions = collect_sorted_rows(
        classify_quality(pages_df, model), "doc_id", "kept"
    )
    assert predictions == [(1, True), (2, True), (3, False), (4, False)]
