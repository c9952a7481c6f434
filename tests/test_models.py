"""Model tests covering held-out data, simple baselines and degenerate input."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rxlattice.analytics.clients import get_purchase_lines
from rxlattice.analytics.sales import DateRange, daily_sales
from rxlattice.models.forecast import forecast_daily_sales
from rxlattice.models.product_types import infer_product_types
from rxlattice.models.recommendation import recommend_products, rank_unseen_items
from rxlattice.models.segments import segment_clients
from rxlattice.models.title_groups import classify_titles
from rxlattice.models.topics import title_topics
from rxlattice.queries import predictions
from rxlattice.queries.inputs import START_OF_2020, Inputs
from tests.support import (
    RESOLVED_DICTIONARY_SCHEMA,
    assert_same_rows,
    column,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.01")


def assert_beats_popularity(recommendations, events):
    seen, holdout = defaultdict(set), set()
    for user, item, day in events:
        if day < START_OF_2020:
            seen[user].add(item)
        else:
            holdout.add((user, item))
    popularity = Counter(item for items in seen.values() for item in items)
    ranked = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline = {
        (u, item) for u in seen for item in [i for i in ranked if i not in seen[u]][:10]
    }

    recommended_pairs = {(user, item) for user, _, item, _ in recommendations}
    assert Counter(user for user, _ in recommended_pairs) == Counter(
        user for user, _ in baseline
    )
    assert all(
        item in popularity and item not in seen[user]
        for user, item in recommended_pairs
    )
    assert len(recommended_pairs & holdout) > 1.3 * len(baseline & holdout)


def test_product_recommendations_beat_popularity_baseline(spark, sample):
    events = collect_sorted_rows(
        get_purchase_lines(sample.lines()), "client_id", "prop_id", "date"
    )
    assert_beats_popularity(
        collect_sorted_rows(
            predictions.product_recommendations(spark, sample.data_dir)
        ),
        events,
    )


def test_recommendations_use_every_item_in_large_basket(frame):
    baskets = {0: range(100), **{client: [client] for client in range(1, 100)}}
    lines_df = frame(
        "date DATE, client_id INT, prop_id INT, prod_qty INT, received_at INT",
        [
            (date(2019, 1, 1), client, item, 1, 0)
            for client in baskets
            for item in baskets[client]
        ]
        + [(date(2019, 1, 1), 100 + n, -1 - n // 2, 1, 0) for n in range(300)],
    )
    recommendations = collect_sorted_rows(
        recommend_products(lines_df, START_OF_2020, k=99), "client_id", "prop_id"
    )
    expected = {(client, item) for client in range(1, 100) for item in range(1, 100)}
    assert expected - set(recommendations) == {
        (client, client) for client in range(1, 100)
    }


def test_drug_journal_link_prediction_beats_popularity_baseline(spark, sample):
    events = collect_sorted_rows(
        sample.mentions().select("journal", "atccode", "date").dropna()
    )
    predicted_links = collect_sorted_rows(
        predictions.drug_journal_link_prediction(spark, sample.data_dir)
    )
    assert_beats_popularity(predicted_links, events)


def test_rank_unseen_items_matches_brute_force(frame):
    rng = random.Random(1)
    seen = {user: set(rng.sample(range(40), rng.randint(1, 25))) for user in range(12)}
    seen |= {20: set(range(1200)), 21: set(range(1198))}
    history = [(user, item) for user in seen for item in seen[user]]
    pair_scores = {
        (rng.randrange(12), rng.randrange(60)): rng.random() / 300 for _ in range(80)
    }
    popularity = Counter(item for _, item in history)
    expected = []
    for user, items in seen.items():
        scores = {
            i: n / len(history) + pair_scores.get((user, i), 0)
            for i, n in popularity.items()
        }
        top_items = sorted(set(scores) - items, key=lambda item: (-scores[item], item))[
            :4
        ]
        expected += [
            (user, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]
    scores_df = frame(
        "user INT, item INT, score DOUBLE",
        [(*key, s) for key, s in pair_scores.items()],
    )
    assert_same_rows(
        rank_unseen_items(frame("user INT, item INT", history), scores_df, 4).collect(),
        expected,
    )


def test_predicts_title_groups_for_held_out_titles(spark, sample):
    classified_rows = predictions.title_group_classifier(
        spark, sample.data_dir
    ).collect()
    assert all(row.predicted_group for row in classified_rows)
    is_correct = [
        row.known_group == row.predicted_group
        for row in classified_rows
        if row.known_group
    ]
    assert np.mean(is_correct) > 0.6


def test_drug_names_do_not_leak_into_title_group_features(frame):
    titles = [
        ("alpha rash", 2019),
        ("alpha rash", 2019),
        ("beta cough", 2019),
        ("BETA", 2020),
    ]
    titles += [("cough", 2019), ("alpha beta", 2019)]
    publications_df = frame(
        "source STRING, line_no INT, title STRING, received_at TIMESTAMP_NTZ",
        [
            ("s", n, title, datetime(year, 1, 1))
            for n, (title, year) in enumerate(titles[:3] * 9 + titles)
        ],
    )
    dictionary_df = frame(RESOLVED_DICTIONARY_SCHEMA, [("A1", "ALPHA"), ("B1", "BETA")])
    classified_df = classify_titles(publications_df, dictionary_df, START_OF_2020).drop(
        "source"
    )
    assert collect_sorted_rows(classified_df) == [
        (30, "B", "A"),
        (31, None, "B"),
        (32, None, "A"),
    ]


def with_publications(mentions_df):
    return mentions_df.unionByName(
        mentions_df.drop("atccode"), allowMissingColumns=True
    )


def test_topic_model_recovers_synthetic_topics(frame):
    rng = random.Random(2)
    topic_words = [
        [prefix + letter for letter in "abcdefghij"]
        for prefix in ("heart", "skin", "lung")
    ]
    records = [
        (
            f"D{n % 3}",
            f"J{n % 30}",
            "A study of " + " ".join(rng.sample(topic_words[n % 3], 3)),
        )
        for n in range(900)
    ]
    titles_df = frame(
        "atccode STRING, journal STRING, title STRING",
        [*records, ("D9", "J99", "A study")],
    )
    topic_shares = defaultdict(dict)
    for row in title_topics(
        with_publications(titles_df), n_topics=6, n_top_words=5
    ).collect():
        topic_shares[row.name][row.topic, row.top_words] = row.share

    assert len(topic_shares) == 35
    assert all(
        sum(distribution.values()) == pytest.approx(1)
        for distribution in topic_shares.values()
    )
    for name in [f"D{n}" for n in range(3)] + [f"J{n}" for n in range(30)]:
        _, top_words = max(topic_shares[name], key=topic_shares[name].get)
        assert set(top_words.split(", ")) <= set(topic_words[int(name[1:]) % 3])


def test_topic_model_finds_rare_word_topic_in_large_vocabulary(frame):
    suffixes = [
        "".join(letters) for letters in itertools.product("abcdefghijklm", repeat=3)
    ]
    common_title = " ".join(suffixes)
    rare_title = " ".join(f"rare{suffix}" for suffix in suffixes[:30])
    records = [
        *(("C", f"C{n}", common_title) for n in range(4)),
        ("R", "R1", rare_title),
        ("R", "R2", rare_title),
    ]
    titles_df = frame("atccode STRING, journal STRING, title STRING", records * 3)
    topics_df = title_topics(with_publications(titles_df), n_topics=4).filter(
        "name = 'R1'"
    )
    assert set(topics_df.orderBy(desc("share")).first().top_words.split(", ")) <= set(
        rare_title.split()
    )


def test_segments_converge_with_low_within_cluster_variance(spark, sample):
    clients = np.array(
        collect_sorted_rows(predictions.client_segments(spark, sample.data_dir))
    )
    points = clients[:, 1:3]
    labels = clients[:, 3].astype(int)
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "revenues, n_segments",
    [([None, -5.0, 0.0], 1), ([0.0] * 50 + [100.0, 100.01, 100.02], 4)],
)
def test_segment_count_matches_distinct_feature_vectors(frame, revenues, n_segments):
    report_rows = [(n, revenue, 0.0) for n, revenue in enumerate(revenues)] + [
        (None, 9.0, 9.0)
    ]
    schema = "client_id BIGINT, ventes_meuble DOUBLE, ventes_deco DOUBLE"
    segments = collect_sorted_rows(
        segment_clients(frame(schema, report_rows)), "log_meuble", "segment"
    )
    assert len(segments) == len(revenues)
    assert sorted(segment for _, segment in set(segments)) == list(range(n_segments))


def test_forecast_beats_mean_baseline_without_data_leakage(sample):
    year = DateRange.year(2020)
    lines_df = sample.lines()
    _, actual, forecast = map(
        np.array, zip(*collect_sorted_rows(forecast_daily_sales(lines_df, year)))
    )
    mean_daily_sales = daily_sales(lines_df).agg(F.sum("ventes")).first()[0] / 365
    assert len(actual) == 366
    assert (
        np.abs(actual - forecast).mean()
        < 0.85 * np.abs(actual - mean_daily_sales).mean()
    )
    train_only_forecast_df = forecast_daily_sales(
        lines_df.filter(col("date") < date(2020, 1, 1)), year
    )
    assert [
        row[2] for row in collect_sorted_rows(train_only_forecast_df)
    ] == pytest.approx(forecast, rel=1e-12)


@pytest.mark.parametrize("year", [2016, 2018, 2019])
def test_forecast_extrapolates_constant_sales_from_any_prior_year(spark, year):
    lines_df = (
        DateRange.year(year)
        .calendar(spark)
        .selectExpr("date", "2.50 prod_price", "4 prod_qty")
    )
    forecast = column(forecast_daily_sales(lines_df, DateRange.year(2020)), "forecast")
    assert forecast == pytest.approx([10.0] * 366)


def test_segmentation_logs_non_convergence(frame, caplog):
    report_df = frame(
        "client_id INT, ventes_meuble DOUBLE, ventes_deco DOUBLE", [(1, 1.0, 2.0)]
    )
    segment_clients(report_df, max_iterations=0)
    assert "had not settled" in caplog.text


def test_infers_product_types_without_id_or_label_leakage(sample):
    lines_df = sample.lines()
    products_df = sample.products()
    inferred = collect_sorted_rows(infer_product_types(lines_df, products_df))
    assert (
        np.mean([known == predicted for _, known, predicted in inferred if known]) > 0.8
    )

    negated_ids_df = infer_product_types(
        lines_df.withColumn("prop_id", -col("prop_id")),
        products_df.withColumn("product_id", -col("product_id")),
    )
    assert (
        collect_sorted_rows(
            negated_ids_df, -col("prop_id"), "known_type", "predicted_type"
        )
        == inferred
    )

    product_id = next(
        product_id for product_id, known, _ in inferred if known == "DECO"
    )
    single_label_df = infer_product_types(
        lines_df, products_df.filter(col("product_id") == product_id)
    )
    assert collect_sorted_rows(
        single_label_df.filter("predicted_type <> 'DECO'"), "prop_id"
    ) == [(product_id,)]
