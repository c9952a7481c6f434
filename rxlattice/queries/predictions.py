"""Queries that fit a model. Time-based splits train on pre-2020 data and predict the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlattice.analytics.sales import DateRange, client_category_sales
from rxlattice.models import (
    forecast,
    product_types,
    recommendation,
    segments,
    title_groups,
    topics,
)
from rxlattice.queries.inputs import START_OF_2020, Inputs


def title_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each publication's drug group from its title with drug names removed."""
    inputs = Inputs(spark, data_dir)
    return title_groups.classify_titles(
        inputs.publications(), inputs.dictionary(), START_OF_2020
    )


def drug_journal_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten drugs that each journal is most likely to mention for the first time."""
    return recommendation.predict_journal_drugs(
        Inputs(spark, data_dir).mentions(), START_OF_2020
    )


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from titles, with the topic distribution of each drug and journal."""
    return topics.title_topics(Inputs(spark, data_dir).publications_and_mentions())


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four segments by their 2019 furniture and decoration revenue."""
    inputs = Inputs(spark, data_dir)
    return segments.segment_clients(
        client_category_sales(inputs.lines(), inputs.products())
    )


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue for each day of 2020."""
    return forecast.forecast_daily_sales(
        Inputs(spark, data_dir).lines(), DateRange.year(2020)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each client has not yet purchased."""
    return recommendation.recommend_products(
        Inputs(spark, data_dir).lines(), START_OF_2020
    )


def infer_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sold product as furniture, decoration or neither based on its sales."""
    inputs = Inputs(spark, data_dir)
    return product_types.infer_product_types(inputs.lines(), inputs.products())
