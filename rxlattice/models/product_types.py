"""Classify products as furniture, decoration or other based on their sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    log,
    struct,
    when,
)

from rxlattice.analytics.sales import DECORATION, FURNITURE
from rxlattice.operators.joins import lookup_join
from rxlattice.scratch import materialize

OTHER = "OTHER"
TYPES = (FURNITURE, DECORATION, OTHER)

# Products are similar if their mean log price and quantity fall in the same bands of this width.
_BAND_WIDTH = 0.2
_NO_BAND = -999

# Grouping keys for voting, from coarsest to finest. Each level is smoothed with _PRIOR_WEIGHT
# pseudo-votes, distributed according to the previous level's vote shares.
_GROUPING_LEVELS = (
    (),
    ("price_range",),
    ("price_band",),
    ("price_band", "quantity_band"),
)
_PRIOR_WEIGHT = 2.0


def infer_product_types(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's ``known_type``, if its listings agree, and ``predicted_type``.

    The prediction is a vote among labelled products with similar prices and quantities. Voting is
    leave-one-out, so the two columns can be compared to estimate the prediction accuracy for
    unlisted products.
    """
    features = materialize(
        _sales_bands(lines).join(_known_types(products), "prop_id", "left")
    )
    keys = ["price_range", "price_band", "quantity_band", "vote"]
    features = features.withColumn("vote", coalesce("known_type", lit("")))
    vote_counts = features.groupBy(keys).count()

    # The windows run over per-band counts, a small table regardless of the number of products.
    priors = {label: lit(1 / len(TYPES)) for label in TYPES}
    for level_keys in _GROUPING_LEVELS:
        votes = {}
        for label in TYPES:
            own_vote = (col("vote") == label).cast("int")
            other_votes = (
                F.sum(own_vote * col("count")).over(Window.partitionBy(*level_keys))
                - own_vote
            )
            votes[label] = other_votes + _PRIOR_WEIGHT * priors[label]
        vote_counts = vote_counts.withColumns(votes)
        priors = {label: col(label) / expr(" + ".join(TYPES)) for label in TYPES}

    best = greatest(
        *(struct(col(t).alias("votes"), lit(t).alias("type")) for t in TYPES)
    )
    predictions = vote_counts.select(*keys, best["type"].alias("predicted_type"))
    return lookup_join(features, predictions, keys).select(
        "prop_id", "known_type", "predicted_type"
    )


def _sales_bands(lines: DataFrame) -> DataFrame:
    """Bin products by price and quantity, using a sentinel band where no value is usable."""

    def to_log_band(column: str, width: float) -> Column:
        mean_log = avg(log(F.abs(col(column).cast("double"))))
        return coalesce(floor(mean_log / width), lit(_NO_BAND))

    return (
        lines.filter("prop_id IS NOT NULL")
        .groupBy("prop_id")
        .agg(
            to_log_band("prod_price", 4 * _BAND_WIDTH).alias("price_range"),
            to_log_band("prod_price", _BAND_WIDTH).alias("price_band"),
            to_log_band("prod_qty", _BAND_WIDTH).alias("quantity_band"),
        )
    )


def _known_types(products: DataFrame) -> DataFrame:
    listed_type = col("product_type")
    label = when(listed_type.isin(FURNITURE, DECORATION), listed_type).otherwise(OTHER)
    return (
        products.filter(listed_type != "")
        .groupBy(col("product_id").alias("prop_id"))
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("known_type"))
    )
