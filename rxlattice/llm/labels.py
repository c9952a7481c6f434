"""Prepare labelled documents for fitting and calibrating the quality filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rxlattice.llm.arrays import list_array_to_matrix


def is_good_and_non_toxic() -> Column:
    """Return ``quality`` as a boolean label, overridden to false for ``toxic`` documents."""
    return expr("boolean(quality) AND boolean(toxic) IS NOT TRUE")


def resolve_labels(labels: DataFrame, label_col: Column | str) -> DataFrame:
    """Deduplicate labels to one ``(doc_id, good)`` row per id.

    Rows with a null id or label are dropped. Conflicting labels resolve to false.
    """
    valid_labels = labels.select("doc_id", label_col).toDF("doc_id", "good").dropna()
    return valid_labels.groupBy("doc_id").agg(
        F.min(col("good").cast("boolean")).alias("good")
    )


def collect_feature_matrix(
    sample_df: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``features`` and ``good`` to the driver as arrays. The sample must be bounded."""
    features, labels = sample_df.select("features", "good").toArrow().columns
    return (
        list_array_to_matrix(features.combine_chunks(), n_features),
        labels.to_numpy(),
    )
