"""Predict a publication's drug group from the non-drug words in its title using naive Bayes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    log1p,
    lower,
    replace,
    sort_array,
    struct,
    substring,
    to_date,
    when,
)

from rxlattice.functions.columns import coalesce_zero
from rxlattice.functions.text import words
from rxlattice.operators.joins import join_salted
from rxlattice.operators.mentions import with_named_mentions
from rxlattice.scratch import materialize

# Pseudocount added to each word, distributed over the groups in proportion to their priors.
_SMOOTHING = 5.0


def classify_titles(
    publications: DataFrame, dictionary: DataFrame, before: dt.date
) -> DataFrame:
    """Return ``known_group`` and ``predicted_group`` for publications outside the training set.

    A group is the first character of an ATC code, and is known when all of a title's drugs share
    it. The model is trained on such titles received earlier than ``before``. Drug names are masked
    so that it also works on titles that mention no listed drug.
    """
    titles = materialize(_labelled_titles(publications, dictionary, before))
    training = titles.filter("trains")
    holdout = titles.filter("NOT trains")
    group_sizes = dict(sorted(training.groupBy("known_group").count().collect()))
    keys = ["source", "line_no", "known_group"]
    if not group_sizes:
        return holdout.select(*keys, lit(None).cast("string").alias("predicted_group"))

    priors = {
        group: size / sum(group_sizes.values()) for group, size in group_sizes.items()
    }
    word_scores = (
        log1p(count_if(col("known_group") == group) / (_SMOOTHING * prior))
        for group, prior in priors.items()
    )
    model = (
        training.select("known_group", explode("words").alias("word"))
        .groupBy("word")
        .agg(array(*word_scores).alias("support"))
    )
    group_scores = (
        struct(
            (math.log(prior) + coalesce_zero(F.sum(col("support")[index]))).alias(
                "score"
            ),
            lit(group).alias("group"),
        )
        for index, (group, prior) in enumerate(priors.items())
    )
    title_words = holdout.select(*keys, explode_outer("words").alias("word"))
    return (
        join_salted(title_words, materialize(model), "word", "left")
        .groupBy(keys)
        .agg(array_max(array(*group_scores))["group"].alias("predicted_group"))
    )


def _labelled_titles(
    publications: DataFrame, dictionary: DataFrame, before: dt.date
) -> DataFrame:
    group = substring("atccode", 1, 1)
    name_lengths = collect_set(when(isnotnull("name"), struct(length("name"), "name")))
    titles = (
        with_named_mentions(publications, dictionary)
        .groupBy("source", "line_no", "title", "received_at")
        .agg(
            when(F.min(group) == F.max(group), F.min(group)).alias("known_group"),
            sort_array(name_lengths, asc=False)["name"].alias("names"),
        )
    )
    masked = aggregate(
        "names", lower("title"), lambda title, name: replace(title, name, lit(" "))
    )
    is_train = col("known_group").isNotNull() & (to_date("received_at") < before)
    return titles.select(
        "source",
        "line_no",
        "known_group",
        words(masked).alias("words"),
        is_train.alias("trains"),
    )
