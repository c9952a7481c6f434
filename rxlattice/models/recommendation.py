"""Recommend unseen items: products for clients, and drugs for journals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    some,
    struct,
    substring,
    xxhash64,
)

from rxlattice.analytics.clients import get_purchase_lines
from rxlattice.analytics.trends import CODE_LEVELS
from rxlattice.operators.joins import join_salted, lookup_join
from rxlattice.operators.ordering import add_row_numbers, top_per_group
from rxlattice.scratch import materialize, working_tables

# Weight of a client's product group affinity relative to global popularity.
_GROUP_WEIGHT = 0.5

# Weight of a journal's drug class affinity relative to global popularity.
_CLASS_WEIGHT = 4

# Pseudocount that shrinks the affinities of clients and journals with little history.
_SMOOTHING = 3

_RANKS_PER_ROW = 1000


def recommend_products(lines: DataFrame, before: dt.date, k: int = 10) -> DataFrame:
    """Recommend ``k`` products that each client has not bought, based on earlier purchases.

    Products are clustered by :func:`product_groups`. A product's ``score`` is its group's weighted
    share of the client's products times its own share within the group, plus its share of all
    purchases. All purchases are used, without enumerating product pairs.
    """
    purchases = (
        get_purchase_lines(lines)
        .filter(col("date") < before)
        .withColumnRenamed("prop_id", "item")
    )
    groups = product_groups(
        purchases.select(xxhash64("basket").alias("basket"), "item")
    )
    user_items = purchases.selectExpr("client_id AS user", "item").distinct()
    with_groups = join_salted(user_items, groups, "item", "left")
    history = materialize(with_groups.withColumn("group", coalesce("group", "item")))

    buyer_counts = materialize(history.groupBy("group", "item").count())
    totals = buyer_counts.groupBy("group").agg(F.sum("count").alias("total"))
    ranked = add_row_numbers(buyer_counts, "place", [desc("count"), "item"], ["group"])
    history_sizes = history.groupBy("user").agg((count("*") + _SMOOTHING).alias("size"))
    seen_counts = history.groupBy("user", "group").agg(count("*").alias("n_seen"))
    affinities = lookup_join(seen_counts, history_sizes, "user")
    items = lookup_join(ranked, totals, "group")
    evidence = _join_candidate_items(affinities, items, k, "group").selectExpr(
        "user", "item", f"{_GROUP_WEIGHT} * (n_seen / size) * (count / total) AS score"
    )
    recommendations = rank_unseen_items(history.drop("group"), evidence, k)
    return recommendations.toDF("client_id", "rank", "prop_id", "score")


def product_groups(basket_items: DataFrame, iterations: int = 6) -> DataFrame:
    """Return ``(item, group)`` by label propagation over the ``(basket, item)`` edges.

    In each iteration, every basket takes the group of one of its items, chosen by minimum hash so
    that baskets tend to agree. Each item then joins the group whose count among its baskets most
    exceeds the expected count. Items that never share a basket are omitted.
    """
    with working_tables() as store:
        basket_flags = basket_items.groupBy("basket").agg(
            expr("min(item) < max(item) AS mixed")
        )
        edges = store(
            lookup_join(
                basket_items.distinct(),
                basket_flags.filter("mixed"),
                "basket",
                "left_semi",
            )
        )
        n_edges = max(edges.count(), 1)
        degrees = edges.groupBy("item").agg(count("*").alias("degree"))
        items = store(degrees.withColumn("group", col("item")))
        for step in range(iterations):
            group_hash = xxhash64(lit(step), "group")
            baskets = edges.join(items, "item").groupBy("basket")
            basket_labels = baskets.agg(min_by("group", group_hash).alias("group"))
            votes = (
                lookup_join(edges, basket_labels, "basket")
                .groupBy("item", "group")
                .count()
            )
            shares = items.groupBy("group").agg(
                (F.sum("degree") / n_edges).alias("share")
            )
            candidates = lookup_join(votes, shares, "group").join(
                items.drop("group"), "item"
            )
            best_group = max_by(
                "group", struct(expr("count - degree * share"), group_hash)
            )
            items = store(
                candidates.groupBy("item", "degree").agg(best_group.alias("group"))
            )
        return materialize(items.drop("degree"))


def predict_journal_drugs(
    mentions: DataFrame, before: dt.date, k: int = 10
) -> DataFrame:
    """Predict the ``k`` drugs that each journal is most likely to mention for the first time.

    Journals focus on a few drug classes, so a journal's affinity for each class, learned from
    earlier mentions, is distributed over the drugs of that class in proportion to their mentions.
    """
    n_past_mentions = count_if(col("date") < before).alias("n")
    counts = materialize(mentions.groupBy("journal", "atccode").agg(n_past_mentions))
    drug_class = substring("item", 1, CODE_LEVELS["class"])
    user_items = (
        counts.toDF("user", "item", "n").filter("n > 0").withColumn("class", drug_class)
    )

    def compute_shares(group_key: str, key: str, smoothing: int = 0) -> DataFrame:
        total = F.sum(F.sum("n")).over(Window.partitionBy(group_key)) + smoothing
        return user_items.groupBy(group_key, key).agg(
            (F.sum("n") / total).alias(f"{key}_share")
        )

    # This join has a small input and a high fan-out, so Spark would give it too few partitions.
    n_partitions = mentions.sparkSession.sparkContext.defaultParallelism
    affinities = compute_shares("user", "class", _SMOOTHING).repartition(
        n_partitions, "class", "user"
    )
    evidence = affinities.join(
        materialize(compute_shares("class", "item")), "class"
    ).selectExpr("user", "item", f"{_CLASS_WEIGHT} * class_share * item_share AS score")
    history = user_items.select("user", "item")
    return rank_unseen_items(history, evidence, k).toDF(
        "journal", "rank", "atccode", "score"
    )


def rank_unseen_items(history: DataFrame, evidence: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unseen items as ``(user, rank, item, score)``.

    ``history`` holds distinct ``(user, item)`` pairs. An item's score is its share of the history
    plus the user's non-negative score for it in ``evidence`` ``(user, item, score)``. This ranks
    all items without a cross join: for a user with n items, an item without evidence can reach
    the top k only if it is among the n + k most popular.
    """
    share = (count("*") / lit(max(history.count(), 1))).alias("share")
    shares = materialize(history.groupBy("item").agg(share))
    items = add_row_numbers(shares, "place", [desc("share"), "item"])

    seen_counts = history.groupBy("user").agg(count("*").alias("n_seen"))
    popular = _join_candidate_items(seen_counts, items, k).select(
        "user", "item", lit(0.0).alias("score")
    )
    candidates = materialize(
        evidence.unionByName(popular)
        .unionByName(history, allowMissingColumns=True)
        .groupBy("user", "item")
        .agg(F.sum("score").alias("score"), some(isnull("score")).alias("seen"))
        .filter("NOT seen")
    )
    scored = join_salted(candidates, shares, "item").withColumn(
        "score", expr("score + share")
    )
    top_items = top_per_group(scored, "user", [desc("score"), "item"], k)
    return top_items.select("user", "rank", "item", "score")


def _join_candidate_items(
    seen_counts: DataFrame, items: DataFrame, k: int, *keys: str
) -> DataFrame:
    """Join each user to the items whose ``place`` is at most their ``n_seen`` plus ``k``."""
    # Generate ranks in chunks to avoid building a huge array for a user with a long history.
    chunk_end = f"least(first + {_RANKS_PER_ROW - 1}, n_seen + {k})"
    user_ranks = (
        seen_counts.selectExpr(
            "*", f"explode(sequence(1L, n_seen + {k}, {_RANKS_PER_ROW})) AS first"
        )
        .repartition("user", *keys, "first")
        .selectExpr("*", f"explode(sequence(first, {chunk_end})) AS place")
    )
    user_ranks, items = (
        materialize(df.withColumn("place", struct(*keys, "place")).drop(*keys))
        for df in (user_ranks, items)
    )
    return join_salted(user_ranks, items, "place")
