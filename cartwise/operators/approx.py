"""Approximate counterparts of the exact reports, for very large inputs.

* basket sizes: HyperLogLog sketches (mergeable, so daily sketches can be combined);
* best sellers: every order is counted, combined before the shuffle, and only products above
  a share of the orders are reported;
* pair counts: finding the observed pairs already counts them, so the counts are exact; the
  unordered pairs are counted once and nothing else is joined to them;
* cosine neighbours: DIMSUM sampling (Zadeh and Goel), which keeps each co-occurrence of
  two frequent products with a probability that falls with their frequencies, so hot
  pairs stop dominating the shuffle while similar pairs keep their estimates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.config import Params
from cartwise.operators.baskets import (
    hot_order_splits, item_frequency, join_within_orders, mirror_pairs, n_orders, pair_tasks,
    unordered_pair_counts,
)
from cartwise.operators.ranking import keep_eligible, rank_candidates


def _unit_hash(*cols: Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the columns."""
    return (F.abs(F.xxhash64(*cols)) % F.lit(1 << 40)).cast("double") / float(1 << 40)


def approx_basket_stats(order_lines_df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """(approx_orders, approx_products, approx_customers); null customers are not counted.

    With 2^16 registers the relative standard error is about 0.4%, so estimates fall
    within 2% of the true count far more often than 95% of the time.
    """

    def estimate(col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")

    return order_lines_df.agg(
        estimate("order_id").alias("approx_orders"),
        estimate("product_id").alias("approx_products"),
        estimate("customer_id").alias("approx_customers"),
    )


def approx_item_frequency_top(baskets_df: DataFrame, min_support: float = 0.002) -> DataFrame:
    """(product_id, approx_freq) for every product in at least min_support of the orders."""
    freq = item_frequency(baskets_df).select("product_id", F.col("freq").cast("double").alias("approx_freq"))
    return freq.filter(F.col("approx_freq") >= F.lit(min_support) * n_orders(baskets_df))


def approx_pair_counts(baskets_df: DataFrame) -> DataFrame:
    """(item_id, recommended_id, approx_count) for every observed ordered pair."""
    unweighted = baskets_df.withColumn("freq", F.lit(0))
    pairs = mirror_pairs(unordered_pair_counts(unweighted, hot_order_splits(baskets_df), pair_tasks(baskets_df)))
    return pairs.select("item_id", "recommended_id", F.col("co_count").cast("double").alias("approx_count"))


def approx_cosine_lists(baskets_df: DataFrame, p: Params = Params(), gamma: float | None = None, seed: int = 11) -> DataFrame:
    """(item_id, recommended_id, rank_item, rank_score): top-K neighbours by estimated cosine.

    Each co-occurrence of products i and j is kept with probability
    min(1, gamma / sqrt(f_i * f_j)) (decided by a hash of order and pair) and counted with
    weight 1 / probability, an unbiased estimate of c. gamma defaults to the DIMSUM choice
    4 * ln(P) / threshold, so pairs near the similarity threshold keep enough samples.
    Seeds keep a list when their best estimate clears the threshold; lists are not padded.
    """
    freq = item_frequency(baskets_df)
    if gamma is None:
        n_products = max(freq.count(), 2)
        gamma = 4.0 * math.log(n_products) / p.threshold
    bf = baskets_df.join(freq, "product_id")
    a = bf.select("order_id", F.col("product_id").alias("item_id"), F.col("freq").alias("f_i"))
    b = bf.select("order_id", F.col("product_id").alias("recommended_id"), F.col("freq").alias("f_j"))
    prob = F.least(F.lit(1.0), F.lit(gamma) / F.sqrt(F.col("f_i").cast("double") * F.col("f_j").cast("double")))
    lo = F.least("item_id", "recommended_id")
    hi = F.greatest("item_id", "recommended_id")
    pairs = (
        join_within_orders(a, b, "item_id", hot_order_splits(baskets_df))
        .filter(F.col("item_id") != F.col("recommended_id"))
        .withColumn("prob", prob)
        .filter(_unit_hash(F.col("order_id"), lo, hi, F.lit(seed)) < F.col("prob"))
    )
    est = pairs.groupBy("item_id", "recommended_id", "f_i", "f_j", "prob").agg(F.count(F.lit(1)).alias("kept"))
    eps = F.lit(p.eps)
    score = (F.col("kept").cast("double") / F.col("prob")) / F.sqrt(F.col("f_i") + eps) / F.sqrt(F.col("f_j") + eps)
    cands = est.select(F.lit("cos").alias("model"), "item_id", "recommended_id", score.alias("score"))
    return keep_eligible(rank_candidates(cands, p.k), p.threshold).drop("model")
