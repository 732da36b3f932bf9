"""Approximate reports against their exact counterparts on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators import approx as A
from cartwise.operators import baskets as B
from cartwise.operators.ranking import model_lists
from cartwise.plans.inputs import accepted_lines

from helpers import data_root


@pytest.fixture(scope="module")
def lines(spark):
    return accepted_lines(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_counts_within_two_percent(spark, lines):
    approx = A.approx_basket_stats(lines).first()
    exact = lines.agg(
        F.countDistinct("order_id").alias("o"), F.countDistinct("product_id").alias("p"),
        F.countDistinct("customer_id").alias("c"),
    ).first()
    for est, true in ((approx["approx_orders"], exact["o"]), (approx["approx_products"], exact["p"]),
                      (approx["approx_customers"], exact["c"])):
        assert abs(est - true) <= 0.02 * true


def test_best_sellers_bounds(spark, lines):
    bk = B.baskets(lines)
    n = bk.select("order_id").distinct().count()
    exact = {r["product_id"]: r["freq"] for r in B.item_frequency(bk).collect()}
    got = {r["product_id"]: r["approx_freq"] for r in A.approx_item_frequency_top(bk).collect()}
    for pid, f in exact.items():
        if f >= 0.002 * n:
            assert pid in got
        if f < 0.001 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.0005 * n


def test_pair_counts_are_never_too_low(spark, lines):
    bk = B.baskets(lines)
    sizes = B.basket_sizes(bk)
    total = sizes.select(F.sum(F.col("basket_size") * (F.col("basket_size") - 1))).first()[0]
    exact = B.pair_counts(B.cooccurrence(bk)).select("item_id", "recommended_id", "co_count")
    got = A.approx_pair_counts(bk).join(exact, ["item_id", "recommended_id"], "full_outer")
    assert got.filter(F.col("approx_count").isNull() | F.col("co_count").isNull()).count() == 0
    assert got.filter(F.col("approx_count") < F.col("co_count")).count() == 0
    within = got.filter(F.col("approx_count") <= F.col("co_count") + 0.0001 * total).count()
    assert within >= 0.99 * got.count()


def test_sampled_cosine_matches_exact_when_pairs_are_rare(spark, lines):
    bk = B.baskets(lines)
    # With every co-occurrence kept the estimates are exact; only zero-score padding differs.
    exact = model_lists(B.cooccurrence(bk), "cos").filter("rank_score > 0").select("item_id", "recommended_id")
    approx = A.approx_cosine_lists(bk, gamma=1e9).select("item_id", "recommended_id")
    assert exact.exceptAll(approx).count() == 0
    assert approx.exceptAll(exact).count() == 0


def test_sampled_cosine_recovers_most_neighbours(spark, lines):
    bk = B.baskets(lines)
    exact = model_lists(B.cooccurrence(bk), "cos").select("item_id", "recommended_id")
    approx = A.approx_cosine_lists(bk).select("item_id", "recommended_id")
    shared = exact.join(approx, ["item_id", "recommended_id"]).count()
    assert shared >= 0.8 * exact.count()
