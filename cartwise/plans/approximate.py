"""Approximate reports for quick sizing and exploration of very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import approx as A
from cartwise.plans.inputs import accepted_baskets, accepted_lines
from cartwise.session import materialize


def approx_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct orders, products and customers of the accepted lines."""
    return A.approx_basket_stats(accepted_lines(spark, root))


def approx_item_frequency_top(spark: SparkSession, root: str) -> DataFrame:
    """Approximate best sellers: products in at least 0.2% of accepted orders."""
    return A.approx_item_frequency_top(accepted_baskets(spark, root))


def approx_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """The co-occurrence count of every observed pair, without the other figures of a pair."""
    return A.approx_pair_counts(materialize(accepted_baskets(spark, root), "baskets"))


def approx_cosine_recs(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top-5 cosine neighbours per product (DIMSUM sampling)."""
    return A.approx_cosine_lists(accepted_baskets(spark, root))
