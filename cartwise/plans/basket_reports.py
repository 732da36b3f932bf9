"""Reports on accepted lines, baskets and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.config import EVAL_CUTOFF
from cartwise.operators import baskets as B
from cartwise.operators import lines as L
from cartwise.plans.inputs import accepted_baskets, accepted_lines, catalogue, single_use_cooccurrence
from cartwise.sources.tables import read_order_tables


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted order lines: valid lines of orders with the accepted status, deduplicated."""
    return accepted_lines(spark, root)


def line_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines counted by the first acceptance rule they fail, for load monitoring."""
    lines, headers = read_order_tables(spark, root)
    return L.line_rejections(lines, headers)


def lines_since(spark: SparkSession, root: str, cutoff: str = EVAL_CUTOFF) -> DataFrame:
    """Accepted lines at or after the evaluation cutoff."""
    return L.lines_since(accepted_lines(spark, root), cutoff)


def baskets(spark: SparkSession, root: str) -> DataFrame:
    """Binary order-product incidence of accepted lines."""
    return accepted_baskets(spark, root)


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Accepted line count, number of orders N and number of products P."""
    return B.basket_stats(accepted_lines(spark, root))


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders and ordered pairs per basket size, for sizing co-occurrence work."""
    return B.basket_size_histogram(accepted_baskets(spark, root))


def item_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Orders containing each product, and its support."""
    bk = accepted_baskets(spark, root)
    return B.with_support(B.item_frequency(bk), B.n_orders(bk))


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Co-occurrence counts and joint support of every observed ordered pair."""
    return B.pair_counts(single_use_cooccurrence(spark, root))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Order frequency of each product relative to the most frequent one."""
    return B.item_popularity(B.item_frequency(accepted_baskets(spark, root)))


def catalogue_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Products sold in accepted lines but missing from the catalogue."""
    return L.catalogue_orphan_lines(accepted_lines(spark, root), catalogue(spark, root))


def top_pairs(spark: SparkSession, root: str, n_pairs: int = 100) -> DataFrame:
    """The product pairs bought together most often across the store."""
    return B.top_pairs(single_use_cooccurrence(spark, root), n_pairs)


def pair_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Support, confidence and lift of every observed ordered rule."""
    return B.pair_rule_metrics(single_use_cooccurrence(spark, root))
