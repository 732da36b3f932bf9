"""Companion lists that cover several categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_labels(catalogue: DataFrame) -> DataFrame:
    """(product_id, category): labels in small letters without outer white space; products without one are left out."""
    label: Column = F.regexp_replace(F.lower("category"), r"(?U)^\s+|\s+$", "")
    return catalogue.select("product_id", label.alias("category")).filter("category != ''")


def diverse_lists(edges: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """(item_id, recommended_id, rank_item, category, score): companions picked one by one, where each earlier pick of a
    category halves the worth of its next ones. Products without a category share none.

    Within a category the picks come in order of their counts, so the n-th best of a category is worth its count
    halved n - 1 times whenever it is picked, and these values fall. Sorting by them therefore
    gives the same lists as picking one by one, without a loop, and only k products of each category can matter.
    """
    known = edges.select("item_id", "recommended_id", "co_count").join(
        labels.withColumnRenamed("product_id", "recommended_id"), "recommended_id", "left"
    )
    alike = Window.partitionBy("item_id", "category").orderBy(F.desc("co_count"), F.desc("recommended_id"))
    best = known.withColumn("place", F.row_number().over(alike)).filter(F.col("place") <= k)
    halvings = F.when(F.col("category").isNull(), 0).otherwise(F.col("place") - 1)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.desc("recommended_id"))
    return (
        best.withColumn("score", F.col("co_count") / F.pow(F.lit(2.0), halvings))
        .withColumn("rank_item", F.row_number().over(order)).filter(F.col("rank_item") <= k)
        .select("item_id", "recommended_id", "rank_item", "category", "score")
    )
