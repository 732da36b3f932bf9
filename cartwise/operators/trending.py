"""Co-occurrence in which orders count for less as they age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.baskets import hot_order_splits, join_within_orders, pair_tasks

# Weights are summed as decimals, so that the order of merges cannot change a sum.
# An order's own weight has room to spare: arithmetic on the widest decimals would lose their last digit.
WEIGHT = "decimal(38,18)"
ORDER_WEIGHT = "decimal(28,18)"
SMALLEST = "0.000000000000000001"


def order_weight(dt: Column, as_of: str, half_life_days: float) -> Column:
    """1 for an order at `as_of` or after it, and half as much for every half-life before.

    No order weighs less than the smallest decimal, so a pair stays known however old it is.
    """
    age = F.timestamp_diff("MICROSECOND", dt, F.lit(as_of).cast("timestamp_ntz")) / 86_400e6
    weight = F.pow(F.lit(0.5), F.greatest(age, F.lit(0.0)) / half_life_days)
    return F.greatest(weight.cast(ORDER_WEIGHT), F.lit(SMALLEST).cast(ORDER_WEIGHT))


def pair_weight_changes(rows: DataFrame) -> DataFrame:
    """(item_id, recommended_id, weight): what changed orders add to the weights of their pairs.

    `rows` is (order_id, product_id, is_new, before, after): all products of the changed orders, whether the
    order held them before, and its weight then and now. Pairs of earlier products are
    built only where the order's weight changed.
    """
    changed = F.col("is_new") | (F.col("before") != F.col("after"))
    left = rows.filter(changed).select("order_id", F.col("product_id").alias("a"), F.col("is_new").alias("new_a"), "before", "after")
    right = rows.select("order_id", F.col("product_id").alias("b"), F.col("is_new").alias("new_b"), changed.alias("changed_b"))
    pairs = join_within_orders(left, right, "a", hot_order_splits(rows), pair_tasks(rows)).filter("a != b")
    change = F.when(F.col("new_a") | F.col("new_b"), F.col("after")).otherwise(F.col("after") - F.col("before"))
    # Two changed products meet from both sides, a changed and an unchanged one only from the first.
    there = F.struct(F.col("a").alias("item_id"), F.col("b").alias("recommended_id"))
    back = F.struct(F.col("b").alias("item_id"), F.col("a").alias("recommended_id"))
    sides = F.when(F.col("changed_b"), F.array(there)).otherwise(F.array(there, back))
    return pairs.select(F.explode(sides).alias("pair"), change.cast(ORDER_WEIGHT).alias("weight")).groupBy("pair").agg(
        F.sum("weight").alias("weight")
    ).select("pair.*", "weight")


def trending_lists(weights: DataFrame, k: int = 5) -> DataFrame:
    """(item_id, recommended_id, rank_item, weight): each product's k heaviest companions, with weights rounded to six places."""
    rounded = weights.withColumn("weight", F.bround("weight", 6).cast("double"))
    order = Window.partitionBy("item_id").orderBy(F.desc("weight"), F.desc("recommended_id"))
    return rounded.withColumn("rank_item", F.row_number().over(order)).filter(F.col("rank_item") <= k).select(
        "item_id", "recommended_id", "rank_item", "weight"
    )
