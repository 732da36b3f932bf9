"""Reports on what is bought together or again, beyond plain co-occurrence: by money, by category,
and along each customer's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.config import ACCEPTED_STATUS
from cartwise.operators.baskets import hot_order_splits, join_within_orders, n_orders
from cartwise.operators.diversity import category_labels
from cartwise.operators.lines import valid_lines
from cartwise.operators.numbering import number_rows
from cartwise.session import materialize


def _within_orders(rows: DataFrame, key: str, left: list, right: list) -> DataFrame:
    """Pairs of rows of one order; `rows` has one row per order and `key`."""
    splits = hot_order_splits(rows.select("order_id", F.col(key).alias("product_id")))
    return join_within_orders(rows.select("order_id", *left), rows.select("order_id", *right), "a", splits)


def repeat_purchases(order_lines_df: DataFrame) -> DataFrame:
    """Products that a customer bought in two or more orders, the most frequent first.

    (customer_id, product_id, rank_item, n_orders, last_bought, mean_gap_days)
    """
    bought = (
        order_lines_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id", "order_id").agg(F.min("dt").alias("dt"))
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("n_orders"), F.min("dt").alias("first_bought"), F.max("dt").alias("last_bought"))
        .filter("n_orders > 1")
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("first_bought"), F.col("last_bought")) / 1e6
    order = [F.desc("n_orders"), F.desc("last_bought"), F.desc("product_id")]
    return bought.select(
        "customer_id",
        "product_id",
        F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)).alias("rank_item"),
        "n_orders",
        "last_bought",
        (seconds / 86400 / (F.col("n_orders") - 1)).alias("mean_gap_days"),
    )


def revenue_pairs(lines: DataFrame, headers: DataFrame, status: str = ACCEPTED_STATUS) -> DataFrame:
    """Product pairs ranked by the net revenue of both products in their common orders.

    `lines` are raw lines with `order_item_id` and `product_net_revenue`; copies of a line count
    once. Revenue is summed in ten-thousandths, so that the order of rows cannot change a result.
    (item_id, recommended_id, rank_item, co_count, pair_revenue)
    """
    accepted = headers.filter(F.col("status") == status).select("order_id")
    revenue = F.coalesce(F.col("product_net_revenue"), F.lit(0.0)).cast("decimal(18,4)")
    sold = (
        valid_lines(lines).select("order_item_id", "order_id", "product_id", revenue.alias("revenue"))
        .dropDuplicates(["order_item_id"])
        .join(accepted, "order_id", "left_semi")
        .groupBy("order_id", "product_id").agg(F.sum("revenue").alias("revenue"))
    )
    # The count of large orders and both sides of the pair join read these rows.
    sold = materialize(sold, "revenue")
    pairs = _within_orders(
        sold, "product_id",
        [F.col("product_id").alias("a"), F.col("revenue").alias("revenue_a")],
        [F.col("product_id").alias("b"), F.col("revenue").alias("revenue_b")],
    ).filter("a < b").groupBy("a", "b").agg(
        F.count("*").alias("co_count"),
        F.round(F.sum(F.col("revenue_a") + F.col("revenue_b")), 2).cast("double").alias("pair_revenue"),
    )
    both = pairs.select(
        F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("recommended_id")),
                          F.struct(F.col("b").alias("item_id"), F.col("a").alias("recommended_id")))).alias("p"),
        "co_count", "pair_revenue",
    ).select("p.*", "co_count", "pair_revenue")
    order = Window.partitionBy("item_id").orderBy(F.desc("pair_revenue"), F.desc("recommended_id"))
    return both.select("item_id", "recommended_id", F.row_number().over(order).alias("rank_item"), "co_count", "pair_revenue")


def category_affinity(baskets_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How often two categories share an order, and how much more often than by chance.

    Labels are compared in small letters and without white space around them; products without a
    category count for the number of orders only. (category_a, category_b, co_count, lift)
    """
    held = baskets_df.join(category_labels(catalogue), "product_id").select("order_id", "category").distinct()
    orders = held.groupBy("category").agg(F.count("*").alias("n"))
    pairs = _within_orders(held, "category", [F.col("category").alias("a")], [F.col("category").alias("b")])
    counted = pairs.filter("a < b").groupBy("a", "b").agg(F.count("*").alias("co_count"))
    lift = F.col("co_count") * n_orders(baskets_df).cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        counted.join(orders.select(F.col("category").alias("a"), F.col("n").alias("n_a")), "a")
        .join(orders.select(F.col("category").alias("b"), F.col("n").alias("n_b")), "b")
        .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "co_count", lift.alias("lift"))
    )


def next_order_lists(order_lines_df: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the other products most often in the same customer's next order.

    Orders are numbered in parallel over all customers, and neighbours meet in a join, so a customer with
    very many orders does not land in one task. Large orders are paired in slices.
    (item_id, recommended_id, rank_item, n_times)
    """
    known = order_lines_df.filter(F.col("customer_id").isNotNull())
    orders = known.groupBy("customer_id", "order_id").agg(F.min("dt").alias("dt"))
    placed = number_rows(orders, [F.asc("customer_id"), F.asc("dt"), F.asc("order_id")], "place")
    placed = materialize(placed.select("customer_id", "order_id", "place"), "placed-orders")
    following = placed.select("customer_id", F.col("order_id").alias("next_id"), (F.col("place") - 1).alias("place"))
    steps = placed.join(following, ["customer_id", "place"]).drop("place")
    held = known.select("customer_id", "order_id", "product_id").distinct()
    # One order may name several customers; a purchase is one customer's part of it.
    first = steps.join(held, ["customer_id", "order_id"]).select(
        F.struct("customer_id", F.col("next_id").alias("order_id")).alias("order_id"), F.col("product_id").alias("item_id")
    )
    then = held.select(F.struct("customer_id", "order_id").alias("order_id"), F.col("product_id").alias("recommended_id"))
    splits = hot_order_splits(first.withColumnRenamed("item_id", "product_id"))
    times = join_within_orders(first, then, "item_id", splits).filter("item_id != recommended_id").groupBy(
        "item_id", "recommended_id"
    ).agg(F.count("*").alias("n_times"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("n_times"), F.desc("recommended_id")))
    return times.withColumn("rank_item", rank).filter(F.col("rank_item") <= k).select(
        "item_id", "recommended_id", "rank_item", "n_times"
    )
