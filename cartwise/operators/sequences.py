"""Paths of products that many customers buy one after another, in separate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.baskets import hot_order_splits, join_within_orders
from cartwise.operators.numbering import number_rows
from cartwise.session import materialize

# A customer's purchases of one product are kept as short arrays, one for this many orders.
SLICE_ORDERS = 1_024


def _purchase_places(order_lines_df: DataFrame) -> DataFrame:
    """(customer_id, product_id, place): places ascend along each customer's orders."""
    orders = order_lines_df.groupBy("customer_id", "order_id").agg(F.min("dt").alias("dt"))
    placed = number_rows(orders, [F.asc("customer_id"), F.asc("dt"), F.asc("order_id")], "place")
    held = order_lines_df.select("customer_id", "order_id", "product_id").distinct()
    return held.join(placed.select("customer_id", "order_id", "place"), ["customer_id", "order_id"]).drop("order_id")


def _next_purchases(bought: DataFrame, slice_orders: int) -> DataFrame:
    """(customer_id, product_id, slice, places): the places of a slice, and the first one after it.

    The next purchase after any place of a slice is thus found in a single row, even for a customer
    with very many orders.
    """
    sliced = bought.withColumn("slice", F.floor(F.col("place") / slice_orders))
    own = sliced.groupBy("customer_id", "product_id", "slice").agg(F.collect_list("place").alias("places"))
    slices = sliced.select("customer_id", "slice").distinct()
    every = sliced.select("customer_id", "product_id").distinct().join(slices, "customer_id")
    after = Window.partitionBy("customer_id", "product_id").orderBy("slice").rowsBetween(1, Window.unboundedFollowing)
    later = F.min(F.array_min("places")).over(after)
    return every.join(own, ["customer_id", "product_id", "slice"], "left").select(
        "customer_id", "product_id", "slice",
        F.array_compact(F.concat(F.coalesce("places", F.array().cast("array<long>")), F.array(later))).alias("places"),
    )


def purchase_sequences(
    order_lines_df: DataFrame, min_customers: int = 10, one_in: int = 200, slice_orders: int = SLICE_ORDERS
) -> DataFrame:
    """(sequence, n_products, n_customers): three or more different products that at least `min_customers`
    customers, and one in `one_in`, bought in this order, each in a later order than the one before.

    `sequence` holds product ids joined by commas. Lines without a customer take no part. Sequences grow
    by one product a turn. A longer one is tried only if it is common without its first and without
    its last product. Of each customer who follows a sequence only the earliest place where it can end is
    kept, since whatever comes later is open from there. So a turn handles one row for each
    common sequence and follower, whatever the number of orders, and only counts reach Spark's driver.
    """
    known = order_lines_df.filter(F.col("customer_id").isNotNull())
    places = materialize(_purchase_places(known), "purchase-places")
    n_customers = places.agg(F.countDistinct("customer_id")).first()[0]
    least = max(min_customers, -(-n_customers // one_in))

    spans = places.groupBy("customer_id", "product_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    spans = materialize(spans, "purchase-spans")
    common = spans.groupBy("product_id").agg(F.count("*").alias("n")).filter(F.col("n") >= least).select("product_id")
    spans = materialize(spans.join(common, "product_id", "left_semi"), "purchase-spans")
    upcoming = materialize(_next_purchases(places.join(common, "product_id", "left_semi"), slice_orders), "next-purchases")

    # Pairs are counted inside each customer, like the products of an order.
    one = spans.select(F.col("customer_id").alias("order_id"), F.col("product_id").alias("parent"), "first")
    two = spans.select(F.col("customer_id").alias("order_id"), F.col("product_id").alias("added"), "last")
    splits = hot_order_splits(spans.select(F.col("customer_id").alias("order_id"), "product_id"))
    pairs = join_within_orders(one, two, "parent", splits).filter("parent != added AND first < last")
    tried = pairs.groupBy("parent", "added").agg(F.count("*").alias("n")).filter(F.col("n") >= least).select(
        "parent", "added", F.array("parent", "added").alias("items")
    )
    followers = spans.select("customer_id", F.col("product_id").alias("parent"), F.col("first").alias("place"))
    found = order_lines_df.sparkSession.createDataFrame([], "items array<long>, n_customers long")
    size = 2
    while True:
        tried = materialize(tried.withColumn("sequence_id", F.monotonically_increasing_id()), "tried-sequences")
        if tried.isEmpty():
            break
        now = followers.join(tried.drop("items"), "parent").withColumn("slice", F.floor(F.col("place") / slice_orders))
        then = F.array_min(F.filter("places", lambda place: place > F.col("place")))
        grown = now.join(upcoming.withColumnRenamed("product_id", "added"), ["customer_id", "added", "slice"]).select(
            "customer_id", "sequence_id", then.alias("place")
        )
        grown = materialize(grown.filter("place IS NOT NULL"), "followers")
        counts = grown.groupBy("sequence_id").agg(F.count("*").alias("n_customers")).filter(F.col("n_customers") >= least)
        kept = materialize(tried.join(counts, "sequence_id").select("sequence_id", "items", "n_customers"), "sequences")
        if size > 2:
            found = found.unionByName(kept.select("items", "n_customers"))
        followers = grown.join(kept, "sequence_id", "left_semi").withColumnRenamed("sequence_id", "parent")
        heads = kept.select(F.col("sequence_id").alias("parent"), "items", F.slice("items", 2, size - 1).alias("shared"))
        tails = kept.select(F.element_at("items", -1).alias("added"), F.slice("items", 1, size - 1).alias("shared"))
        tried = heads.join(tails, "shared").filter(F.col("items")[0] != F.col("added")).select(
            "parent", "added", F.concat("items", F.array("added")).alias("items")
        )
        size += 1
    return found.select(
        F.array_join(F.transform("items", lambda item: item.cast("string")), ",").alias("sequence"),
        F.size("items").alias("n_products"), "n_customers",
    )
