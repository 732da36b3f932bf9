"""Products bought together in threes and more: the best bundles of each product, and frequent sets.

Both grow groups of products inside orders. The rows of a group share a key, an order with the
products already chosen, so one large order is spread over many keys; a key that is still too large
is dealt out in slices like a large order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.baskets import basket_sizes, hot_order_splits, join_within_orders
from cartwise.operators.evaluation import basket_pairs
from cartwise.session import materialize

# Nearest companions whose bundles are counted first, to learn what a bundle must reach.
FIRST_COMPANIONS = 6
# Below every product id: what the set without products was made by.
NO_PRODUCT = -(2**63)


def _within(rows: DataFrame, group: list[str], member: str) -> DataFrame:
    """(group, a, b): ordered pairs of different members of each group of rows."""
    keyed = rows.select(F.struct(*group).alias("order_id"), F.col(member).alias("product_id"))
    pairs = join_within_orders(
        keyed.withColumnRenamed("product_id", "a"), keyed.withColumnRenamed("product_id", "b"), "a", hot_order_splits(keyed)
    )
    return pairs.filter("a != b").select("order_id.*", "a", "b")


def bundle_lists(baskets_df: DataFrame, edges: DataFrame, k: int = 5) -> DataFrame:
    """(item_id, rank_item, companion_a, companion_b, n_orders): each product's bundles of three
    bought whole most often; ties go to the higher companions.

    `edges` are the pair counts. A bundle is never bought more often than any of its pairs. So the
    bundles of a product's nearest companions are counted first; the k-th best of them is what a further bundle
    must reach, and companions bought less often with the product are left out of the full count.
    """
    wide = basket_sizes(baskets_df).filter("basket_size >= 3").select("order_id")
    pairs = materialize(basket_pairs(baskets_df.join(wide, "order_id", "left_semi")), "order-pairs")

    def counted(companions: DataFrame) -> DataFrame:
        near = pairs.join(companions.select("item_id", "recommended_id"), ["item_id", "recommended_id"], "left_semi")
        threes = _within(near, ["order_id", "item_id"], "recommended_id").filter("a < b")
        return threes.groupBy("item_id", "a", "b").agg(F.count("*").alias("n_orders"))

    by_count = Window.partitionBy("item_id").orderBy(F.desc("co_count"), F.desc("recommended_id"))
    nearest = edges.withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= FIRST_COMPANIONS)
    order = Window.partitionBy("item_id").orderBy(F.desc("n_orders"), F.desc("a"), F.desc("b"))
    floors = counted(nearest).withColumn("place", F.row_number().over(order)).filter(F.col("place") == k)
    able = edges.join(floors.select("item_id", F.col("n_orders").alias("least")), "item_id", "left").filter(
        F.col("co_count") >= F.coalesce("least", F.lit(1))
    )
    ranked = counted(able).withColumn("rank_item", F.row_number().over(order)).filter(F.col("rank_item") <= k)
    return ranked.select("item_id", "rank_item", F.col("a").alias("companion_a"), F.col("b").alias("companion_b"), "n_orders")


def closed_sets(baskets_df: DataFrame, min_orders: int = 10, one_in: int = 2_000) -> DataFrame:
    """(items, n_items, n_orders): sets of two or more products in at least `min_orders` orders and one order in
    `one_in`, without those that a larger set with the same orders contains.

    `items` are ascending product ids, joined by commas. Each closed set is grown by one product above the last one
    added, and closed at once: all products found in every order of the new set join it. If a product below
    the added one would join, the set is left to another parent, so each is built once. The subsets of a large
    basket that is ordered again and again are thus never listed one by one. Every turn of the loop
    grows all sets by one step, and only a count reaches the driver.
    """
    n_orders = baskets_df.agg(F.countDistinct("order_id")).first()[0]
    least = max(min_orders, -(-n_orders // one_in))
    freq = baskets_df.groupBy("product_id").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    everywhere = F.col("n") == n_orders
    sets = materialize(
        freq.filter(everywhere).agg(F.sort_array(F.collect_list("product_id")).alias("items"))
        .select(F.lit(0).cast("long").alias("set_id"), "items", F.lit(n_orders).alias("n_orders")), "sets",
    )
    # The products that may still join each set, by order; `added` is the product that made the set.
    open_rows = baskets_df.join(freq.filter(~everywhere).select("product_id"), "product_id").select(
        F.lit(0).cast("long").alias("set_id"), F.lit(NO_PRODUCT).alias("added"), "order_id", F.col("product_id").alias("item")
    )
    found = sets
    while True:
        open_rows = materialize(open_rows, "open-sets")
        grows = F.col("a") > F.col("added")
        pairs = _within(open_rows, ["set_id", "added", "order_id"], "item").filter(grows)
        both = materialize(pairs.groupBy("set_id", "a", "b").agg(F.count("*").alias("both")).filter(F.col("both") >= least), "pairs")
        alone = open_rows.withColumnRenamed("item", "a").filter(grows).groupBy("set_id", "a").agg(F.count("*").alias("n_orders"))
        always = both.join(alone, ["set_id", "a"]).filter("both = n_orders").groupBy("set_id", "a").agg(F.collect_list("b").alias("joining"))
        joining = F.coalesce("joining", F.array().cast("array<long>"))
        new = (
            alone.join(always, ["set_id", "a"], "left").withColumn("joining", joining)
            .filter(~F.exists("joining", lambda item: item < F.col("a")))
            .join(sets.select("set_id", "items"), "set_id")
            .select(
                F.col("set_id").alias("parent"), F.col("a").alias("added"), "n_orders",
                F.sort_array(F.concat("items", F.array("a"), "joining")).alias("items"),
            )
        )
        new = materialize(new.withColumn("set_id", F.monotonically_increasing_id()), "sets")
        if new.isEmpty():
            break
        found = found.unionByName(new.select("set_id", "items", "n_orders"))
        further = both.withColumnRenamed("set_id", "parent").join(
            new.select("parent", F.col("added").alias("a"), "set_id", "n_orders"), ["parent", "a"]
        ).filter("both < n_orders")
        open_rows = pairs.withColumnRenamed("set_id", "parent").drop("added").join(
            further.select("parent", "a", "b", "set_id"), ["parent", "a", "b"]
        ).select("set_id", F.col("a").alias("added"), "order_id", F.col("b").alias("item"))
        sets = new
    return found.filter((F.size("items") > 1) & (F.col("n_orders") >= least)).select(
        F.array_join(F.transform("items", lambda item: item.cast("string")), ",").alias("items"),
        F.size("items").alias("n_items"), "n_orders",
    )
