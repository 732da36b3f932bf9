"""Baskets, item frequencies and product co-occurrence.

Baskets are binary: one row per order and distinct product. Co-occurrence is kept sparse,
as an edge table of observed pairs only; the P x P matrix is never built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def baskets(order_lines_df: DataFrame) -> DataFrame:
    """(order_id, product_id), one row per order and distinct product bought."""
    return order_lines_df.select("order_id", "product_id").distinct()


def basket_stats(order_lines_df: DataFrame) -> DataFrame:
    """(n_lines, n_orders, n_products) over accepted lines; exact counts."""
    return order_lines_df.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("order_id").alias("n_orders"),
        F.countDistinct("product_id").alias("n_products"),
    )


def basket_sizes(baskets_df: DataFrame) -> DataFrame:
    """(order_id, basket_size): distinct products per order."""
    return baskets_df.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("basket_size"))


def basket_size_histogram(baskets_df: DataFrame) -> DataFrame:
    """(basket_size, n_orders, n_pairs): orders per basket size and the ordered pairs they
    contribute, s * (s - 1) per order. The total of n_pairs is the co-occurrence work."""
    sizes = basket_sizes(baskets_df)
    hist = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("n_orders"))
    s = F.col("basket_size").cast("long")
    return hist.withColumn("n_pairs", F.col("n_orders") * s * (s - 1))


def item_frequency(baskets_df: DataFrame) -> DataFrame:
    """(product_id, freq): orders containing each product. Single-product orders count."""
    return baskets_df.groupBy("product_id").agg(F.count(F.lit(1)).alias("freq"))


def n_orders(baskets_df: DataFrame) -> Column:
    """N, the number of distinct orders, as a scalar subquery."""
    return baskets_df.select(F.countDistinct("order_id")).scalar()


def with_support(freq: DataFrame, n: Column) -> DataFrame:
    """Adds support = freq / N (NULL when there are no orders)."""
    return freq.withColumn("support", F.try_divide(F.col("freq").cast("double"), n.cast("double")))


def item_popularity(freq: DataFrame) -> DataFrame:
    """(product_id, popularity): frequency relative to the most frequent product."""
    f_max = freq.select(F.max("freq")).scalar()
    return freq.select("product_id", (F.col("freq").cast("double") / f_max.cast("double")).alias("popularity"))


# Orders with more distinct products than this build their pairs in several tasks.
HOT_BASKET_SIZE = 2048
# Most hot orders whose split factors are broadcast (12 bytes each); beyond it, joined.
HOT_ORDERS_BROADCAST_LIMIT = 500_000


def hot_order_splits(baskets_df: DataFrame, hot_size: int = HOT_BASKET_SIZE) -> DataFrame | None:
    """(order_id, n_split) for orders holding more than `hot_size` distinct products, or
    None when there are none (the usual case, whose plans then stay unchanged).

    An order of s products gets ceil(s / hot_size) slices. The sizes come from one partial
    aggregation, so even an order holding a third of all lines is counted map-side. The
    split table is broadcast only while its counted size stays under the limit.
    """
    sizes = basket_sizes(baskets_df).filter(F.col("basket_size") > hot_size)
    splits = sizes.select(
        "order_id", F.ceil(F.col("basket_size") / F.lit(hot_size)).cast("int").alias("n_split")
    )
    n_hot = splits.count()
    if n_hot == 0:
        return None
    return F.broadcast(splits) if n_hot <= HOT_ORDERS_BROADCAST_LIMIT else splits


# Unordered pairs that one task counts. A task keeps its pairs in memory until they are combined.
PAIRS_PER_TASK = 1_000_000


def pair_tasks(baskets_df: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> int | None:
    """How many tasks the pairs of these baskets need, or None if the usual number will do.

    Adaptive execution sizes tasks by the baskets they read, which says little about the pairs they build.
    """
    size = F.col("basket_size").cast("double")
    n_pairs = basket_sizes(baskets_df).agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    n_tasks = math.ceil(n_pairs / pairs_per_task)
    return n_tasks if n_tasks > baskets_df.sparkSession.sparkContext.defaultParallelism else None


def join_within_orders(
    left: DataFrame, right: DataFrame, left_key: str, splits: DataFrame | None, n_tasks: int | None = None
) -> DataFrame:
    """Inner join of `left` and `right` on order_id, every pair of rows of one order.

    Without hot orders this is the plain join. Otherwise each hot order is cut into
    n_split slices: a left row goes to the slice given by the hash of its `left_key`
    column and each right row is copied to every slice of its order, so the pairs of one
    huge order are built by n_split tasks instead of one. Other orders keep one slice.
    `n_tasks`, if given, is the number of tasks that build the pairs.
    """

    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return rows if n_tasks is None else rows.repartition(n_tasks, *keys)

    if splits is None:
        return dealt(left, "order_id").join(dealt(right, "order_id"), "order_id")
    n = F.coalesce(F.col("n_split"), F.lit(1))
    sliced = left.join(splits, "order_id", "left").select(
        *left.columns, F.pmod(F.xxhash64(left_key), n).cast("int").alias("_slice")
    )
    copied = right.join(splits, "order_id", "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), n - 1)).alias("_slice")
    )
    keys = ["order_id", "_slice"]
    return dealt(sliced, *keys).join(dealt(copied, *keys), keys).drop("_slice")


def unordered_pair_counts(bf: DataFrame, splits: DataFrame | None = None, n_tasks: int | None = None) -> DataFrame:
    """Co-occurrence of unordered pairs item_a < item_b, carrying both frequencies.

    `bf` is (order_id, product_id, freq). Without hot orders the self-join on order_id
    shuffles the baskets once (both sides reuse the exchange); hot orders in `splits` are
    sliced over several tasks. Emitting each pair once halves the join output and the
    aggregation, and the partial aggregate combines hot pairs before the shuffle.
    """
    a = bf.select("order_id", F.col("product_id").alias("item_a"), F.col("freq").alias("f_a"))
    b = bf.select("order_id", F.col("product_id").alias("item_b"), F.col("freq").alias("f_b"))
    pairs = join_within_orders(a, b, "item_a", splits, n_tasks).filter(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b", "f_a", "f_b").agg(F.count(F.lit(1)).alias("co_count"))


def running_pair_counts(entered: DataFrame, n_periods: int) -> DataFrame:
    """(item_a, item_b, counts): orders with both products up to each period, for item_a < item_b.

    `entered` is (order_id, product_id, period), the period 0.. in which an order first holds a
    product. A pair exists from the later of its two periods on, so one join serves all periods.
    """
    a = entered.select("order_id", F.col("product_id").alias("item_a"), F.col("period").alias("period_a"))
    b = entered.select("order_id", F.col("product_id").alias("item_b"), F.col("period").alias("period_b"))
    pairs = join_within_orders(a, b, "item_a", hot_order_splits(entered), pair_tasks(entered)).filter(
        F.col("item_a") < F.col("item_b")
    )
    return _running_counts(pairs, ["item_a", "item_b"], F.greatest("period_a", "period_b"), n_periods)


def running_item_frequency(entered: DataFrame, n_periods: int) -> DataFrame:
    """(product_id, counts): orders containing each product up to each period."""
    return _running_counts(entered, ["product_id"], F.col("period"), n_periods)


def _running_counts(rows: DataFrame, keys: list[str], period: Column, n_periods: int) -> DataFrame:
    names = [f"_upto_{i}" for i in range(n_periods)]
    counts = rows.groupBy(*keys).agg(*[F.count_if(period <= i).alias(name) for i, name in enumerate(names)])
    return counts.select(*keys, F.array(*names).alias("counts"))


def pair_count_changes(held: DataFrame, changed: DataFrame) -> DataFrame:
    """(item_id, recommended_id, co_count): what changed baskets add to the pair counts.

    `held` is (order_id, product_id), the baskets before the change, of the changed orders at
    least; `changed` is (order_id, product_id, change) with 1 for a product gained and -1 for one
    lost. Only pairs with a changed product are built, once each; both directions follow from the
    counts. A lost pair meets `held` from both sides and itself once: -1 - 1 + 1 = -1.
    """
    left = changed.select("order_id", F.col("product_id").alias("item_a"), F.col("change").alias("change_a"))
    right = changed.select("order_id", F.col("product_id").alias("item_b"), F.col("change").alias("change_b"))
    kept = held.join(changed, "order_id", "left_semi").select("order_id", F.col("product_id").alias("item_b"))
    # A long-running order's earlier products are the large side: slice them, copy the changes.
    mixed = join_within_orders(kept, left, "item_b", hot_order_splits(kept)).filter(F.col("item_a") != F.col("item_b")).select(
        F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), F.col("change_a").alias("change")
    )
    both = join_within_orders(left, right, "item_a", hot_order_splits(changed), pair_tasks(changed)).filter(
        F.col("item_a") < F.col("item_b")
    ).select("item_a", "item_b", (F.col("change_a") * F.col("change_b")).alias("change"))
    counts = mixed.unionByName(both).groupBy("item_a", "item_b").agg(F.sum("change").alias("co_count"))
    ways = F.array(*[
        F.struct(F.col(a).alias("item_id"), F.col(b).alias("recommended_id")) for a, b in (("item_a", "item_b"), ("item_b", "item_a"))
    ])
    return counts.filter(F.col("co_count") != 0).select(F.inline(ways), "co_count")


def mirror_pairs(unordered: DataFrame) -> DataFrame:
    """Both directions of each unordered pair, as (item_id, recommended_id, co_count, f_i, f_j)."""
    fwd = F.struct(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("recommended_id"),
        F.col("f_a").alias("f_i"), F.col("f_b").alias("f_j"),
    )
    rev = F.struct(
        F.col("item_b").alias("item_id"), F.col("item_a").alias("recommended_id"),
        F.col("f_b").alias("f_i"), F.col("f_a").alias("f_j"),
    )
    return unordered.select(F.explode(F.array(fwd, rev)).alias("e"), "co_count").select(
        "e.item_id", "e.recommended_id", "co_count", "e.f_i", "e.f_j"
    )


# Orders of one seed after which its pairs go to a further task.
SEED_SLICE_ORDERS = 100_000


def laid_out_by_seed(edges: DataFrame, seed_orders: Column) -> DataFrame:
    """The same pairs, dealt out and sorted by seed, for tables that are ranked several times.

    A task that holds all pairs of a seed can cut them to the best K before anything is shuffled.
    The pairs of a seed bought in many orders (`seed_orders`) are dealt to several tasks.
    """
    slices = F.floor(seed_orders / F.lit(SEED_SLICE_ORDERS)) + 1
    return edges.repartition("item_id", F.pmod(F.xxhash64("recommended_id"), slices)).sortWithinPartitions("item_id")


@dataclass
class Cooccurrence:
    """Everything the six models need, computed once from the baskets.

    freq    (product_id, freq), the catalogue: every product in a basket
    edges   (item_id, recommended_id, co_count, f_i, f_j), observed ordered pairs, no self pairs
    n       N as a scalar column; f_max the largest frequency; p the catalogue size

    The scalars are scalar subqueries, built once so that a plan using them many times
    runs each subquery once; `with_totals` replaces them with their computed values.
    """

    baskets: DataFrame
    freq: DataFrame
    edges: DataFrame
    totals: dict | None = None

    def __post_init__(self) -> None:
        self._scalars: dict[str, Column] = {}

    def _scalar(self, name: str, build) -> Column:
        if self.totals is not None:
            return F.lit(self.totals[name])
        if name not in self._scalars:
            self._scalars[name] = build()
        return self._scalars[name]

    @property
    def n(self) -> Column:
        return self._scalar("n", lambda: n_orders(self.baskets))

    @property
    def f_max(self) -> Column:
        return self._scalar("f_max", lambda: self.freq.select(F.max("freq")).scalar())

    @property
    def p(self) -> Column:
        return self._scalar("p", lambda: self.freq.select(F.count(F.lit(1))).scalar())

    def with_totals(self) -> "Cooccurrence":
        """The same tables with N, f_max and P computed now (three single aggregates)."""
        n = self.baskets.agg(F.countDistinct("order_id").alias("n")).first()["n"]
        row = self.freq.agg(F.max("freq").alias("f_max"), F.count(F.lit(1)).alias("p")).first()
        totals = {"n": int(n), "f_max": int(row["f_max"] or 0), "p": int(row["p"])}
        return Cooccurrence(self.baskets, self.freq, self.edges, totals)


def cooccurrence(baskets_df: DataFrame, hot_size: int = HOT_BASKET_SIZE) -> Cooccurrence:
    """Build the frequency table and the observed-pair edge table from baskets.

    Frequencies are joined onto basket rows before the pair self-join, so the edge table
    carries f_i and f_j without two extra shuffles of the (much larger) pair table.
    """
    freq = item_frequency(baskets_df)
    return Cooccurrence(baskets=baskets_df, freq=freq, edges=cooccurrence_edges(baskets_df, freq, hot_size))


def cooccurrence_edges(baskets_df: DataFrame, freq: DataFrame, hot_size: int = HOT_BASKET_SIZE) -> DataFrame:
    """(item_id, recommended_id, co_count, f_i, f_j) for every observed ordered pair."""
    splits = hot_order_splits(baskets_df, hot_size)
    return mirror_pairs(unordered_pair_counts(baskets_df.join(freq, "product_id"), splits, pair_tasks(baskets_df)))


def pair_counts(co: Cooccurrence) -> DataFrame:
    """(item_id, recommended_id, co_count, support) for every observed ordered pair."""
    return co.edges.select(
        "item_id", "recommended_id", "co_count",
        F.try_divide(F.col("co_count").cast("double"), co.n.cast("double")).alias("support"),
    )


def pair_rule_metrics(co: Cooccurrence) -> DataFrame:
    """Association-rule measures of each observed rule item_id -> recommended_id."""
    c = F.col("co_count").cast("double")
    n = co.n.cast("double")
    return co.edges.select(
        "item_id", "recommended_id",
        (c / n).alias("support"),
        (c / F.col("f_i").cast("double")).alias("confidence"),
        (c * n / (F.col("f_i").cast("double") * F.col("f_j").cast("double"))).alias("lift"),
    )


def top_pairs(co: Cooccurrence, n_pairs: int = 100) -> DataFrame:
    """The `n_pairs` unordered pairs bought together most often.

    Ties go by item_a then item_b ascending. The limit is taken per partition first and
    merged, so only `n_pairs` rows are ever numbered in one place.
    """
    unordered = co.edges.filter(F.col("item_id") < F.col("recommended_id")).select(
        F.col("item_id").alias("item_a"), F.col("recommended_id").alias("item_b"), "co_count"
    )
    order = [F.desc("co_count"), F.asc("item_a"), F.asc("item_b")]
    top = unordered.orderBy(*order).limit(n_pairs)
    ranked = top.withColumn("pair_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "pair_rank", "item_a", "item_b", "co_count",
        F.try_divide(F.col("co_count").cast("double"), co.n.cast("double")).alias("support"),
    )
