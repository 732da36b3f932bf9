"""Offline evaluation of recommendation lists on holdout baskets.

A case is one (order, seed) where the basket holds at least two products and the seed has
a list; its truth is the rest of the basket (n_true products). Seeds without a list are
skipped, not counted as misses. Per case, hits are list entries among the first K that lie
in the truth, and psum adds (hits at or above the rank) / rank over the hit entries.

  recall    = mean(hits / n_true)      hit_rate = mean(hits > 0)
  precision = mean(hits / K)           map      = mean(psum / n_true)

Average precision divides by n_true, not by min(K, n_true). Means over no cases are NULL.

Each case meets its seed's lists with the whole basket in one array, and the hits' ranks form an
array of at most K elements. Only orders too large for that are paired product by product.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.config import MODELS
from cartwise.operators.baskets import HOT_BASKET_SIZE, basket_sizes, hot_order_splits, join_within_orders

METRIC_COLUMNS = ("n_cases", "recall_at_k", "hit_rate_at_k", "precision_at_k", "map_at_k")


def list_seeds(lists: DataFrame, key: str = "model") -> DataFrame:
    """(key, item_id) for every seed with a list (its rank-1 row is unique)."""
    return lists.filter(F.col("rank_item") == 1).select(key, "item_id")


def eval_cases(lists: DataFrame, baskets_df: DataFrame, key: str = "model", sampled: Column | None = None) -> DataFrame:
    """(key, order_id, item_id, n_true): one row per evaluation case, of those `sampled` if given.

    `key` names the column that tells list sets apart (the model, or a parameter variant).
    """
    sizes = basket_sizes(baskets_df).filter(F.col("basket_size") >= 2)
    sized = baskets_df.join(sizes, "order_id").select(
        "order_id", F.col("product_id").alias("item_id"), (F.col("basket_size") - 1).cast("int").alias("n_true")
    )
    cases = sized if sampled is None else sized.filter(sampled)
    return cases.join(list_seeds(lists, key), "item_id").select(key, "order_id", "item_id", "n_true")


def basket_pairs(baskets_df: DataFrame, hot_size: int = HOT_BASKET_SIZE, sampled: Column | None = None) -> DataFrame:
    """(order_id, item_id, recommended_id): ordered pairs of distinct products per order.
    `sampled`, a condition on order_id and item_id, keeps only some of the first products.
    Orders larger than `hot_size` are paired in several tasks."""
    a = baskets_df.select("order_id", F.col("product_id").alias("item_id"))
    if sampled is not None:
        a = a.filter(sampled)
    b = baskets_df.select("order_id", F.col("product_id").alias("recommended_id"))
    pairs = join_within_orders(a, b, "item_id", hot_order_splits(baskets_df, hot_size))
    return pairs.filter(F.col("item_id") != F.col("recommended_id"))


def _cases_of_whole_baskets(
    lists: DataFrame, baskets_df: DataFrame, k: int, key: str, sampled: Column | None, hits_only: bool
) -> DataFrame:
    """(key, order_id, item_id, n_true, ranks): each case with a list, its basket beside it in one array.

    A basket's products travel together, so that neither pairs nor hits are shuffled one by one.
    """
    orders = baskets_df.groupBy("order_id").agg(F.collect_list("product_id").alias("basket")).filter(F.size("basket") > 1)
    cases = orders.select("order_id", F.explode("basket").alias("item_id"), "basket")
    cases = cases if sampled is None else cases.filter(sampled)
    entries = lists.filter(F.col("rank_item") <= k).groupBy("item_id", key).agg(
        F.array_sort(F.collect_list(F.struct("rank_item", "recommended_id"))).alias("entries")
    )
    met = cases.join(entries, "item_id")
    # A list has at most k entries. Each is looked up by itself, which compiled code does; 0 marks a miss.
    places = [F.get("entries", F.lit(i)) for i in range(k)]
    looked_up = F.array(*[
        F.when(F.array_contains("basket", entry["recommended_id"]), entry["rank_item"]).otherwise(0) for entry in places
    ])
    found = met.withColumn("ranks", F.array_remove(looked_up, 0))
    return (found.filter(F.size("ranks") > 0) if hits_only else found).select(
        key, "order_id", "item_id", (F.size("basket") - 1).alias("n_true"), "ranks"
    )


def _cases_by_pair(
    lists: DataFrame, baskets_df: DataFrame, k: int, key: str, sampled: Column | None, hits_only: bool
) -> DataFrame:
    """The same for orders too large for one array: their pairs are built by several tasks."""
    entries = lists.filter(F.col("rank_item") <= k).select(key, "item_id", "recommended_id", "rank_item")
    hits = basket_pairs(baskets_df, sampled=sampled).join(entries, ["item_id", "recommended_id"])
    per_case = hits.groupBy(key, "order_id", "item_id").agg(F.array_sort(F.collect_list("rank_item")).alias("ranks"))
    cases = eval_cases(lists, baskets_df, key, sampled)
    return cases.join(per_case, [key, "order_id", "item_id"], "inner" if hits_only else "left").select(
        key, "order_id", "item_id", "n_true",
        F.coalesce(F.col("ranks"), F.array().cast("array<int>")).alias("ranks"),
    )


def case_hit_ranks(
    lists: DataFrame, baskets_df: DataFrame, k: int, key: str = "model", sampled: Column | None = None,
    hits_only: bool = False,
) -> DataFrame:
    """(key, order_id, item_id, n_true, ranks): the sorted ranks (<= k) of each case's hits; with
    `hits_only`, of the cases that have one."""
    hot = hot_order_splits(baskets_df)
    if hot is None:
        return _cases_of_whole_baskets(lists, baskets_df, k, key, sampled, hits_only)
    usual = _cases_of_whole_baskets(lists, baskets_df.join(hot, "order_id", "left_anti"), k, key, sampled, hits_only)
    return usual.unionByName(
        _cases_by_pair(lists, baskets_df.join(hot, "order_id", "left_semi"), k, key, sampled, hits_only)
    )


def _first_places(ranks: Column, k: Column | int, longest: int | None) -> list[tuple[Column, Column]]:
    """(rank, whether it is a hit at rank <= k) for each place where the sorted ranks can hold one."""
    places = [F.get(ranks, F.lit(i)) for i in range(k if longest is None else longest)]
    return [(rank, rank <= k) for rank in places]


def hits_upto(ranks: Column, k: Column | int, longest: int | None = None) -> Column:
    """How many of the sorted ranks are at most k; `longest` is the largest k if k is a column."""
    hits = [F.when(hit, 1).otherwise(0) for _, hit in _first_places(ranks, k, longest)]
    return reduce(Column.__add__, hits).cast("int")


def psum_upto(ranks: Column, k: Column | int, longest: int | None = None) -> Column:
    """Sum over the hits at rank r <= k of (hits at ranks <= r) / r; ranks are sorted."""
    terms = [
        F.when(hit, F.lit(float(i)) / rank.cast("double")).otherwise(0.0)
        for i, (rank, hit) in enumerate(_first_places(ranks, k, longest), 1)
    ]
    return reduce(Column.__add__, terms)


def case_hits(
    lists: DataFrame, baskets_df: DataFrame, k: int = 5, key: str = "model", sampled: Column | None = None
) -> DataFrame:
    """(key, order_id, item_id, n_true, hits, psum) per case."""
    ranks = case_hit_ranks(lists, baskets_df, k, key, sampled)
    return ranks.select(
        key, "order_id", "item_id", "n_true",
        hits_upto(F.col("ranks"), k).alias("hits"), psum_upto(F.col("ranks"), k).alias("psum"),
    )


def key_table(spark, key: str, values) -> DataFrame:
    """A small table of the list-set names (six models, or a parameter grid)."""
    if all(isinstance(v, str) for v in values):
        return spark.createDataFrame([(v,) for v in values], f"{key} string")
    return spark.createDataFrame([(int(v),) for v in values], f"{key} int")


def case_counts(lists: DataFrame, baskets_df: DataFrame, key: str = "model") -> DataFrame:
    """(key, n_cases): evaluation cases, from the number of baskets that hold each listed product."""
    sizes = basket_sizes(baskets_df).filter(F.col("basket_size") >= 2).select("order_id")
    held = baskets_df.join(sizes, "order_id").groupBy(F.col("product_id").alias("item_id")).agg(F.count(F.lit(1)).alias("n"))
    return list_seeds(lists, key).join(held, "item_id").groupBy(key).agg(F.sum("n").alias("n_cases"))


def _metrics(lists: DataFrame, baskets_df: DataFrame, ks: tuple[int, ...], names: tuple, key: str) -> DataFrame:
    """(key, k, *METRIC_COLUMNS) for every named list set and length, from lists of length max(ks).

    A list of length k is the first k entries of the longer list (same threshold, same ties), so one
    pass finds all hit ranks and each k filters them. Cases without a hit add nothing to the
    sums; they only count in the means' denominators.
    """
    per_k = case_hit_ranks(lists, baskets_df, max(ks), key, hits_only=True).select(
        key, "n_true", "ranks", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
    )
    n_true, hits = F.col("n_true").cast("double"), F.col("hits").cast("double")
    sums = per_k.select(
        key, "k", "n_true", hits_upto(F.col("ranks"), F.col("k"), max(ks)).alias("hits"),
        psum_upto(F.col("ranks"), F.col("k"), max(ks)).alias("psum"),
    ).groupBy(key, "k").agg(
        F.sum(hits / n_true).alias("recall_at_k"), F.count_if(hits > 0).alias("hit_rate_at_k"),
        F.sum(hits / F.col("k")).alias("precision_at_k"), F.sum(F.col("psum") / n_true).alias("map_at_k"),
    )
    wanted = key_table(lists.sparkSession, key, names).withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    out = wanted.join(case_counts(lists, baskets_df, key), key, "left").join(sums, [key, "k"], "left")
    n_cases = F.coalesce("n_cases", F.lit(0)).cast("long")
    means = [F.try_divide(F.coalesce(name, F.lit(0)).cast("double"), n_cases.cast("double")).alias(name) for name in METRIC_COLUMNS[1:]]
    return out.select(key, "k", n_cases.alias("n_cases"), *means)


def compare_models(
    lists: DataFrame, baskets_df: DataFrame, k: int = 5, models: tuple = MODELS, key: str = "model"
) -> DataFrame:
    """(key, n_cases, recall_at_k, hit_rate_at_k, precision_at_k, map_at_k), one row per
    list set named in `models`, with n_cases 0 and NULL means when it has no case."""
    return _metrics(lists, baskets_df, (k,), models, key).drop("k")


def metrics_by_k(lists: DataFrame, baskets_df: DataFrame, ks: tuple[int, ...], models: tuple[str, ...] = MODELS) -> DataFrame:
    """The four metrics for every list length in `ks`, from lists of length max(ks)."""
    return _metrics(lists, baskets_df, ks, models, "model").select("k", "model", *METRIC_COLUMNS)


def per_seed_metrics(lists: DataFrame, baskets_df: DataFrame, k: int = 5) -> DataFrame:
    """(model, item_id, n_cases, recall, hit_rate, ap) for seeds with at least one case."""
    hits = case_hits(lists, baskets_df, k)
    h = F.col("hits").cast("double")
    n_true = F.col("n_true").cast("double")
    return hits.groupBy("model", "item_id").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.avg(h / n_true).alias("recall"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("psum") / n_true).alias("ap"),
    )


def coverage(lists: DataFrame, baskets_df: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """(model, n_products, n_without, pct_without): test products that get no list."""
    products = baskets_df.select("product_id").distinct()
    spark = lists.sparkSession
    names = key_table(spark, "model", models)
    # One row per (model, test product): a bounded product of the six model names.
    per_model = products.select("product_id", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    seeds = list_seeds(lists).select("model", F.col("item_id").alias("product_id"), F.lit(True).alias("_has"))
    joined = per_model.join(seeds, ["model", "product_id"], "left")
    counts = joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count(F.when(F.col("_has").isNull(), 1)).alias("n_without"),
    )
    out = names.join(counts, "model", "left").select(
        "model",
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        F.coalesce("n_without", F.lit(0)).cast("long").alias("n_without"),
    )
    return out.withColumn(
        "pct_without",
        F.try_divide(F.lit(100.0) * F.col("n_without").cast("double"), F.col("n_products").cast("double")),
    )


def uncovered_items(lists: DataFrame, baskets_df: DataFrame, model: str = "co") -> DataFrame:
    """(product_id) of every test product without a list of `model`."""
    products = baskets_df.select("product_id").distinct()
    seeds = list_seeds(lists).filter(F.col("model") == model).select(F.col("item_id").alias("product_id"))
    return products.join(seeds, "product_id", "left_anti")


def model_list_overlap(lists: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """(model_a, model_b, n_seeds, mean_jaccard, same_top1) per unordered model pair.

    Each seed has at most one list per model, so the self-join on the seed emits at most
    15 model pairs per seed.
    """
    per = lists.groupBy("model", "item_id").agg(
        F.collect_set("recommended_id").alias("recs"), F.min_by("recommended_id", "rank_item").alias("top1")
    )
    a = per.select(F.col("model").alias("model_a"), "item_id", F.col("recs").alias("ra"), F.col("top1").alias("ta"))
    b = per.select(F.col("model").alias("model_b"), "item_id", F.col("recs").alias("rb"), F.col("top1").alias("tb"))
    pairs = a.join(b, "item_id").filter(F.col("model_a") < F.col("model_b"))
    jac = F.size(F.array_intersect("ra", "rb")).cast("double") / F.size(F.array_union("ra", "rb")).cast("double")
    agg = pairs.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n_seeds"),
        F.avg(jac).alias("mean_jaccard"),
        F.avg((F.col("ta") == F.col("tb")).cast("double")).alias("same_top1"),
    )
    spark = lists.sparkSession
    names = spark.createDataFrame(
        [tuple(sorted(pair)) for pair in combinations(models, 2)], "model_a string, model_b string"
    )
    return names.join(agg, ["model_a", "model_b"], "left").select(
        "model_a", "model_b", F.coalesce("n_seeds", F.lit(0)).cast("long").alias("n_seeds"),
        "mean_jaccard", "same_top1",
    )
