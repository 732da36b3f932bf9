"""Personal lists: what goes best with everything a customer has bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.evaluation import METRIC_COLUMNS, hits_upto, psum_upto
from cartwise.session import materialize

# Places of the popularity order that are broadcast; only customers who bought most of them look further.
SHALLOW = 1_000


def bought_products(order_lines_df: DataFrame) -> DataFrame:
    """(customer_id, product_id): what each known customer has bought."""
    return order_lines_df.filter(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()


def personal_candidates(bought: DataFrame, lists: DataFrame, k: int = 5) -> DataFrame:
    """(customer_id, recommended_id, rank_item, score): up to k products that the lists of a customer's
    products name and the customer has not bought, by the sum of their scores.

    Scores are summed before the shuffle by customer and product."""
    named = (
        bought.join(lists.select(F.col("item_id").cast("long").alias("product_id"), "recommended_id", "score"), "product_id")
        .groupBy("customer_id", F.col("recommended_id").cast("long").alias("recommended_id"))
        .agg(F.sum(F.col("score").cast("double")).alias("score"))
    )
    new = named.join(bought.withColumnRenamed("product_id", "recommended_id"), ["customer_id", "recommended_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.desc("recommended_id"))
    return new.withColumn("rank_item", F.row_number().over(order)).filter(F.col("rank_item") <= k).select(
        "customer_id", "recommended_id", "rank_item", "score"
    )


def popular_products(known: DataFrame, needs: DataFrame, popularity: DataFrame, shallow: int = SHALLOW) -> DataFrame:
    """(customer_id, recommended_id, place, score): each customer's `missing` most popular products that are not `known`.

    known (customer_id, product_id); needs (customer_id, missing); popularity (product_id, popularity, pop_rank).
    A customer with n known products finds the missing ones among the first n + missing, so the
    depth follows the customer, and all depths together are no more than the rows of `known` and of the result.
    """
    sizes = known.groupBy("customer_id").agg(F.count("*").alias("n_known"))
    depths = needs.join(sizes, "customer_id", "left").select(
        "customer_id", "missing", (F.coalesce("n_known", F.lit(0)) + F.col("missing")).alias("depth")
    )
    pool = popularity.select(F.col("pop_rank").cast("long").alias("slot"), F.col("product_id").alias("recommended_id"), F.col("popularity").alias("score"))

    def slots(first, last) -> DataFrame:
        reached = depths.filter(F.col("depth") >= first)
        return reached.select("customer_id", "missing", F.explode(F.sequence(F.lit(first).cast("long"), last)).alias("slot"))

    # The first places are asked for by every customer and would meet in few tasks.
    near = slots(1, F.least("depth", F.lit(shallow))).join(F.broadcast(pool.filter(F.col("slot") <= shallow)), "slot")
    far = slots(shallow + 1, F.col("depth")).join(pool.filter(F.col("slot") > shallow), "slot")
    free = near.unionByName(far).join(known.withColumnRenamed("product_id", "recommended_id"), ["customer_id", "recommended_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("slot"))
    return free.withColumn("place", place).filter(F.col("place") <= F.col("missing")).select("customer_id", "recommended_id", "place", "score")


def personal_lists(bought: DataFrame, lists: DataFrame, popularity: DataFrame, k: int = 5, shallow: int = SHALLOW) -> DataFrame:
    """(customer_id, recommended_id, rank_item, score): k products for every customer, none bought before.

    Short lists are filled with popular products, whose score is their popularity. Only a small
    catalogue leaves a list short.
    """
    own = personal_candidates(bought, lists, k)
    n_own = own.groupBy("customer_id").agg(F.count("*").alias("n_own"))
    needs = bought.select("customer_id").distinct().join(n_own, "customer_id", "left").select(
        "customer_id", F.coalesce("n_own", F.lit(0)).alias("n_own"), (k - F.coalesce("n_own", F.lit(0))).alias("missing")
    ).filter("missing > 0")
    short = needs.select("customer_id")
    known = bought.unionByName(own.select("customer_id", F.col("recommended_id").alias("product_id"))).join(short, "customer_id", "left_semi")
    filled = popular_products(known, needs.drop("n_own"), popularity, shallow).join(needs, "customer_id").select(
        "customer_id", "recommended_id", (F.col("n_own") + F.col("place")).cast("int").alias("rank_item"), "score"
    )
    return own.unionByName(filled)


def list_quality(lists: dict[str, DataFrame], truth: DataFrame, k: int = 5) -> DataFrame:
    """(list_name, n_cases, recall_at_k, hit_rate_at_k, precision_at_k, map_at_k): how well lists of k products for
    each customer predict the truth, (customer_id, product_id).

    A case is a customer with a truth and an entry in the first of the lists. Only hits are shuffled; the
    other cases add nothing but their number. Without cases the metrics are null.
    """
    with_list = next(iter(lists.values())).select("customer_id").distinct()
    truth = materialize(truth.join(with_list, "customer_id", "left_semi"), "truth")
    sizes = truth.groupBy("customer_id").agg(F.count("*").alias("n_true"))
    n_cases = sizes.count()
    spark = truth.sparkSession
    hits = None
    for name, entries in lists.items():
        found = entries.select("customer_id", F.col("recommended_id").alias("product_id"), "rank_item").join(
            truth, ["customer_id", "product_id"]
        ).select(F.lit(name).alias("list_name"), "customer_id", "rank_item")
        hits = found if hits is None else hits.unionByName(found)
    ranks = hits.groupBy("list_name", "customer_id").agg(F.array_sort(F.collect_list("rank_item")).alias("ranks")).join(
        sizes, "customer_id"
    ).select("list_name", "n_true", hits_upto(F.col("ranks"), k).alias("hits"), psum_upto(F.col("ranks"), k).alias("psum"))
    sums = ranks.groupBy("list_name").agg(
        F.sum(F.col("hits") / F.col("n_true")).alias("recall_at_k"), F.count("*").cast("double").alias("hit_rate_at_k"),
        F.sum(F.col("hits") / k).alias("precision_at_k"), F.sum(F.col("psum") / F.col("n_true")).alias("map_at_k"),
    )
    names = spark.createDataFrame([(name, n_cases) for name in lists], "list_name string, n_cases long")
    return names.join(sums, "list_name", "left").select(
        "list_name", "n_cases", *[F.try_divide(F.coalesce(m, F.lit(0.0)), F.col("n_cases")).alias(m) for m in METRIC_COLUMNS[1:]]
    )
