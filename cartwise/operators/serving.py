"""The serving table: trained lists filtered by stored score, backfilled and with a global
fallback.

Rows are (item_id, recommended_id, rank_item, score) in INT, INT, INT, FLOAT; item_id = -1
holds the global fallback served for products without a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.config import Params
from cartwise.functions.scoring import export_round

SERVING_COLUMNS = ("item_id", "recommended_id", "rank_item", "score")
GLOBAL_ITEM = -1

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def checked_int(col: str) -> Column:
    """Cast an id to INT, failing the job on ids outside 32-bit integers."""
    c = F.col(col)
    out_of_range = (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))
    return F.when(out_of_range, F.raise_error(F.concat(F.lit(f"{col} outside INT range: "), c.cast("string")))).otherwise(
        c.cast("int")
    )


def serving_rows(df: DataFrame) -> DataFrame:
    """The serving columns as INT, INT, INT, FLOAT (other columns dropped)."""
    return df.select(
        checked_int("item_id").alias("item_id"),
        checked_int("recommended_id").alias("recommended_id"),
        F.col("rank_item").cast("int").alias("rank_item"),
        F.col("score").cast("float").alias("score"),
    )


def with_stored_scores(lists: DataFrame, pair_scores: DataFrame, base_scores: DataFrame) -> DataFrame:
    """Adds each list entry's `stored_score`; ids outside the catalogue are skipped."""
    catalogue = base_scores.select("model", F.col("recommended_id").alias("item_id"))
    known = lists.join(catalogue, ["model", "item_id"], "left_semi").join(
        base_scores.select("model", "recommended_id", "base_score"), ["model", "recommended_id"], "inner"
    )
    pairs = pair_scores.select("model", "item_id", "recommended_id", F.col("score").alias("_pair"))
    scored = known.join(pairs, ["model", "item_id", "recommended_id"], "left")
    return scored.withColumn("stored_score", F.coalesce("_pair", "base_score")).drop("_pair", "base_score")


def confident_rows(lists: DataFrame, pair_scores: DataFrame, base_scores: DataFrame, p: Params = Params()) -> DataFrame:
    """List entries whose stored score is above the threshold, renumbered in list order.

    All inputs carry a `model` column, so several models are served in one plan.
    lists (model, item_id, recommended_id, rank_item); pair_scores (model, item_id,
    recommended_id, score); base_scores (model, recommended_id, base_score), one row per
    catalogue product. Ids outside the catalogue are skipped. Lists that carry their
    `stored_score` are not joined to the score tables. Scores are compared as the
    double value of the stored float. Output (model, item_id, recommended_id, rank_item,
    score) with score rounded half-even to 6 places; kept rows stay in list order even when
    scores rise with rank.
    """
    scored = lists if "stored_score" in lists.columns else with_stored_scores(lists, pair_scores, base_scores)
    passing = scored.withColumn("_s", F.col("stored_score").cast("double")).filter(F.col("_s") > F.lit(float(p.threshold)))
    w = Window.partitionBy("model", "item_id").orderBy("rank_item")
    renum = passing.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= p.k)
    return renum.select(
        "model", "item_id", "recommended_id", F.col("_r").cast("int").alias("rank_item"),
        export_round(F.col("_s")).alias("score"),
    )


def popularity_pool(popularity: DataFrame, n: int) -> DataFrame:
    """Per model, the first n products of the popularity order:
    (model, slot, recommended_id, popularity). At most n rows per model."""
    w = Window.partitionBy("model").orderBy(F.desc("popularity"), F.desc("product_id"))
    ranked = popularity.withColumn("slot", F.row_number().over(w)).filter(F.col("slot") <= n)
    return ranked.select("model", "slot", F.col("product_id").alias("recommended_id"), "popularity")


def backfill_rows(lists: DataFrame, kept: DataFrame, popularity: DataFrame, base_scores: DataFrame, p: Params = Params()) -> DataFrame:
    """Popular products that fill each listed seed up to K entries after the threshold.

    Seeds with a list and n < K kept rows get the popularity order minus the seed and its
    kept products, as ranks n+1..K. No threshold applies, so a dropped entry may return.
    Only the first K+1 popular products of each model can be needed; that pool is broadcast.
    """
    k = p.k
    catalogue = base_scores.select("model", F.col("recommended_id").alias("item_id"))
    seeds = lists.filter(F.col("rank_item") == 1).select("model", "item_id").join(
        catalogue, ["model", "item_id"], "left_semi"
    )
    n_kept = kept.groupBy("model", "item_id").agg(F.count(F.lit(1)).alias("n_kept"))
    needy = seeds.join(n_kept, ["model", "item_id"], "left").select(
        "model", "item_id", F.coalesce(F.col("n_kept"), F.lit(0)).alias("n_kept")
    ).filter(F.col("n_kept") < k)
    pool = popularity_pool(popularity, k + 1)
    slots = needy.select("model", "item_id", "n_kept", F.explode(F.sequence(F.lit(1), F.lit(k + 1))).alias("slot"))
    cands = slots.join(F.broadcast(pool), ["model", "slot"]).filter(F.col("recommended_id") != F.col("item_id"))
    cands = cands.join(
        kept.select("model", "item_id", "recommended_id"), ["model", "item_id", "recommended_id"], "left_anti"
    )
    w = Window.partitionBy("model", "item_id").orderBy("slot")
    filled = cands.withColumn("_r", F.row_number().over(w)).withColumn("rank_item", F.col("n_kept") + F.col("_r"))
    filled = filled.filter(F.col("rank_item") <= k)
    return filled.select(
        "model", "item_id", "recommended_id", F.col("rank_item").cast("int").alias("rank_item"),
        export_round(F.col("popularity")).alias("score"),
    )


def global_rows(popularity: DataFrame, p: Params = Params()) -> DataFrame:
    """Per model, the K most popular products under item_id = -1."""
    pool = popularity_pool(popularity, p.k)
    return pool.select(
        "model", F.lit(GLOBAL_ITEM).cast("long").alias("item_id"), "recommended_id",
        F.col("slot").cast("int").alias("rank_item"), export_round(F.col("popularity")).alias("score"),
    )


def serving_table(lists: DataFrame, pair_scores: DataFrame, base_scores: DataFrame, popularity: DataFrame, p: Params = Params()) -> DataFrame:
    """(model, item_id, recommended_id, rank_item, score): kept rows, backfill and the
    global fallback of every model present, as INT, INT, INT, FLOAT."""
    kept = confident_rows(lists, pair_scores, base_scores, p)
    fill = backfill_rows(lists, kept, popularity, base_scores, p)
    rows = kept.unionByName(fill).unionByName(global_rows(popularity, p))
    return rows.select(
        "model",
        checked_int("item_id").alias("item_id"),
        checked_int("recommended_id").alias("recommended_id"),
        F.col("rank_item").cast("int").alias("rank_item"),
        F.col("score").cast("float").alias("score"),
    )


def serve_lookup(serving: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """The served list of every catalogue product, with the global list when it has none.

    (product_id, recommended_id, rank_item, score, source); source is 'list' or 'global'.
    The global list has at most k rows, so it is broadcast to the products lacking a list.
    """
    products = catalogue.select("product_id")
    own = serving.filter(F.col("item_id") != GLOBAL_ITEM).withColumn("product_id", F.col("item_id").cast("long"))
    listed = products.join(own, "product_id", "inner").select(
        "product_id", "recommended_id", "rank_item", "score", F.lit("list").alias("source")
    )
    glob = serving.filter(F.col("item_id") == GLOBAL_ITEM).select(
        F.col("rank_item").alias("slot"), "recommended_id", "rank_item", "score"
    )
    lacking = products.join(own.select("product_id"), "product_id", "left_anti")
    slots = lacking.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("slot"))
    fallback = slots.join(F.broadcast(glob), "slot").select(
        "product_id", "recommended_id", "rank_item", "score", F.lit("global").alias("source")
    )
    return listed.unionByName(fallback)
