"""Stored scores: what the export reads instead of the ranking scores.

A model's stored scores form a dense P x P single-precision matrix in principle. It is kept
as two sparse tables that encode it without loss:

* pair scores  (model, item_id, recommended_id, score float), observed pairs only;
* base scores  (model, recommended_id, base_score float), the score of every unobserved
  pair ending in that candidate: 0 for five models, the popularity term for hybrid.

Self pairs are absent and score 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.config import MODELS, Params, check_model
from cartwise.functions.scoring import stored_base, stored_score, to_float32
from cartwise.operators.baskets import Cooccurrence
from cartwise.operators.numbering import number_rows


def stored_pair_scores(co: Cooccurrence, model: str, p: Params = Params()) -> DataFrame:
    """(model, item_id, recommended_id, score float) for every observed ordered pair."""
    check_model(model)
    return co.edges.select(
        F.lit(model).alias("model"), "item_id", "recommended_id",
        to_float32(stored_score(model, co.n, co.f_max, p)).alias("score"),
    )


def stored_base_scores(co: Cooccurrence, model: str, p: Params = Params()) -> DataFrame:
    """(model, recommended_id, base_score float), one row per catalogue product."""
    check_model(model)
    cat = co.freq.select(F.col("product_id").alias("recommended_id"), F.col("freq").alias("f_j"))
    return cat.select(
        F.lit(model).alias("model"), "recommended_id",
        to_float32(stored_base(model, co.f_max, p)).alias("base_score"),
    )


def all_stored_pair_scores(co: Cooccurrence, p: Params = Params(), models: tuple[str, ...] = MODELS) -> DataFrame:
    """The stored pair scores of several models; each model reads the pairs anew, so one can be had alone."""
    return reduce(DataFrame.unionAll, [stored_pair_scores(co, m, p) for m in models])


def all_stored_base_scores(co: Cooccurrence, p: Params = Params(), models: tuple[str, ...] = MODELS) -> DataFrame:
    out = None
    for m in models:
        s = stored_base_scores(co, m, p)
        out = s if out is None else out.unionByName(s)
    return out


def hybrid_scores_with_base(co: Cooccurrence, p: Params = Params()) -> DataFrame:
    """Stored hybrid pair scores, each with the base score of its candidate."""
    pairs = stored_pair_scores(co, "hybrid", p)
    base = stored_base_scores(co, "hybrid", p).select("recommended_id", "base_score")
    return pairs.join(base, "recommended_id").select(
        "model", "item_id", "recommended_id", "score", "base_score"
    )


def popularity_sums(pair_scores: DataFrame, base_scores: DataFrame) -> DataFrame:
    """(model, product_id, popularity): the column sums of each model's stored matrix.

    popularity_j adds the stored float32 score of every seed i != j, in double: the observed
    pairs plus (P - 1 - degree_j) unobserved pairs at the base score. Every catalogue
    product appears, also those with no pairs. P comes from a per-model count, one row per
    model, joined back as a broadcast.
    """
    observed = pair_scores.groupBy("model", "recommended_id").agg(
        F.sum(F.col("score").cast("double")).alias("_obs"), F.count(F.lit(1)).alias("_deg")
    )
    sizes = base_scores.groupBy("model").agg(F.count(F.lit(1)).alias("_p"))
    cat = base_scores.join(observed, ["model", "recommended_id"], "left").join(F.broadcast(sizes), "model")
    unobserved = (F.col("_p") - F.lit(1) - F.coalesce(F.col("_deg"), F.lit(0))).cast("double")
    return cat.select(
        "model",
        F.col("recommended_id").alias("product_id"),
        (F.coalesce(F.col("_obs"), F.lit(0.0)) + unobserved * F.col("base_score").cast("double")).alias("popularity"),
    )


def score_popularity(pair_scores: DataFrame, base_scores: DataFrame) -> DataFrame:
    """(product_id, popularity, pop_rank) of one model's stored scores, numbered in
    popularity order (descending, then id descending) in parallel over the catalogue."""
    pop = popularity_sums(pair_scores, base_scores).drop("model")
    ranked = number_rows(pop, [F.desc("popularity"), F.desc("product_id")], "pop_rank")
    return ranked.select("product_id", "popularity", F.col("pop_rank").cast("int").alias("pop_rank"))
