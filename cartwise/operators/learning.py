"""Learned weights for the six models' scores: how likely an order with one product also holds another.

Two logistic models share the work. One values pairs that were bought together before, by all six
scores; the other values new pairs by the only score they have, the candidate's popularity in the hybrid model.
Both are fitted on counts: what the scores of earlier orders say, against how often later orders held both products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.config import MODELS, Params
from cartwise.functions.scoring import rank_base, rank_score
from cartwise.operators.baskets import Cooccurrence
from cartwise.operators.numbering import first_rows
from cartwise.operators.ranking import pad_from_pool, rank_candidates
from cartwise.session import materialize


@dataclass(frozen=True)
class Weights:
    """An intercept and one weight for each input, for pairs seen before and for new ones."""

    seen: tuple[float, ...]
    new: tuple[float, ...]


# Used where later orders teach nothing: the share of the product's orders that held the other one,
# which the asymmetric cosine comes closest to, and next to nothing for new pairs.
UNTAUGHT = Weights(seen=(0.0, *(float(model == "gc") for model in MODELS)), new=(-20.0, 1.0))


def seen_inputs(co: Cooccurrence, p: Params) -> list[Column]:
    """The six scores of a pair of `co.edges`, on a logarithmic scale (which pmi has by itself)."""
    scores = {model: rank_score(model, co.n, co.f_max, p) for model in MODELS}
    return [score if model == "pmi" else F.log(score) for model, score in scores.items()]


def new_inputs(co: Cooccurrence, p: Params) -> list[Column]:
    """The popularity of a candidate, from its frequency `f_j`; with lam = 1 the hybrid score has none."""
    return [F.log(rank_base("hybrid", co.f_max, p)) if p.lam < 1 else F.lit(0.0)]


def chance(inputs: list[Column], weights: tuple[float, ...]) -> Column:
    total = F.lit(weights[0])
    for value, weight in zip(inputs, weights[1:], strict=True):
        total = total + value * F.lit(weight)
    return 1 / (1 + F.exp(-total))


def learn_weights(before: Cooccurrence, later: Cooccurrence, p: Params = Params()) -> Weights:
    """Fit the scores of `before` to the orders of `later`.

    Every pair of products known before counts, with one trial for each later order that holds the first
    product. New pairs are never listed: their trials are all trials of a candidate less those of its seen pairs.
    """
    orders = later.freq.join(before.freq.select("product_id"), "product_id").select(F.col("product_id").alias("item_id"), F.col("freq").alias("trials"))
    both = later.edges.select("item_id", "recommended_id", F.col("co_count").alias("hits"))
    # The fit passes over its rows many times, so what it counts is joined once and written.
    seen = materialize(before.edges.join(orders, "item_id").join(both, ["item_id", "recommended_id"], "left").select(
        "recommended_id", "co_count", "f_i", "f_j", "trials", F.coalesce("hits", F.lit(0)).alias("hits")
    ), "seen-pairs")
    of_seen = seen.groupBy("recommended_id").agg(F.sum("trials").alias("seen_trials"), F.sum("hits").alias("seen_hits"))
    of_all = both.join(orders, "item_id").groupBy("recommended_id").agg(F.sum("hits").alias("all_hits"))
    n_trials = orders.agg(F.sum("trials")).first()[0] or 0
    new = materialize(
        before.freq.select(F.col("product_id").alias("recommended_id"), F.col("freq").alias("f_j"))
        .join(of_seen, "recommended_id", "left").join(of_all, "recommended_id", "left")
        .join(orders.select(F.col("item_id").alias("recommended_id"), F.col("trials").alias("own")), "recommended_id", "left")
        .na.fill(0)
        .select(
            "f_j", (F.lit(n_trials) - F.col("own") - F.col("seen_trials")).alias("trials"),
            (F.col("all_hits") - F.col("seen_hits")).alias("hits"),
        ), "new-pairs",
    )
    return Weights(
        seen=_fitted(seen, seen_inputs(before, p)) or UNTAUGHT.seen, new=_fitted(new, new_inputs(before, p)) or UNTAUGHT.new
    )


def _fitted(counts: DataFrame, inputs: list[Column]) -> tuple[float, ...] | None:
    """Intercept and weights from rows with `trials` and `hits`; None if all trials ended alike."""
    ends = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("hits").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("trials") - F.col("hits")).cast("double").alias("weight")),
    )
    rows = counts.select(array_to_vector(F.array(*inputs)).alias("features"), F.inline(ends)).filter("weight > 0")
    if rows.select("label").distinct().count() < 2:
        return None
    # The scores overlap, so a trace of regularisation settles how they share the weight.
    model = LogisticRegression(weightCol="weight", regParam=1e-7, maxIter=200, tol=1e-9).fit(rows)
    return (float(model.intercept), *map(float, model.coefficients))


def learned_lists(co: Cooccurrence, weights: Weights, p: Params = Params()) -> DataFrame:
    """(item_id, recommended_id, rank_item, score): the k likeliest other products of each product with companions.

    A pair seen before is never valued below a new pair with the same candidate. So the k + 1 likeliest candidates of
    new pairs are enough to fill every list.
    """
    as_new = chance(new_inputs(co, p), weights.new)
    seen = co.edges.select(
        "item_id", "recommended_id", F.greatest(chance(seen_inputs(co, p), weights.seen), as_new).alias("score")
    )
    catalogue = co.freq.select(F.col("product_id").alias("recommended_id"), F.col("freq").alias("f_j"))
    pool = first_rows(
        catalogue.select("recommended_id", as_new.alias("score")), [F.desc("score"), F.desc("recommended_id")], p.k + 1, "slot"
    )
    seeds = co.edges.select("item_id").distinct().withColumn("n_slots", F.lit(p.k + 1))
    new = pad_from_pool(seeds, pool, co.edges.select("item_id", "recommended_id"))
    ranked = rank_candidates(seen.unionByName(new).withColumn("model", F.lit("learned")), p.k)
    return ranked.select("item_id", "recommended_id", "rank_item", F.col("rank_score").alias("score"))
