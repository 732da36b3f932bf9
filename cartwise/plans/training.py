"""Training: the six models' lists and their stored scores.

`train_recommenders` is the whole job: read orders, keep accepted lines, build baskets,
count co-occurrence once, and store the lists and scores of every model. The other
functions are the lazy building blocks it is made of, usable on their own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import MODELS, Params, check_model
from cartwise.operators import evaluation as E
from cartwise.operators import ranking as R
from cartwise.operators import scores as S
from cartwise.plans.inputs import accepted_baskets, accepted_lines, shared_cooccurrence, single_use_cooccurrence
from cartwise.session import materialize, scratch_path
from cartwise.sources import store

log = logging.getLogger(__name__)


def recs(spark: SparkSession, root: str, model: str, params: Params = Params()) -> DataFrame:
    """Top-K lists of one model trained on all accepted lines."""
    return R.model_lists(shared_cooccurrence(accepted_baskets(spark, root)), check_model(model), params)


def recs_co(spark: SparkSession, root: str) -> DataFrame:
    """Products most often bought together with each product (raw co-occurrence)."""
    return recs(spark, root, "co")


def recs_cos(spark: SparkSession, root: str) -> DataFrame:
    """Related products by cosine similarity of order sets."""
    return recs(spark, root, "cos")


def recs_gc(spark: SparkSession, root: str) -> DataFrame:
    """Related products by asymmetric cosine (seed exponent alpha)."""
    return recs(spark, root, "gc")


def recs_lift(spark: SparkSession, root: str) -> DataFrame:
    """Related products by lift of joint purchase over independence."""
    return recs(spark, root, "lift")


def recs_pmi(spark: SparkSession, root: str) -> DataFrame:
    """Related products by pointwise mutual information, negatives kept."""
    return recs(spark, root, "pmi")


def recs_hybrid(spark: SparkSession, root: str) -> DataFrame:
    """Related products mixing asymmetric cosine with candidate popularity."""
    return recs(spark, root, "hybrid")


def all_lists(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """(model, item_id, recommended_id, rank_item, rank_score) for the six models; the
    shared co-occurrence is persisted once for all of them."""
    return R.all_model_lists(shared_cooccurrence(accepted_baskets(spark, root)), params)


def eligible_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the products that receive a list, with their best candidate score."""
    return R.eligible_seeds(all_lists(spark, root))


def top_k_all_seeds(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Best co-occurrence candidates of every catalogue product, without the threshold."""
    return R.model_lists(shared_cooccurrence(accepted_baskets(spark, root)), "co", params, thresholded=False)


def train_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model, products with a list and list rows produced by training."""
    return R.train_summary(all_lists(spark, root))


def saved_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored single-precision pair scores of the co, cos and lift models."""
    return S.all_stored_pair_scores(single_use_cooccurrence(spark, root), Params(), ("co", "cos", "lift"))


def saved_scores_gc(spark: SparkSession, root: str) -> DataFrame:
    """Stored pair scores of gc, with the seed exponent on both products."""
    return S.stored_pair_scores(single_use_cooccurrence(spark, root), "gc")


def saved_scores_pmi(spark: SparkSession, root: str) -> DataFrame:
    """Stored pair scores of pmi: positive PMI in single precision."""
    return S.stored_pair_scores(single_use_cooccurrence(spark, root), "pmi")


def saved_scores_hybrid(spark: SparkSession, root: str) -> DataFrame:
    """Stored hybrid pair scores with the base score of their candidate."""
    return S.hybrid_scores_with_base(single_use_cooccurrence(spark, root))


def train_recommenders(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    params: Params = Params(),
    models: tuple[str, ...] = MODELS,
) -> DataFrame:
    """Whole training job; returns the stored lists of all models read back.

    Writes, under `out_dir` (a new folder in the shared work folder when omitted), each
    model's lists, pair scores and base scores. They replace that model's earlier output all
    at once, also when the model now has no list.
    Co-occurrence is counted once and persisted for the six models. Logs N, P, the seeds
    per model and the share of training products without a co list.
    """
    out_dir = out_dir or scratch_path(spark, "train")
    # The raw tables are read once: baskets are written with their accepted line counts,
    # and the log's line count is summed from that much smaller table.
    ol = accepted_lines(spark, root)
    counted = materialize(ol.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n_lines")), "baskets")
    co = shared_cooccurrence(counted.select("order_id", "product_id"), written=True)
    tables = {
        store.LISTS: R.all_model_lists(co, params, models),
        store.PAIR_SCORES: S.all_stored_pair_scores(co, params, models),
        store.BASE_SCORES: S.all_stored_base_scores(co, params, models),
    }
    store.write(out_dir, tables, models)
    lists = store.read_lists(spark, out_dir, models)
    # One line of figures for the training log; all are single aggregates.
    n_lines = counted.agg(F.sum("n_lines")).first()[0] or 0
    summary = {r["model"]: r["n_seeds"] for r in R.train_summary(lists, models).collect()}
    cover = E.coverage(lists, co.baskets, ("co",)).first() if "co" in models else None
    log.info(
        "trained %s: lines=%s N=%s P=%s seeds=%s co_without_list_pct=%s",
        out_dir, n_lines, co.totals["n"], co.totals["p"], summary,
        cover["pct_without"] if cover else None,
    )
    return lists.select("model", "item_id", "recommended_id", "rank_item", "rank_score")


def save_model_scores(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    params: Params = Params(),
    models: tuple[str, ...] = MODELS,
) -> DataFrame:
    """Whole scoring job: store each model's pair scores and base scores; returns the
    stored pair scores read back."""
    out_dir = out_dir or scratch_path(spark, "scores")
    co = shared_cooccurrence(accepted_baskets(spark, root))
    tables = {
        store.PAIR_SCORES: S.all_stored_pair_scores(co, params, models),
        store.BASE_SCORES: S.all_stored_base_scores(co, params, models),
    }
    store.write(out_dir, tables, models)
    return store.read_pair_scores(spark, out_dir, models).select("model", "item_id", "recommended_id", "score")
