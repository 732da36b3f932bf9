"""Evaluation jobs and backtests.

The in-sample reports evaluate lists trained on all accepted lines against baskets of the
same lines, as the training report does. The backtests train on lines before a cutoff and
evaluate on baskets rebuilt from the lines after it, a clean holdout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import EVAL_CUTOFF, MODELS, Params
from cartwise.operators import evaluation as E
from cartwise.operators import lines as L
from cartwise.operators import ranking as R
from cartwise.operators.baskets import baskets
from cartwise.operators.significance import model_differences
from cartwise.plans.export import ModelArtifacts
from cartwise.plans.inputs import accepted_lines, cooccurrence_before, dated_lines, shared_cooccurrence
from cartwise.plans.training import train_recommenders
from cartwise.session import materialize, scratch_path
from cartwise.sources import store


def _in_sample(spark: SparkSession, root: str, params: Params = Params()):
    co = shared_cooccurrence(baskets(accepted_lines(spark, root)))
    return materialize(R.all_model_lists(co, params)), co.baskets


def eval_cases(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation cases of the six models on all accepted orders."""
    lists, bk = _in_sample(spark, root)
    return E.eval_cases(lists, bk)


def case_hits(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Hits and average-precision sums per evaluation case."""
    lists, bk = _in_sample(spark, root, params)
    return E.case_hits(lists, bk, params.k)


def compare_models(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """The four metrics at K for the six models over all accepted orders."""
    lists, bk = _in_sample(spark, root, params)
    return E.compare_models(lists, bk, params.k)


def compare_models_since(spark: SparkSession, root: str, cutoff: str = EVAL_CUTOFF, params: Params = Params()) -> DataFrame:
    """The four metrics on baskets rebuilt from lines at or after the cutoff."""
    ol = dated_lines(spark, root)
    lists = materialize(R.all_model_lists(shared_cooccurrence(baskets(ol)), params))
    return E.compare_models(lists, baskets(L.lines_since(ol, cutoff)), params.k)


def evaluate_stored(
    spark: SparkSession, store_dir: str, root: str, cutoff: str = EVAL_CUTOFF, k: int = 5,
    models: tuple[str, ...] = MODELS,
) -> DataFrame:
    """Whole evaluation job on stored lists: fails when any model's lists are missing;
    reports the metrics on all holdout orders (period 'all') and since the cutoff ('since')."""
    lists = store.read_lists(spark, store_dir, models)
    # The raw tables are read once. Each basket row keeps the time of its latest accepted
    # line; the row is in the baskets rebuilt since the cutoff exactly when that time is.
    dated = materialize(
        accepted_lines(spark, root).groupBy("order_id", "product_id").agg(F.max("dt").alias("dt")), "eval-baskets"
    )
    whole_bk = dated.select("order_id", "product_id")
    since_bk = L.lines_since(dated, cutoff).select("order_id", "product_id")
    whole = E.compare_models(lists, whole_bk, k, models).select(F.lit("all").alias("period"), "*")
    since = E.compare_models(lists, since_bk, k, models).select(F.lit("since").alias("period"), "*")
    return whole.unionByName(since)


def evaluate_recommenders(
    spark: SparkSession, root: str, store_dir: str | None = None, cutoff: str = EVAL_CUTOFF, params: Params = Params()
) -> DataFrame:
    """Train and store the six models on `root`, then run the evaluation job on the store."""
    store_dir = store_dir or scratch_path(spark, "store")
    train_recommenders(spark, root, store_dir, params)
    return evaluate_stored(spark, store_dir, root, cutoff, params.k)


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of test products that the co model gives no list."""
    co = shared_cooccurrence(baskets(accepted_lines(spark, root)))
    return E.coverage(R.model_lists(co, "co").withColumn("model", F.lit("co")), co.baskets, ("co",)).drop("model")


def uncovered_items(spark: SparkSession, root: str) -> DataFrame:
    """Every test product without a co list."""
    co = shared_cooccurrence(baskets(accepted_lines(spark, root)))
    co_lists = R.model_lists(co, "co").withColumn("model", F.lit("co"))
    return E.uncovered_items(co_lists, co.baskets, "co")


def coverage_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of test products for each of the six models."""
    lists, bk = _in_sample(spark, root)
    return E.coverage(lists, bk)


def per_seed_metrics(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """How well each seed's list predicts the rest of the baskets it appears in."""
    lists, bk = _in_sample(spark, root, params)
    return E.per_seed_metrics(lists, bk, params.k)


def model_list_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of the six models' lists for shared seeds, per model pair."""
    lists, _ = _in_sample(spark, root)
    return E.model_list_overlap(lists)


def _split(spark: SparkSession, root: str, cutoff: str):
    """Training baskets (persisted with their co-occurrence) and holdout baskets."""
    ol = dated_lines(spark, root)
    co = shared_cooccurrence(baskets(L.lines_before(ol, cutoff)))
    return co, baskets(L.lines_since(ol, cutoff))


def time_split_backtest(spark: SparkSession, root: str, cutoff: str = EVAL_CUTOFF, params: Params = Params()) -> DataFrame:
    """Six models trained before the cutoff, measured on baskets after it."""
    co, test = _split(spark, root, cutoff)
    lists = materialize(R.all_model_lists(co, params))
    return E.compare_models(lists, test, params.k)


def model_difference_intervals(spark: SparkSession, root: str, cutoff: str = EVAL_CUTOFF, params: Params = Params()) -> DataFrame:
    """Whether one model is really better than another on the time-split holdout."""
    co, test = _split(spark, root, cutoff)
    return model_differences(materialize(R.all_model_lists(co, params)), test, params.k)


def month_starts(first: str, n: int) -> list[dt.date]:
    start = dt.date.fromisoformat(first)
    out = []
    for i in range(n + 1):
        m = start.month - 1 + i
        out.append(dt.date(start.year + m // 12, m % 12 + 1, 1))
    return out


def monthly_backtest(
    spark: SparkSession, root: str, first_fold: str = "2025-12-01", n_folds: int = 6, params: Params = Params()
) -> DataFrame:
    """Expanding-window backtest: per month, train on everything before it, test on it.

    Products are paired once for all months; each month's counts are running totals."""
    ol = dated_lines(spark, root)
    starts = month_starts(first_fold, n_folds)
    history = cooccurrence_before(ol, [f"{start} 00:00:00" for start in starts[:-1]])
    out = None
    for start, end, co in zip(starts[:-1], starts[1:], history):
        test = baskets(L.lines_between(ol, f"{start} 00:00:00", f"{end} 00:00:00"))
        lists = materialize(R.all_model_lists(co, params))
        fold = E.compare_models(lists, test, params.k).select(F.lit(start).cast("date").alias("fold_start"), "*")
        out = fold if out is None else out.unionByName(fold)
    return out


# Parameter grid of the tuning report: seed exponents and hybrid weights.
GRID_ALPHAS = (0.5, 0.75, 0.95, 1.0)
GRID_LAMS = (0.5, 0.8, 1.0)


def parameter_grid_eval(
    spark: SparkSession, root: str, cutoff: str = EVAL_CUTOFF, alphas=GRID_ALPHAS, lams=GRID_LAMS, k: int = 5
) -> DataFrame:
    """gc per alpha and hybrid per (alpha, lam), trained before the cutoff and measured after.

    All variants are scored in one pass over the pairs and ranked together."""
    co, test = _split(spark, root, cutoff)
    settings = [("gc", a, None) for a in alphas] + [("hybrid", a, lam) for a in alphas for lam in lams]
    named = {f"{model} {alpha} {lam}": (model, alpha, lam) for model, alpha, lam in settings}
    lists = materialize(R.variant_lists(co, {
        name: (model, Params(k=k, alpha=alpha) if lam is None else Params(k=k, alpha=alpha, lam=lam))
        for name, (model, alpha, lam) in named.items()
    }))
    metrics = E.compare_models(lists.withColumnRenamed("model", "variant"), test, k, tuple(named), key="variant")
    grid = spark.createDataFrame(
        [(name, m, float(a), None if lam is None else float(lam)) for name, (m, a, lam) in named.items()],
        "variant string, model string, alpha double, lam double",
    )
    return grid.join(metrics, "variant").select(
        "model", "alpha", "lam", "n_cases", "recall_at_k", "hit_rate_at_k", "precision_at_k", "map_at_k"
    )


def metrics_by_k(spark: SparkSession, root: str, cutoff: str = EVAL_CUTOFF, ks=tuple(range(1, 11))) -> DataFrame:
    """The four metrics for list lengths 1..10 on the time-split holdout."""
    co, test = _split(spark, root, cutoff)
    lists = materialize(R.all_model_lists(co, Params(k=max(ks))))
    return E.metrics_by_k(lists, test, tuple(ks))


def serving_table_eval(spark: SparkSession, root: str, cutoff: str = EVAL_CUTOFF, params: Params = Params()) -> DataFrame:
    """What is actually served: the co serving table trained before the cutoff, measured after."""
    co, test = _split(spark, root, cutoff)
    serving = ModelArtifacts.from_cooccurrence(co, "co", params).serving(params)
    served = serving.filter(F.col("item_id") >= 0).select(
        F.lit("co").alias("model"), F.col("item_id").cast("long").alias("item_id"),
        F.col("recommended_id").cast("long").alias("recommended_id"), "rank_item",
    )
    return E.compare_models(served, test, params.k, ("co",)).drop("model")


def sampled_compare_models(
    spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 17, params: Params = Params()
) -> DataFrame:
    """Estimates of the four metrics from a random sample of evaluation cases.

    Each order's product is kept as a seed with probability `fraction`, decided by a hash, before
    any products are paired: the work shrinks with the sample, a rerun draws the same one, and all
    models are measured on the same cases. Standard errors of the means come with the estimates.
    """
    lists, bk = _in_sample(spark, root, params)
    u = F.pmod(F.xxhash64("order_id", "item_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    sample = E.case_hits(lists, bk, params.k, sampled=u < F.lit(float(fraction)))
    h = F.col("hits").cast("double")
    n_true = F.col("n_true").cast("double")
    cols = {
        "recall_at_k": h / n_true,
        "hit_rate_at_k": (F.col("hits") > 0).cast("double"),
        "precision_at_k": h / F.lit(float(params.k)),
        "map_at_k": F.col("psum") / n_true,
    }
    aggs = [F.count(F.lit(1)).alias("n_cases")]
    for name, expr in cols.items():
        aggs.append(F.avg(expr).alias(name))
        aggs.append((F.stddev_samp(expr) / F.sqrt(F.count(F.lit(1)).cast("double"))).alias(f"{name}_se"))
    metrics = sample.groupBy("model").agg(*aggs)
    names = E.key_table(spark, "model", MODELS)
    out = names.join(metrics, "model", "left")
    return out.select(
        "model", F.lit(float(fraction)).alias("sample_fraction"),
        F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"),
        *[c for name in cols for c in (name, f"{name}_se")],
    )
