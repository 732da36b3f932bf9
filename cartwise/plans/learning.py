"""Learning how to weigh the six models' scores into one list per product, and proving it on later orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import EVAL_CUTOFF, MODELS, Params
from cartwise.operators import evaluation as E
from cartwise.operators import lines as L
from cartwise.operators import ranking as R
from cartwise.operators.baskets import baskets
from cartwise.operators.learning import Weights, learn_weights, learned_lists
from cartwise.plans.inputs import cooccurrence_before, dated_lines, shared_cooccurrence
from cartwise.session import materialize, scratch_path
from cartwise.sources.changes import Snapshot, Table, Update

LEARNED = "learned"
# The last days before the cutoff, whose orders teach what the scores of all earlier ones are worth.
LESSON_DAYS = 60

WEIGHTS, METRICS = "weights", "metrics"
TABLES = {
    WEIGHTS: Table("pairs string", "weights array<double>"),
    METRICS: Table(
        "model string", "measured struct<n_cases:long,recall_at_k:double,hit_rate_at_k:double,precision_at_k:double,map_at_k:double>"
    ),
}


def read_weights(spark: SparkSession, store_dir: str) -> Weights:
    """What the last learning job stored; `learned_lists` makes lists from it without learning again."""
    stored = {r["pairs"]: tuple(r["weights"]) for r in Snapshot(spark, store_dir, TABLES).current(WEIGHTS).collect()}
    if not stored:
        raise FileNotFoundError(f"no learned weights under {store_dir}")
    return Weights(**stored)


def read_metrics(spark: SparkSession, store_dir: str) -> DataFrame:
    """The four metrics of the learned lists and of the six models, on the orders after the cutoff."""
    return Snapshot(spark, store_dir, TABLES).current(METRICS).select("model", "measured.*")


def learned_recs(
    spark: SparkSession, root: str, store_dir: str | None = None, cutoff: str = EVAL_CUTOFF, params: Params = Params()
) -> DataFrame:
    """Learn from the orders before the cutoff, store weights and metrics together, and return the lists.

    Orders after the cutoff only measure the result.
    """
    store_dir = store_dir or scratch_path(spark, "learned")
    lines = dated_lines(spark, root)
    lesson = str(dt.datetime.fromisoformat(cutoff) - dt.timedelta(days=LESSON_DAYS))
    early, known = cooccurrence_before(lines, [lesson, cutoff])
    weights = learn_weights(early, shared_cooccurrence(baskets(L.lines_between(lines, lesson, cutoff))), params)
    lists = materialize(learned_lists(known, weights, params), "learned-lists")

    models = R.all_model_lists(known, params).select("model", "item_id", "recommended_id", "rank_item")
    compared = materialize(models.unionByName(lists.drop("score").withColumn("model", F.lit(LEARNED))), "lists")
    metrics = E.compare_models(compared, baskets(L.lines_since(lines, cutoff)), params.k, (*MODELS, LEARNED))
    update = Update(spark, store_dir, TABLES, replace=True)
    update.write(WEIGHTS, spark.createDataFrame(
        [("seen", list(weights.seen)), ("new", list(weights.new))], "pairs string, weights array<double>"
    ))
    update.write(METRICS, metrics.select("model", F.struct(*E.METRIC_COLUMNS).alias("measured")))
    update.commit()
    return lists
