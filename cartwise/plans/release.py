"""Release: let the measured results decide which model is published.

The six models are trained on the lines before a cutoff and measured on the baskets after it. The best one is
trained again on all lines, and its serving table replaces the published one together
with the metrics that decided.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import EVAL_CUTOFF, MODELS, Params
from cartwise.operators import evaluation as E
from cartwise.operators import lines as L
from cartwise.operators import ranking as R
from cartwise.operators.baskets import baskets
from cartwise.plans.export import ModelArtifacts
from cartwise.plans.inputs import cooccurrence_before, dated_lines
from cartwise.session import materialize, scratch_path
from cartwise.sources import published

# Results closer than this count as equal.
TIE = 1e-9
END_OF_TIME = "9999-12-31 23:59:59"


def best_model(average_precision: dict[str, float | None]) -> str:
    """The model with the largest value; of equal ones, and if there is none, the first in the usual order."""
    values = {model: -math.inf if average_precision.get(model) is None else average_precision[model] for model in MODELS}
    largest = max(values.values())
    return next(model for model, value in values.items() if value >= largest - TIE or value == largest)


def publish_best_model(
    spark: SparkSession, root: str, publish_path: str | None = None, cutoff: str = EVAL_CUTOFF, params: Params = Params()
) -> DataFrame:
    """Measure, choose, train again and publish; returns the published table with its `model`.

    The raw tables are read once, and products are paired once for both trainings.
    """
    publish_path = publish_path or scratch_path(spark, "recommendations")
    lines = dated_lines(spark, root)
    before, everything = cooccurrence_before(lines, [cutoff, END_OF_TIME])
    lists = materialize(R.all_model_lists(before, params), "lists")
    metrics = materialize(E.compare_models(lists, baskets(L.lines_since(lines, cutoff)), params.k), "metrics")
    chosen = best_model({r["model"]: r["map_at_k"] for r in metrics.collect()})
    table = ModelArtifacts.from_cooccurrence(everything, chosen, params).serving(params).drop("model")
    published.publish(table, publish_path, metrics.withColumn("published", F.col("model") == chosen))
    return published.read_published(spark, publish_path).select(F.lit(chosen).alias("model"), "*")
