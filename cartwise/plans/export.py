"""Export: build and publish the serving table of one model.

The serving table keeps each trained list's entries whose stored score clears the
threshold, tops short lists up with the most popular products, and adds the global list
(item_id = -1) served for products without a list. Popularity here is the column sum of
the model's stored scores, not purchase frequency.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.config import EXPORT_MODEL, MODELS, Params, check_model
from cartwise.operators import ranking as R
from cartwise.operators import scores as S
from cartwise.operators import serving as V
from cartwise.operators.baskets import Cooccurrence
from cartwise.plans.inputs import accepted_baskets, catalogue, shared_cooccurrence
from cartwise.plans.training import train_recommenders
from cartwise.session import materialize, scratch_path
from cartwise.sources import published, store


class ModelArtifacts:
    """Lists, stored pair scores, base scores and popularity of one or more models, lazily;
    every table carries a `model` column, so several models are served in one plan."""

    def __init__(self, lists: DataFrame, pair_scores: DataFrame, base_scores: DataFrame):
        self.lists = lists
        self.pair_scores = pair_scores
        self.base_scores = base_scores
        self.popularity = S.popularity_sums(pair_scores, base_scores)

    @classmethod
    def from_cooccurrence(cls, co: Cooccurrence, models, params: Params = Params()) -> "ModelArtifacts":
        models = (models,) if isinstance(models, str) else tuple(models)
        return cls(
            R.all_model_lists(co, params, models, with_stored=True),
            S.all_stored_pair_scores(co, params, models),
            S.all_stored_base_scores(co, params, models),
        )

    @classmethod
    def from_store(cls, spark: SparkSession, store_dir: str, model: str) -> "ModelArtifacts":
        """Stored artifacts of `model`; raises MissingArtifact when lists or scores are missing."""
        models = (check_model(model),)
        return cls(
            store.read_lists(spark, store_dir, models),
            store.read_pair_scores(spark, store_dir, models),
            store.read_base_scores(spark, store_dir, models),
        )

    def serving(self, params: Params = Params()) -> DataFrame:
        """The serving tables. Lists and popularity feed several of their parts and are written
        first, so that the pairs are ranked and summed once."""
        return V.serving_table(
            materialize(self.lists, "lists"), self.pair_scores, self.base_scores,
            materialize(self.popularity, "popularity"), params,
        )


def _artifacts(spark: SparkSession, root: str, model: str = EXPORT_MODEL, params: Params = Params()) -> ModelArtifacts:
    """Artifacts of `model` trained on all accepted lines; the co-occurrence tables they
    all read are persisted once."""
    co = shared_cooccurrence(accepted_baskets(spark, root))
    return ModelArtifacts.from_cooccurrence(co, check_model(model), params)


def score_popularity(spark: SparkSession, root: str, model: str = EXPORT_MODEL) -> DataFrame:
    """Export popularity of every product under `model`, with its popularity rank."""
    a = _artifacts(spark, root, model)
    return S.score_popularity(a.pair_scores, a.base_scores)


def confident_recs(spark: SparkSession, root: str, model: str = EXPORT_MODEL, params: Params = Params()) -> DataFrame:
    """Entries of the trained lists whose stored score clears the export threshold."""
    a = _artifacts(spark, root, model, params)
    return V.serving_rows(V.confident_rows(a.lists, a.pair_scores, a.base_scores, params))


def backfill(spark: SparkSession, root: str, model: str = EXPORT_MODEL, params: Params = Params()) -> DataFrame:
    """Popular products filling each trained list back up to K entries."""
    a = _artifacts(spark, root, model, params)
    kept = V.confident_rows(a.lists, a.pair_scores, a.base_scores, params)
    return V.serving_rows(V.backfill_rows(a.lists, kept, a.popularity, a.base_scores, params))


def global_fallback(spark: SparkSession, root: str, model: str = EXPORT_MODEL, params: Params = Params()) -> DataFrame:
    """The K most popular products, served for products without a list."""
    return V.serving_rows(V.global_rows(_artifacts(spark, root, model, params).popularity, params))


def serving_table(spark: SparkSession, root: str, model: str = EXPORT_MODEL, params: Params = Params()) -> DataFrame:
    """The serving table of `model` trained on all accepted lines, not published."""
    return _artifacts(spark, root, model, params).serving(params).drop("model")


def export_from_store(
    spark: SparkSession, store_dir: str, publish_path: str, model: str = EXPORT_MODEL, params: Params = Params(),
    write: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Whole export job on stored artifacts: fails when the model's lists or scores are
    missing, fails on ids outside 32-bit integers, and publishes the serving table as a
    new snapshot that replaces the previous one. Returns the published table, after handing it to
    `write` if given, for example to replace a database table with `published.write_jdbc`."""
    table = ModelArtifacts.from_store(spark, store_dir, model).serving(params).drop("model")
    published.publish(table, publish_path)
    current = published.read_published(spark, publish_path)
    if write:
        write(current)
    return current


def export_recommendations(
    spark: SparkSession,
    root: str,
    store_dir: str | None = None,
    publish_path: str | None = None,
    model: str = EXPORT_MODEL,
    params: Params = Params(),
    write: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Train `model` on the order tables under `root`, store it, export and publish."""
    store_dir = store_dir or scratch_path(spark, "store")
    publish_path = publish_path or scratch_path(spark, "recommendations")
    train_recommenders(spark, root, store_dir, params, (check_model(model),))
    return export_from_store(spark, store_dir, publish_path, model, params, write)


def serving_table_all_models(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Serving tables of all six models at once, so any can be published without retraining."""
    co = shared_cooccurrence(accepted_baskets(spark, root))
    return ModelArtifacts.from_cooccurrence(co, MODELS, params).serving(params)


def serve_lookup(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Served list of every catalogue product, the global list standing in when it has none."""
    serving = serving_table(spark, root, EXPORT_MODEL, params)
    return V.serve_lookup(serving, catalogue(spark, root), params.k)
