"""Stored artifacts of training: lists and scores per model, as Parquet partitioned by model.

Each write goes to a folder of its own, and a numbered manifest, written last, names for every
model the folder that holds it now. A model's lists and scores therefore change together, a
write that stops half-way changes nothing, and a model without rows is stored as such: its
earlier output is gone. Earlier folders stay until an operator removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.config import MODELS, check_model
from cartwise.sources.changes import latest_version, next_version

LISTS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("recommended_id", T.LongType()),
        T.StructField("rank_item", T.IntegerType()),
        T.StructField("rank_score", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)

PAIR_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("recommended_id", T.LongType()),
        T.StructField("score", T.FloatType()),
        T.StructField("model", T.StringType()),
    ]
)

BASE_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("recommended_id", T.LongType()),
        T.StructField("base_score", T.FloatType()),
        T.StructField("model", T.StringType()),
    ]
)

LISTS = "lists"
PAIR_SCORES = "pair_scores"
BASE_SCORES = "base_scores"


class MissingArtifact(FileNotFoundError):
    """A stored list or score table that a job needs does not exist."""


_SCHEMAS = {LISTS: LISTS_SCHEMA, PAIR_SCORES: PAIR_SCORES_SCHEMA, BASE_SCORES: BASE_SCORES_SCHEMA}
MANIFEST_SCHEMA = "kind string, model string, version int"


def _manifest(spark: SparkSession, root: str) -> dict[tuple[str, str], int]:
    """The version that holds each (kind, model); at most kinds times models entries."""
    version = latest_version(spark, root)
    if version is None:
        return {}
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest/v={version:08d}").collect()
    return {(r["kind"], r["model"]): r["version"] for r in rows}


def write(root: str, tables: dict[str, DataFrame], models: tuple[str, ...]) -> None:
    """Replace the given kinds of artifact of the given models, all at once.

    `tables` maps a kind to rows of these models; a model without rows ends up empty.
    """
    root = root.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    version = next_version(spark, root)
    for kind, rows in tables.items():
        rows, folder = rows.select(_SCHEMAS[kind].fieldNames()), f"{root}/data/v={version:08d}/{kind}"
        if kind == PAIR_SCORES:
            # Written together, these many rows would first be sorted by model.
            for model in models:
                rows.filter(F.col("model") == model).drop("model").write.parquet(f"{folder}/model={model}")
        else:
            rows.write.partitionBy("model").parquet(folder)
    entries = _manifest(spark, root) | {(kind, model): version for kind in tables for model in models}
    manifest = spark.createDataFrame([(*key, v) for key, v in entries.items()], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.parquet(f"{root}/manifest/v={version:08d}")


def read_models(spark: SparkSession, root: str, kind: str, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Read the stored `kind` of the given models; fail when any of them is missing."""
    root = root.rstrip("/")
    stored = _manifest(spark, root)
    by_version: dict[int, list[str]] = {}
    for m in models:
        if (kind, check_model(m)) not in stored:
            raise MissingArtifact(f"no stored {kind} for model {m!r} under {root}")
        by_version.setdefault(stored[kind, m], []).append(m)
    parts = [
        spark.read.schema(_SCHEMAS[kind]).parquet(f"{root}/data/v={version:08d}/{kind}").filter(F.col("model").isin(held))
        for version, held in by_version.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_lists(spark: SparkSession, root: str, models: tuple[str, ...] = MODELS) -> DataFrame:
    return read_models(spark, root, LISTS, models)


def read_pair_scores(spark: SparkSession, root: str, models: tuple[str, ...] = MODELS) -> DataFrame:
    return read_models(spark, root, PAIR_SCORES, models)


def read_base_scores(spark: SparkSession, root: str, models: tuple[str, ...] = MODELS) -> DataFrame:
    return read_models(spark, root, BASE_SCORES, models)
