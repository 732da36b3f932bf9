"""The published serving table: one stored list per product, replaced product by product.

Publishing replaces the whole table. An upsert compares the new lists with the published ones
and writes the changed, added and removed products only; readers take the newest list of each
product and never see a half-applied change. Earlier versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.sources.changes import Snapshot, Table, Update

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.IntegerType()),
        T.StructField("recommended_id", T.IntegerType()),
        T.StructField("rank_item", T.IntegerType()),
        T.StructField("score", T.FloatType()),
    ]
)
PRODUCTS = "products"
METRICS = "metrics"
MEASURES = ("n_cases", "recall_at_k", "hit_rate_at_k", "precision_at_k", "map_at_k")
TABLES = {
    PRODUCTS: Table("item_id int", "entries array<struct<rank_item:int,recommended_id:int,score:float>>"),
    METRICS: Table(
        "model string",
        "measured struct<n_cases:long,recall_at_k:double,hit_rate_at_k:double,precision_at_k:double,map_at_k:double,published:boolean>",
    ),
}


def _lists(df: DataFrame) -> DataFrame:
    """(item_id, entries): a product's served rows in rank order."""
    entry = F.struct("rank_item", "recommended_id", "score")
    return df.groupBy("item_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def publish(df: DataFrame, path: str, metrics: DataFrame | None = None) -> int:
    """Replace the published table at `path` with `df` as a whole; returns the version.

    `metrics` (model, MEASURES, published), why this table was chosen, become visible together with it.
    """
    update = Update(df.sparkSession, path, TABLES, replace=True)
    update.write(PRODUCTS, _lists(df))
    if metrics is not None:
        update.write(METRICS, metrics.select("model", F.struct(*MEASURES, "published").alias("measured")))
    return update.commit()


def read_metrics(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(model, MEASURES, published): what the models measured when the table was published."""
    return Snapshot(spark, path, TABLES, version).current(METRICS).select("model", "measured.*")


def read_published(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The published table as of `version` (the newest committed one by default)."""
    table = Snapshot(spark, path, TABLES, version)
    if table.version is None:
        raise FileNotFoundError(f"no published version under {path}")
    rows = table.current(PRODUCTS).select("item_id", F.explode("entries").alias("e"))
    return rows.select("item_id", "e.recommended_id", "e.rank_item", "e.score")


def upsert(new: DataFrame, path: str) -> int:
    """Merge `new` into the published table by item_id; returns the new version.

    Products with changed rows are replaced and products absent from `new` are removed;
    nothing is written for the others.
    """
    update = Update(new.sparkSession, path, TABLES)
    old = update.current(PRODUCTS).withColumnRenamed("entries", "old")
    merged = old.join(_lists(new), "item_id", "full_outer")
    update.write(PRODUCTS, merged.filter(~F.col("entries").eqNullSafe(F.col("old"))))
    return update.commit()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table as a whole with `df` (the database drops and recreates it)."""
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
