"""Consecutive row numbers in a global order, computed in parallel.

A window with no partition key would move every row into one task. Instead the rows are
range-partitioned on the ordering, numbered inside each partition, and shifted by the
sizes of the partitions before them; only one count per partition is combined centrally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import materialize


def number_rows(df: DataFrame, order: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add `name`, numbering rows 1.. in `order`, which must be a total order."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Both consumers below must see one and the same partitioning.
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    # One row per partition: a bounded broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + local + F.lit(1)).drop("_part", "_mid", "_offset")


def first_rows(df: DataFrame, order: list[Column], n: int, name: str) -> DataFrame:
    """The first `n` rows in `order`, numbered 1..n in `name` (at most n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
