"""Acceptance of raw order lines.

A raw line is valid when it names an order and a product and has a positive quantity.
It is accepted when its order has a header whose status is exactly the accepted status.
The header's customer wins over the line's. Exact repeats collapse to one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.config import ACCEPTED_STATUS

ORDER_LINE_COLUMNS = ("order_id", "product_id", "prod_qty", "customer_id", "dt", "status")

# Rejection reasons, in the order the rules are checked.
REJECTION_REASONS = ("null_order", "null_product", "bad_qty", "no_header", "status", "accepted")
# Those that depend on the order's header, and so may change with it.
HEADER_REASONS = ("no_header", "status", "accepted")


def is_valid_line(lines: DataFrame) -> Column:
    """Filter condition; a null quantity makes it NULL, which a filter treats as false."""
    return lines["order_id"].isNotNull() & lines["product_id"].isNotNull() & (lines["product_qty"] > 0)


def valid_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with an order, a product and a quantity above zero (null fails)."""
    return lines.filter(is_valid_line(lines))


# Raw lines that one task checks. A task keeps its lines in memory until repeats are removed.
LINES_PER_TASK = 500_000


def line_tasks(lines: DataFrame) -> int | None:
    """How many tasks these raw lines need, or None if the usual number will do."""
    n_tasks = math.ceil(lines.count() / LINES_PER_TASK)
    return n_tasks if n_tasks > lines.sparkSession.sparkContext.defaultParallelism else None


def order_lines(
    lines: DataFrame, headers: DataFrame, status: str = ACCEPTED_STATUS, n_tasks: int | None = None
) -> DataFrame:
    """Accepted order lines: (order_id, product_id, prod_qty, customer_id, dt, status).

    The status comparison is exact, so differently cased or padded statuses are rejected.
    The filter reaches the header scan, and the inner join drops lines with no header.
    `n_tasks`, if given, is the number of tasks that join the lines and remove repeats.
    """
    heads = headers.filter(F.col("status") == F.lit(status)).select(
        "order_id", F.col("customer_id").alias("header_customer_id"), "status"
    )
    valid = valid_lines(lines)
    if n_tasks is not None:
        valid, heads = valid.repartition(n_tasks, "order_id"), heads.repartition(n_tasks, "order_id")
    joined = valid.join(heads, "order_id", "inner")
    return joined.select(
        "order_id",
        "product_id",
        F.col("product_qty").alias("prod_qty"),
        F.coalesce("header_customer_id", "customer_id").alias("customer_id"),
        F.col("date_created").alias("dt"),
        "status",
    ).distinct()


def classify_lines(lines: DataFrame, headers: DataFrame, status: str = ACCEPTED_STATUS) -> DataFrame:
    """Every raw line, repeats included, with the first acceptance rule it fails.

    Adds the header's customer and status, and a `reason` column holding one of
    REJECTION_REASONS.
    """
    heads = headers.select(
        F.col("order_id").alias("header_order_id"), F.col("customer_id").alias("header_customer_id"),
        F.col("status").alias("header_status"),
    )
    joined = lines.join(heads, lines["order_id"] == heads["header_order_id"], "left")
    reason = (
        F.when(F.col("order_id").isNull(), "null_order")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("product_qty").isNull() | (F.col("product_qty") <= 0), "bad_qty")
        .when(F.col("header_order_id").isNull(), "no_header")
        .when(F.col("header_status") != F.lit(status), "status")
        .otherwise("accepted")
    )
    return joined.withColumn("reason", reason).drop("header_order_id")


def line_rejections(lines: DataFrame, headers: DataFrame, status: str = ACCEPTED_STATUS) -> DataFrame:
    """(reason, n_rows): raw lines counted by the first rule they fail."""
    return (
        classify_lines(lines.select("order_id", "product_id", "product_qty"), headers, status)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def lines_since(order_lines_df: DataFrame, cutoff: str) -> DataFrame:
    """Accepted lines dated at or after a zone-less cutoff; the cut is per line."""
    return order_lines_df.filter(F.col("dt") >= F.lit(cutoff).cast("timestamp_ntz"))


def lines_before(order_lines_df: DataFrame, cutoff: str) -> DataFrame:
    """Accepted lines dated strictly before a zone-less cutoff."""
    return order_lines_df.filter(F.col("dt") < F.lit(cutoff).cast("timestamp_ntz"))


def lines_between(order_lines_df: DataFrame, start: str, end: str) -> DataFrame:
    """Accepted lines with start <= dt < end."""
    dt = F.col("dt")
    return order_lines_df.filter(
        (dt >= F.lit(start).cast("timestamp_ntz")) & (dt < F.lit(end).cast("timestamp_ntz"))
    )


def catalogue_orphan_lines(order_lines_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Products sold in accepted lines but absent from the catalogue.

    (product_id, n_lines, n_orders). The distinct order count is planned as a two-level
    aggregate, so a heavily sold orphan is pre-aggregated before its final group.
    """
    orphans = order_lines_df.join(catalogue.select("product_id"), "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("order_id").alias("n_orders")
    )
