"""Reading the order tables and building the shared training inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import lines as L
from cartwise.operators.baskets import (
    Cooccurrence, baskets, cooccurrence, cooccurrence_edges, item_frequency, laid_out_by_seed, mirror_pairs, running_item_frequency,
    running_pair_counts,
)
from cartwise.session import materialize
from cartwise.sources.tables import CATALOGUE_TABLE, OrderTables, read_catalogue, read_order_tables, table_path


def accepted_lines(spark: SparkSession, root: str | OrderTables) -> DataFrame:
    """Accepted order lines of the tables under `root`, or of order tables given as DataFrames."""
    lines, headers = read_order_tables(spark, root)
    return L.order_lines(lines, headers, n_tasks=L.line_tasks(lines))


def catalogue(spark: SparkSession, root: str | OrderTables) -> DataFrame:
    if isinstance(root, OrderTables):
        if root.catalogue is None:
            raise ValueError("this job needs the catalogue among the order tables")
        return root.catalogue
    return read_catalogue(spark, table_path(root, CATALOGUE_TABLE))


def accepted_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets(accepted_lines(spark, root))


def dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, product_id, dt) of the accepted lines, written once to the shared work
    folder. Jobs that cut the lines at several dates read the raw tables once this way;
    the projection needs no shuffle and keeps three of the line's columns."""
    return materialize(accepted_lines(spark, root).select("order_id", "product_id", "dt"), "dated-lines")


def single_use_cooccurrence(spark: SparkSession, root: str) -> Cooccurrence:
    """Co-occurrence for jobs that pass over the pairs once. The baskets are written first,
    since frequencies, order sizes and both sides of the pair join read them."""
    return cooccurrence(materialize(accepted_baskets(spark, root), "baskets"))


def shared_cooccurrence(baskets_df: DataFrame, written: bool = False) -> Cooccurrence:
    """Co-occurrence of `baskets_df` for jobs that read the pairs several times: baskets,
    frequencies and edges are written to the shared work folder once. `written` says
    that `baskets_df` already reads a written table, which is then not copied again."""
    bk = baskets_df if written else materialize(baskets_df)
    freq = materialize(item_frequency(bk))
    edges = materialize(laid_out_by_seed(cooccurrence_edges(bk, freq), F.col("f_i")))
    return Cooccurrence(baskets=bk, freq=freq, edges=edges).with_totals()


def cooccurrence_before(lines: DataFrame, cutoffs: list[str]) -> list[Cooccurrence]:
    """For each of the ascending cutoffs, the co-occurrence of the lines before it.

    The products of an order are paired once for all cutoffs; each cutoff reads its running totals.
    """
    n = len(cutoffs)
    period = F.coalesce(*[F.when(F.col("dt") < F.lit(c).cast("timestamp_ntz"), i) for i, c in enumerate(cutoffs)])
    early = L.lines_before(lines, cutoffs[-1])
    entered = materialize(early.groupBy("order_id", "product_id").agg(F.min(period).alias("period")), "entered")
    freq = materialize(running_item_frequency(entered, n), "running-frequency")
    pairs = (
        running_pair_counts(entered, n)
        .join(freq.select(F.col("product_id").alias("item_a"), F.col("counts").alias("f_a")), "item_a")
        .join(freq.select(F.col("product_id").alias("item_b"), F.col("counts").alias("f_b")), "item_b")
    )
    both_ways = mirror_pairs(pairs.withColumnRenamed("counts", "co_count"))
    pairs = materialize(laid_out_by_seed(both_ways, F.col("f_i")[n - 1]), "running-pairs")

    first = entered.groupBy("order_id").agg(F.min("period").alias("period"))
    orders = first.agg(*[F.count_if(F.col("period") <= i) for i in range(n)]).first()
    largest = freq.agg(*[F.max(F.col("counts")[i]) for i in range(n)]).first()
    products = freq.agg(*[F.count_if(F.col("counts")[i] > 0) for i in range(n)]).first()
    found = []
    for i in range(n):
        upto = pairs.filter(F.col("co_count")[i] > 0).select(
            "item_id", "recommended_id", *[F.col(c)[i].alias(c) for c in ("co_count", "f_i", "f_j")]
        )
        found.append(Cooccurrence(
            baskets=entered.filter(F.col("period") <= i).select("order_id", "product_id"),
            freq=freq.filter(F.col("counts")[i] > 0).select("product_id", F.col("counts")[i].alias("freq")),
            edges=upto,
            totals={"n": orders[i], "f_max": largest[i] or 0, "p": products[i]},
        ))
    return found
