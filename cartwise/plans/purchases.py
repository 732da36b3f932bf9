"""Merchandising and personal reports: reorder lists, pairs by revenue, category affinity, follow-up
offers, bundles, and lists for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import EVAL_CUTOFF, EXPORT_MODEL, Params
from cartwise.functions.scoring import export_round
from cartwise.operators import bundles as B
from cartwise.operators import customers as C
from cartwise.operators import purchases as P
from cartwise.operators import scores as S
from cartwise.operators import serving as V
from cartwise.operators.baskets import baskets
from cartwise.operators.diversity import category_labels, diverse_lists
from cartwise.operators.lines import lines_before, lines_since
from cartwise.operators.names import similar_names
from cartwise.operators.sequences import purchase_sequences as find_sequences
from cartwise.operators.significance import significant_pairs as pairs_beyond_chance
from cartwise.plans.export import ModelArtifacts
from cartwise.plans.inputs import accepted_baskets, accepted_lines, catalogue, shared_cooccurrence
from cartwise.session import materialize
from cartwise.sources.tables import LINES_TABLE, read_order_tables, table_path


def repeat_purchase_recs(spark: SparkSession, root: str) -> DataFrame:
    """Products each customer buys again, for reorder lists and reminders."""
    return P.repeat_purchases(accepted_lines(spark, root))


def revenue_weighted_co(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together, ranked by the money they bring in together."""
    columns = (
        "order_item_id long, order_id long, product_id long, product_qty double, product_net_revenue double"
    )
    lines, headers = read_order_tables(spark, root)
    if isinstance(root, str):
        lines = spark.read.schema(columns).parquet(table_path(root, LINES_TABLE))
    return P.revenue_pairs(lines, headers)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Categories that share orders, for shop layout and cross-category offers."""
    return P.category_affinity(materialize(accepted_baskets(spark, root), "baskets"), catalogue(spark, root))


def next_order_recs(spark: SparkSession, root: str) -> DataFrame:
    """What customers buy next after each product, for follow-up offers."""
    return P.next_order_lists(materialize(accepted_lines(spark, root), "lines"))


def bundle_recs(spark: SparkSession, root: str) -> DataFrame:
    """The bundles of three that each product is most often part of, for offers with two companions."""
    co = shared_cooccurrence(accepted_baskets(spark, root))
    return B.bundle_lists(co.baskets, co.edges)


def diverse_recs(spark: SparkSession, root: str) -> DataFrame:
    """Companions that cover several categories, so that a list doesn't show five of a kind."""
    return diverse_lists(shared_cooccurrence(accepted_baskets(spark, root)).edges, category_labels(catalogue(spark, root)))


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """The products with the most similar names, so that new products have a list before their first sale."""
    return similar_names(catalogue(spark, root))


def significant_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs that chance does not explain."""
    co = shared_cooccurrence(accepted_baskets(spark, root))
    return pairs_beyond_chance(co.edges, co.totals["n"], co.totals["p"])


def frequent_item_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of any size that are often bought together, for bundles and shelf planning."""
    return B.closed_sets(materialize(accepted_baskets(spark, root), "baskets"))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Paths of three or more products that many customers take, for follow-up campaigns."""
    lines = accepted_lines(spark, root).select("order_id", "product_id", "customer_id", "dt")
    return find_sequences(materialize(lines, "lines"))


def _personal_inputs(lines: DataFrame, model: str, params: Params) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What each customer bought, the confident list entries and the popularity order of some lines."""
    found = ModelArtifacts.from_cooccurrence(shared_cooccurrence(baskets(lines)), model, params)
    confident = V.confident_rows(found.lists, found.pair_scores, found.base_scores, params)
    popularity = materialize(S.score_popularity(found.pair_scores, found.base_scores), "popularity")
    return (
        materialize(C.bought_products(lines), "bought"), materialize(confident, "confident"),
        popularity.withColumn("popularity", export_round(F.col("popularity"))),
    )


def customer_recommendations(spark: SparkSession, root: str, model: str = EXPORT_MODEL, params: Params = Params()) -> DataFrame:
    """For every customer, what goes best with everything they have bought."""
    lines = materialize(accepted_lines(spark, root).select("order_id", "product_id", "customer_id").distinct(), "lines")
    return C.personal_lists(*_personal_inputs(lines, model, params), params.k)


def customer_recs_backtest(
    spark: SparkSession, root: str, model: str = EXPORT_MODEL, cutoff: str = EVAL_CUTOFF, params: Params = Params()
) -> DataFrame:
    """Do personal lists made before the cutoff predict what customers newly buy after it, and better than popularity?"""
    lines = materialize(accepted_lines(spark, root).select("order_id", "product_id", "customer_id", "dt").distinct(), "lines")
    bought, confident, popularity = _personal_inputs(lines_before(lines, cutoff), model, params)
    personal = C.personal_lists(bought, confident, popularity, params.k)
    needs = bought.select("customer_id").distinct().withColumn("missing", F.lit(params.k))
    popular = C.popular_products(bought, needs, popularity).withColumnRenamed("place", "rank_item")
    later = C.bought_products(lines_since(lines, cutoff)).join(bought, ["customer_id", "product_id"], "left_anti")
    return C.list_quality({"personal": personal, "popular": popular}, later, params.k)
