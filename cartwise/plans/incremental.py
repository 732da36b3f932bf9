"""Incremental maintenance: daily merges of pair counts and trends, and in-place serving updates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.config import EVAL_CUTOFF, Params
from cartwise.operators import lines as L
from cartwise.operators.baskets import baskets, pair_count_changes
from cartwise.operators.trending import ORDER_WEIGHT, WEIGHT, order_weight, pair_weight_changes, trending_lists
from cartwise.plans.export import ModelArtifacts
from cartwise.plans.inputs import dated_lines, shared_cooccurrence
from cartwise.session import materialize, scratch_path
from cartwise.sources import published
from cartwise.sources.changes import Snapshot, Table, Update


TABLES = {
    "baskets": Table("order_id long, product_id long", "change long", summed=True),
    "frequencies": Table("product_id long", "freq long", summed=True),
    "pairs": Table("item_id long, recommended_id long", "co_count long", summed=True),
}
TREND_TABLES = {
    "orders": Table("order_id long", "dt timestamp_ntz"),
    "baskets": Table("order_id long, product_id long", "change long", summed=True),
    "weights": Table("item_id long, recommended_id long", f"weight {WEIGHT}", summed=True),
}
# Days merged one by one, as a daily run does, after earlier history was merged at once.
DAILY_TAIL = 3


def merge_lines(order_lines_df: DataFrame, store_dir: str) -> None:
    """Merge accepted lines into the stored frequencies and pair counts.

    Only what these lines add to the stored baskets of their orders is counted: an order whose
    lines span merges counts once, a late line adds its pairs with the order's earlier products,
    and merging the same lines again changes nothing.
    """
    update = Update(order_lines_df.sparkSession, store_dir, TABLES)
    sold = baskets(order_lines_df)
    held = update.current("baskets", lambda rows: rows.join(sold, "order_id", "left_semi")).drop("change")
    gained = sold.join(held, ["order_id", "product_id"], "left_anti").withColumn("change", F.lit(1))
    changed = update.write("baskets", gained)
    update.write("frequencies", changed.groupBy("product_id").agg(F.sum("change").alias("freq")))
    update.write("pairs", pair_count_changes(held, changed))
    update.commit()


def merge_day(order_lines_df: DataFrame, store_dir: str, day: dt.date) -> None:
    """Merge the accepted lines of one calendar day; the date range reaches the scan."""
    merge_lines(L.lines_between(order_lines_df, day.isoformat(), (day + dt.timedelta(days=1)).isoformat()), store_dir)


def stored_pair_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """(item_id, recommended_id, co_count): the merged counts, both directions."""
    return Snapshot(spark, store_dir, TABLES).current("pairs")


def stored_item_frequency(spark: SparkSession, store_dir: str) -> DataFrame:
    """(product_id, freq): the merged frequencies."""
    return Snapshot(spark, store_dir, TABLES).current("frequencies")


def _merge_in_day_order(ol: DataFrame, merge: Callable[[DataFrame], None]) -> None:
    """Merge the history of dated lines at once, then its last days one by one in day order."""
    newest = ol.agg(F.to_date(F.max("dt"))).first()[0]
    if newest is not None:
        tail = [newest - dt.timedelta(days=back) for back in reversed(range(DAILY_TAIL))]
        merge(L.lines_before(ol, tail[0].isoformat()))
        for day in tail:
            merge(L.lines_between(ol, day.isoformat(), (day + dt.timedelta(days=1)).isoformat()))


def merge_pair_counts_daily(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merge all accepted lines in day order and return the stored pair counts."""
    store_dir = store_dir or scratch_path(spark, "daily-counts")
    # Every merge reads its days from these rows, not from the raw tables.
    _merge_in_day_order(dated_lines(spark, root), lambda lines: merge_lines(lines, store_dir))
    return stored_pair_counts(spark, store_dir)


def merge_trends(order_lines_df: DataFrame, store_dir: str, as_of: str, half_life_days: float = 90) -> None:
    """Merge accepted lines into the stored pair weights as of a fixed moment.

    Only orders that gain a product, or turn out to be older than known, are paired. An order counts once, in full, at its
    earliest line, in whatever order its days arrive, and merging lines again changes nothing.
    A store keeps to one moment and one half-life.
    """
    update = Update(order_lines_df.sparkSession, store_dir, TREND_TABLES)
    seen = order_lines_df.groupBy("order_id").agg(F.min("dt").alias("seen"))
    sold = baskets(order_lines_df)
    known = update.current("orders", lambda rows: rows.join(seen, "order_id", "left_semi"))
    held = update.current("baskets", lambda rows: rows.join(seen, "order_id", "left_semi")).select(
        "order_id", "product_id", F.lit(False).alias("is_new")
    )
    gained = sold.join(held, ["order_id", "product_id"], "left_anti").withColumn("is_new", F.lit(True))
    orders = materialize(seen.join(known, "order_id", "left").select(
        "order_id", F.col("dt").alias("known"), F.least("seen", "dt").alias("dt")
    ), "merged-orders")
    before, after = (order_weight(F.col(c), as_of, half_life_days) for c in ("known", "dt"))
    rows = materialize(held.unionByName(gained).join(
        orders.select("order_id", F.coalesce(before, F.lit(0).cast(ORDER_WEIGHT)).alias("before"), after.alias("after")), "order_id"
    ), "merged-baskets")
    update.write("orders", orders.filter("known IS NULL OR dt < known").select("order_id", "dt"))
    update.write("baskets", rows.filter("is_new").select("order_id", "product_id", F.lit(1).alias("change")))
    update.write("weights", pair_weight_changes(rows))
    update.commit()


def trending_recs(
    spark: SparkSession, root: str, store_dir: str | None = None, as_of: str = "2026-06-01 00:00:00", half_life_days: float = 90
) -> DataFrame:
    """Companions that follow the season: merge all accepted lines in day order into pair weights that halve with
    every half-life, and list the heaviest."""
    store_dir = store_dir or scratch_path(spark, "trends")
    _merge_in_day_order(dated_lines(spark, root), lambda lines: merge_trends(lines, store_dir, as_of, half_life_days))
    return trending_lists(Snapshot(spark, store_dir, TREND_TABLES).current("weights"))


def upsert_serving_table(
    spark: SparkSession, root: str, publish_path: str | None = None, cutoff: str = EVAL_CUTOFF, params: Params = Params()
) -> DataFrame:
    """Publish the co serving table trained before `cutoff`, then refresh it in place with
    the table trained on all lines; returns the published table after the merge."""
    publish_path = publish_path or scratch_path(spark, "serving")
    ol = dated_lines(spark, root)
    before = shared_cooccurrence(baskets(L.lines_before(ol, cutoff)))
    earlier = ModelArtifacts.from_cooccurrence(before, "co", params).serving(params)
    published.publish(earlier, publish_path)
    current = ModelArtifacts.from_cooccurrence(shared_cooccurrence(baskets(ol)), "co", params).serving(params)
    published.upsert(current, publish_path)
    return published.read_published(spark, publish_path)
