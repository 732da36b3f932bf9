"""Reports by money, category and customer, on small orders counted by hand."""

import datetime as dt

from cartwise.operators import purchases as P

from helpers import rows

DAY = dt.datetime(2026, 1, 1)


def lines(spark, *bought):
    """bought: (customer, order, product, day)."""
    data = [(o, p, 1.0, c, DAY + dt.timedelta(days=d), "wc-processing") for c, o, p, d in bought]
    return spark.createDataFrame(
        data, "order_id long, product_id long, prod_qty double, customer_id long, dt timestamp_ntz, status string"
    )


def test_repeat_purchases(spark):
    df = lines(spark, (1, 1, 7, 0), (1, 1, 7, 1), (1, 2, 7, 4), (1, 3, 7, 6), (1, 1, 8, 0), (1, 3, 8, 6), (2, 4, 7, 0), (None, 5, 7, 0))
    got = rows(P.repeat_purchases(df), "customer_id", "product_id", "rank_item", "n_orders", "mean_gap_days")
    assert got == [(1, 7, 1, 3, 3.0), (1, 8, 2, 2, 6.0)]


def test_revenue_pairs_count_line_copies_once(spark):
    raw = spark.createDataFrame(
        [(1, 1, 10, 1.0, 5.0), (1, 1, 10, 1.0, 5.0), (2, 1, 10, 1.0, 5.0), (3, 1, 20, 1.0, None), (4, 2, 10, 1.0, -1.5),
         (5, 2, 20, 1.0, 0.25), (6, 3, 20, 1.0, 9.0), (7, 3, 30, 1.0, 9.0), (8, 1, 30, 0.0, 9.0)],
        "order_item_id long, order_id long, product_id long, product_qty double, product_net_revenue double",
    )
    heads = spark.createDataFrame([(1, "wc-processing"), (2, "wc-processing"), (3, "wc-failed")], "order_id long, status string")
    got = rows(P.revenue_pairs(raw, heads), "item_id", "recommended_id", "rank_item", "co_count", "pair_revenue")
    assert got == [(10, 20, 1, 2, 8.75), (20, 10, 1, 2, 8.75)]


def test_category_affinity_ignores_case_and_outer_space(spark):
    baskets = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 4), (3, 2)], "order_id long, product_id long")
    labels = spark.createDataFrame([(1, "Kitchen "), (2, " École"), (3, "kitchen"), (4, "  ")], "product_id long, category string")
    got = rows(P.category_affinity(baskets, labels), "category_a", "category_b", "co_count", "lift")
    assert got == [("kitchen", "école", 1, 1 * 3 / (2 * 2))]


def test_next_order_lists(spark):
    df = lines(spark, (1, 1, 7, 0), (1, 2, 8, 1), (1, 2, 7, 1), (1, 3, 9, 2), (2, 4, 7, 0), (2, 5, 8, 0), (2, 5, 9, 0))
    got = rows(P.next_order_lists(df, k=2), "item_id", "rank_item", "recommended_id", "n_times")
    assert got == [(7, 1, 9, 2), (7, 2, 8, 2), (8, 1, 9, 1)]
