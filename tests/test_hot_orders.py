"""Orders larger than the hot-basket size are paired in slices; results must not change."""

from collections import Counter
from itertools import permutations

from cartwise.config import MODELS, Params
from cartwise.operators import ranking as R
from cartwise.operators.baskets import cooccurrence, hot_order_splits
from cartwise.operators.evaluation import basket_pairs

from helpers import basket_df, lists_by_seed, rows

# One order holds most of the catalogue, one has a single product, the rest are small.
ORDERS = [
    list(range(1, 41)),
    [1, 2],
    [2, 3, 5],
    [7],
    [40, 39, 1],
    [11, 12, 13, 14, 15, 16, 17],
    [1, 2],
]


def brute_pairs(orders):
    """Counts of ordered pairs of distinct products bought in the same order."""
    out = Counter()
    for o in orders:
        for a, b in permutations(sorted(set(o)), 2):
            out[(a, b)] += 1
    return out


def test_splits_only_for_large_orders(spark):
    bk = basket_df(spark, ORDERS)
    assert hot_order_splits(bk, hot_size=100) is None
    splits = rows(hot_order_splits(bk, hot_size=6), "order_id", "n_split")
    assert splits == [(1, 7), (6, 2)]


def test_sliced_pair_counts_equal_brute_force(spark):
    bk = basket_df(spark, ORDERS)
    expected = brute_pairs(ORDERS)
    for hot_size in (3, 6, 1000):
        co = cooccurrence(bk, hot_size=hot_size)
        got = {(i, j): c for i, j, c in rows(co.edges, "item_id", "recommended_id", "co_count")}
        assert got == dict(expected), hot_size


def test_sliced_lists_equal_unsliced(spark):
    bk = basket_df(spark, ORDERS)
    p = Params(k=3)
    plain = R.all_model_lists(cooccurrence(bk, hot_size=1000), p)
    sliced = R.all_model_lists(cooccurrence(bk, hot_size=4), p)
    for m in MODELS:
        want = lists_by_seed(plain.filter(plain.model == m))
        got = lists_by_seed(sliced.filter(sliced.model == m))
        assert got == want, m


def test_sliced_basket_pairs_equal_brute_force(spark):
    bk = basket_df(spark, ORDERS)
    expected = sorted(
        (n + 1, a, b) for n, o in enumerate(ORDERS) for a, b in permutations(sorted(set(o)), 2)
    )
    for hot_size in (2, 5, 1000):
        got = rows(basket_pairs(bk, hot_size), "order_id", "item_id", "recommended_id")
        assert got == expected, hot_size
