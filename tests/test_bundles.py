"""Bundles, frequent sets, personal lists and the release job, against plain computations."""

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwise.config import MODELS
from cartwise.operators import bundles as B
from cartwise.operators import customers as C
from cartwise.operators.baskets import cooccurrence
from cartwise.plans import evaluation, export, purchases, release
from cartwise.sources import published
from cartwise.sources.tables import OrderTables, read_order_tables

from helpers import basket_df, data_root, rows


def _orders(rng, n, products=12, most=7):
    return [rng.sample(range(1, products), rng.randrange(1, most)) for _ in range(n)]


@pytest.mark.parametrize("hot", [False, True])
def test_bundles_match_brute_force(spark, monkeypatch, hot):
    if hot:
        # Every order with more than two products is dealt out in slices.
        monkeypatch.setattr(B, "hot_order_splits", lambda df, size=2, found=B.hot_order_splits: found(df, size))
    orders = _orders(random.Random(1), 80) + [list(range(1, 12))] * 2
    counts = Counter()
    for order in orders:
        for three in combinations(sorted(order), 3):
            counts.update((i, *sorted(set(three) - {i}, reverse=True)) for i in three)
    expected = []
    for i in range(1, 12):
        best = sorted(((-n, -a, -b) for (item, a, b), n in counts.items() if item == i), key=lambda x: (x[0], x[2], x[1]))[:5]
        expected += [(i, rank, -b, -a, -n) for rank, (n, a, b) in enumerate(best, 1)]
    co = cooccurrence(basket_df(spark, orders))
    assert rows(B.bundle_lists(co.baskets, co.edges), "item_id", "rank_item", "companion_a", "companion_b", "n_orders") == expected


def _closed(orders, least):
    support = lambda s: sum(s <= set(order) for order in orders)
    products = sorted({p for order in orders for p in order})
    found = {}
    for size in range(1, len(products) + 1):
        level = {s: n for s in map(frozenset, combinations(products, size)) if (n := support(s)) >= least}
        if not level:
            break
        found |= level
    return sorted(
        (",".join(map(str, sorted(s))), len(s), n) for s, n in found.items()
        if len(s) > 1 and not any(s < t and n == m for t, m in found.items())
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_closed_sets_match_brute_force(spark, seed):
    rng = random.Random(seed)
    orders = _orders(rng, 60, products=9)
    orders += [[1, 2, 3, 4]] * 5 + [[10, 9]] * 4
    if seed == 3:
        orders = [[7, 8, *order] for order in orders if not {7, 8} & set(order)]
    got = rows(B.closed_sets(basket_df(spark, orders), min_orders=4, one_in=10_000), "items", "n_items", "n_orders")
    assert got == _closed(orders, 4)


def test_a_large_basket_bought_again_and_again_is_one_set(spark):
    orders = [list(range(60))] * 10 + [[1, 2]] * 3 + [[70]]
    got = rows(B.closed_sets(basket_df(spark, orders)), "items", "n_items", "n_orders")
    assert got == [(",".join(map(str, range(60))), 60, 10), ("1,2", 2, 13)]
    assert B.closed_sets(basket_df(spark, orders), one_in=1).count() == 0
    assert B.closed_sets(basket_df(spark, [[1]]).limit(0)).count() == 0


@pytest.mark.parametrize("shallow", [2, 1000])
def test_personal_lists_match_plain_python(spark, shallow):
    rng = random.Random(shallow)
    products = range(1, 16)
    bought = {c: set(rng.sample(products, rng.choice([1, 2, 5, 11, 15]))) for c in range(40)}
    lists = {i: {r: float(rng.randrange(1, 5)) for r in rng.sample([p for p in products if p != i], rng.randrange(3))} for i in products}
    popularity = {p: float(rng.randrange(9)) for p in products}
    ranked = sorted(products, key=lambda p: (-popularity[p], -p))
    expected = []
    for c, held in bought.items():
        sums = Counter()
        for i in held:
            sums.update({r: s for r, s in lists[i].items() if r not in held})
        best = sorted(sums.items(), key=lambda x: (-x[1], -x[0]))[:5]
        best += [(p, popularity[p]) for p in ranked if p not in held and p not in dict(best)][: 5 - len(best)]
        expected += [(c, p, rank, s) for rank, (p, s) in enumerate(best, 1)]
    got = C.personal_lists(
        spark.createDataFrame([(c, p) for c, held in bought.items() for p in held], "customer_id long, product_id long"),
        spark.createDataFrame([(i, r, s) for i, found in lists.items() for r, s in found.items()], "item_id long, recommended_id long, score double"),
        spark.createDataFrame([(p, popularity[p], k) for k, p in enumerate(ranked, 1)], "product_id long, popularity double, pop_rank int"),
        shallow=shallow,
    )
    assert rows(got, "customer_id", "recommended_id", "rank_item", "score") == sorted(expected)


def test_the_best_model_wins_and_ties_go_in_order():
    assert release.best_model(dict.fromkeys(MODELS)) == "co"
    assert release.best_model({"co": 0.1, "gc": 0.2, "lift": 0.2 + 5e-10, "pmi": None}) == "gc"
    assert release.best_model({"co": None, "hybrid": 0.0}) == "hybrid"


def test_release_publishes_the_measured_best(spark, workdir):
    root = os.path.join(data_root(), "sf0.001")
    published.publish(spark.createDataFrame([(9, 9, 1, 1.0)], published.SERVING_SCHEMA), workdir)
    table = release.publish_best_model(spark, root, workdir)
    measured = {r["model"]: r for r in published.read_metrics(spark, workdir).collect()}
    for r in evaluation.time_split_backtest(spark, root).collect():
        assert all(measured[r["model"]][name] == pytest.approx(r[name]) for name in published.MEASURES)
    winner = release.best_model({m: r["map_at_k"] for m, r in measured.items()})
    assert [m for m, r in measured.items() if r["published"]] == [winner]
    expected = export.serving_table_all_models(spark, root).filter(F.col("model") == winner).select(table.columns)
    assert table.count() == expected.count() and table.exceptAll(expected).isEmpty()


def test_jobs_take_dataframes_and_hand_their_table_on(spark, workdir):
    root = os.path.join(data_root(), "sf0.001")
    handed = []
    tables = OrderTables(*read_order_tables(spark, root))
    table = export.export_recommendations(spark, tables, publish_path=workdir, write=handed.append)
    assert handed == [table]
    assert table.exceptAll(export.serving_table(spark, root)).isEmpty()
    with pytest.raises(ValueError, match="catalogue"):
        purchases.category_affinity(spark, tables)
