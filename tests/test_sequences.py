"""Purchase sequences, trends and the quality of personal lists, against plain computations."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from cartwise.operators import customers as C
from cartwise.operators.sequences import purchase_sequences
from cartwise.plans import incremental as I
from cartwise.sources.changes import Snapshot

from helpers import rows

LINES = "order_id long, product_id long, customer_id long, dt timestamp_ntz"
START = dt.datetime(2026, 1, 1)


def _customers(rng, n, products, most):
    """Lines of customers with up to `most` orders each; some orders span two days, some lines repeat."""
    found, order_id = [], 0
    for customer in range(n):
        for _ in range(rng.randrange(1, most)):
            order_id += 1
            when = START + dt.timedelta(days=rng.randrange(60))
            for product in rng.choices(range(1, products), k=rng.randrange(1, 4)):
                found.append((order_id, product, customer, when + dt.timedelta(days=rng.choice([0, 0, 1]))))
    return found


def _follows(orders, sequence):
    left = list(sequence)
    for held in orders:
        if left and left[0] in held:
            left.pop(0)
    return not left


@pytest.mark.parametrize("seed, slice_orders", [(1, 1024), (2, 1), (3, 3)])
def test_sequences_match_brute_force(spark, seed, slice_orders):
    lines = _customers(random.Random(seed), 25, 7, 9)
    times, held = {}, defaultdict(set)
    for order, product, customer, when in lines:
        times[customer, order] = min(when, times.get((customer, order), when))
        held[customer, order].add(product)
    paths = defaultdict(list)
    for customer, order in sorted(times, key=lambda key: (key[0], times[key], key[1])):
        paths[customer].append(held[customer, order])
    expected = []
    for size in range(3, 7):
        for sequence in itertools.permutations(range(1, 7), size):
            n = sum(_follows(orders, sequence) for orders in paths.values())
            if n >= 6:
                expected.append((",".join(map(str, sequence)), size, n))
    nobody = [(10_000 + k, k % 7, None, START + dt.timedelta(days=k)) for k in range(30)]
    df = spark.createDataFrame(lines + nobody, LINES)
    got = rows(purchase_sequences(df, 6, 200, slice_orders), "sequence", "n_products", "n_customers")
    assert expected and got == sorted(expected)


def test_no_customers_have_no_sequences(spark):
    assert purchase_sequences(spark.createDataFrame([(1, 1, None, START)], LINES)).count() == 0
    assert purchase_sequences(spark.createDataFrame([], LINES)).count() == 0


def _trend_weights(spark, folder):
    found = Snapshot(spark, folder, I.TREND_TABLES).current("weights").collect()
    return {(r["item_id"], r["recommended_id"]): r["weight"] for r in found}


def test_trends_do_not_depend_on_how_days_are_merged(spark, workdir):
    lines = [row[:2] + row[3:] for row in _customers(random.Random(4), 12, 8, 4)]
    lines += [(900, 1, dt.datetime(1900, 1, 1)), (900, 99, dt.datetime(1900, 1, 1)), (901, 1, START), (901, 98, START + dt.timedelta(days=500))]
    df = spark.createDataFrame(lines, "order_id long, product_id long, dt timestamp_ntz").cache()
    as_of = "2026-02-10 12:00:00"
    first, held = {}, defaultdict(set)
    for order, product, when in lines:
        first[order] = min(when, first.get(order, when))
        held[order].add(product)
    expected = Counter()
    for order, products in held.items():
        age = max(0.0, (dt.datetime(2026, 2, 10, 12) - first[order]).total_seconds() / 86_400)
        for pair in itertools.permutations(products, 2):
            expected[pair] += 0.5 ** (age / 30)
    once, parts = f"{workdir}/once", f"{workdir}/parts"
    I.merge_trends(df, once, as_of, 30)
    # Later days first: orders that began earlier must be moved back.
    for part in ("dt >= '2026-02-01'", "dt < '2026-01-20'", "dt >= '2026-01-20' AND dt < '2026-02-01'", "dt < '2026-01-20'"):
        I.merge_trends(df.filter(part), parts, as_of, 30)
    got = _trend_weights(spark, once)
    assert got == _trend_weights(spark, parts)
    assert got.keys() == expected.keys() and all(float(got[pair]) == pytest.approx(expected[pair], abs=1e-12) for pair in got)
    lists = I.trending_lists(Snapshot(spark, once, I.TREND_TABLES).current("weights"))
    best = []
    for item in sorted({a for a, _ in expected}):
        near = sorted(((-round(w, 6), -b) for (a, b), w in expected.items() if a == item))[:5]
        best += [(item, rank, -b, -w) for rank, (w, b) in enumerate(near, 1)]
    assert rows(lists, "item_id", "rank_item", "recommended_id", "weight") == best
    assert (99, 1, 1, 0.0) in best


def test_quality_of_personal_lists(spark):
    schema = "customer_id long, recommended_id long, rank_item int"
    personal = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 10, 1), (3, 10, 1)], schema)
    popular = spark.createDataFrame([(1, 20, 1), (2, 10, 1), (3, 10, 1)], schema)
    # Customer 4 has no list, customer 3 buys nothing new.
    truth = spark.createDataFrame([(1, 10), (1, 12), (1, 30), (2, 99), (4, 10)], "customer_id long, product_id long")
    got = {r["list_name"]: tuple(r)[1:] for r in C.list_quality({"personal": personal, "popular": popular}, truth).collect()}
    assert got["personal"] == pytest.approx((2, 2 / 3 / 2, 0.5, 0.2, (1 + 2 / 3) / 3 / 2))
    assert got["popular"] == (2, 0.0, 0.0, 0.0, 0.0)
    none = C.list_quality({"personal": personal}, truth.limit(0)).collect()
    assert [tuple(r) for r in none] == [("personal", 0, None, None, None, None)]
