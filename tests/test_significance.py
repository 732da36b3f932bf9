"""Diverse lists, significant pairs and intervals between models, against plain computations."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cartwise.operators import evaluation as E
from cartwise.operators.baskets import cooccurrence
from cartwise.operators.diversity import category_labels, diverse_lists
from cartwise.operators.significance import MEANS, log_tail, model_differences, significant_pairs

from helpers import basket_df, rows


def test_diverse_lists_equal_picking_one_by_one(spark):
    rng = random.Random(1)
    labels = {p: rng.choice([None, "", "Kitchen ", "kitchen", " garden", "toys", "toys"]) for p in range(30)}
    counts = {(i, j): rng.randrange(1, 9) for i in range(12) for j in rng.sample(range(30), 14) if i != j}
    catalogue = spark.createDataFrame(list(labels.items()), "product_id long, category string")
    edges = spark.createDataFrame([(i, j, c) for (i, j), c in counts.items()], "item_id long, recommended_id long, co_count long")
    expected = []
    for i in range(12):
        left, picked = {j: c for (seed, j), c in counts.items() if seed == i}, []
        for rank in range(1, 6):
            clean = lambda j: (labels[j] or "").strip().lower() or None
            worth = lambda j: left[j] / 2 ** sum(clean(j) is not None and clean(j) == c for c in picked)
            best = max(left, key=lambda j: (worth(j), j))
            expected.append((i, best, rank, clean(best), worth(best)))
            picked.append(clean(best))
            del left[best]
    got = diverse_lists(edges, category_labels(catalogue)).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == expected


def _exact_tail(both, f_a, f_b, n):
    return Fraction(sum(math.comb(f_a, x) * math.comb(n - f_a, f_b - x) for x in range(both, min(f_a, f_b) + 1)), math.comb(n, f_b))


def test_chances_match_exact_fractions():
    rng = random.Random(2)
    for n in (5, 60, 3000):
        cases = []
        while len(cases) < 60:
            f_a, f_b = rng.randint(1, n), rng.randint(1, n)
            least = max(1, f_a + f_b - n, f_a * f_b // n)
            if least <= min(f_a, f_b):
                cases.append((rng.randint(least, min(f_a, f_b)), f_a, f_b))
        got = log_tail(*np.array(cases).T, float(n))
        for case, value in zip(cases, got, strict=True):
            exact = _exact_tail(*case, n)
            assert value == pytest.approx(math.log(exact.numerator) - math.log(exact.denominator), rel=1e-9, abs=1e-9)


def test_significant_pairs_match_brute_force(spark):
    rng = random.Random(3)
    orders = [rng.sample(range(15), rng.randrange(1, 4)) for _ in range(150)] + [[20, 21]] * 6 + [[22, 23, 1]] * 4 + [[24, 25]]
    sets = [set(order) for order in orders]
    products = sorted(set().union(*sets))
    chances = []
    for a, b in combinations(products, 2):
        f_a, f_b, both = sum(a in s for s in sets), sum(b in s for s in sets), sum({a, b} <= s for s in sets)
        chances.append((_exact_tail(both, f_a, f_b, len(sets)), a, b, both))
    chances.sort()
    last = max((k for k, row in enumerate(chances, 1) if row[0] <= Fraction(k, 20 * len(chances))), default=0)
    expected = sorted((a, b, both) for p, a, b, both in chances if last and p <= chances[last - 1][0])
    co = cooccurrence(basket_df(spark, orders))
    found = significant_pairs(co.edges, len(sets), len(products))
    assert expected and rows(found, "product_a", "product_b", "co_count") == expected
    assert significant_pairs(co.edges.limit(0), 0, 0).count() == 0


def test_intervals_cover_what_resampling_gives(spark):
    rng = random.Random(4)
    orders = [rng.sample(range(8), rng.randrange(1, 5)) for _ in range(300)]
    lists = [(m, i, j, r) for m, shift in (("co", 1), ("lift", 3)) for i in range(8 - shift) for r, j in enumerate([(i + shift) % 8, (i + 2 * shift) % 8], 1)]
    df = spark.createDataFrame(lists, "model string, item_id long, recommended_id long, rank_item int")
    baskets = basket_df(spark, orders)
    got = {r["metric"]: r for r in model_differences(df, baskets, 5, models=("co", "lift")).collect()}
    again = model_differences(df, baskets.repartition(5), 5, models=("co", "lift")).collect()
    assert {r["metric"]: r for r in again} == got

    cases = E.case_hits(df, baskets).toPandas()
    cases["recall_at_k"], cases["hit_rate_at_k"] = cases["hits"] / cases["n_true"], (cases["hits"] > 0) * 1.0
    cases["precision_at_k"], cases["map_at_k"] = cases["hits"] / 5, cases["psum"] / cases["n_true"]
    cases["n"] = 1.0
    sums = {m: part.groupby("order_id")[["n", *MEANS]].sum().reindex(range(1, 301), fill_value=0).to_numpy() for m, part in cases.groupby("model")}
    random_orders = np.random.default_rng(5)
    draws = []
    for _ in range(4000):
        at = random_orders.integers(0, 300, 300)
        a, b = sums["co"][at].sum(axis=0), sums["lift"][at].sum(axis=0)
        draws.append(a[1:] / a[0] - b[1:] / b[0])
    low, high = np.quantile(draws, [0.025, 0.975], axis=0)
    for k, name in enumerate(MEANS):
        a, b = sums["co"].sum(axis=0), sums["lift"].sum(axis=0)
        assert got[name]["difference"] == pytest.approx(a[k + 1] / a[0] - b[k + 1] / b[0], abs=1e-6)
        assert abs(got[name]["low"] - low[k]) < 0.1 * (high[k] - low[k]) and abs(got[name]["high"] - high[k]) < 0.1 * (high[k] - low[k])


def test_models_without_cases_have_no_interval(spark):
    none = spark.createDataFrame([], "model string, item_id long, recommended_id long, rank_item int")
    found = model_differences(none, basket_df(spark, [[1, 2]])).collect()
    assert len(found) == 60 and all(r["difference"] is None and r["low"] is None and r["high"] is None for r in found)
