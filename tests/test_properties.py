"""Property tests: the sparse plans against a brute-force dense computation."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwise.config import MODELS, Params
from cartwise.operators import ranking as R
from cartwise.operators.baskets import cooccurrence

from helpers import basket_df, lists_by_seed

P = Params(k=3)


def dense_lists(orders, p: Params):
    """Every model's lists by scoring every pair of products, straight from the formulas."""
    items = sorted({i for o in orders for i in o})
    idx = {x: n for n, x in enumerate(items)}
    n_orders = len(orders)
    x = np.zeros((n_orders, len(items)))
    for r, o in enumerate(orders):
        for i in set(o):
            x[r, idx[i]] = 1
    c = x.T @ x
    f = np.diag(c).copy()
    eps = p.eps
    out = {}
    for model in MODELS:
        s = np.zeros_like(c)
        for a in range(len(items)):
            for b in range(len(items)):
                cab, fa, fb = c[a, b], f[a], f[b]
                if model == "co":
                    v = cab
                elif model == "cos":
                    v = cab / math.sqrt(fa + eps) / math.sqrt(fb + eps)
                elif model == "gc":
                    v = cab / (fa + eps) ** p.alpha / (fb + eps) ** (1 - p.alpha)
                elif model == "lift":
                    v = (cab * n_orders) / (fa * fb + eps)
                elif model == "pmi":
                    v = 0.0 if cab == 0 else math.log((cab / n_orders + eps) / ((fa / n_orders) * (fb / n_orders) + eps))
                else:
                    g = cab / (fa + eps) ** p.alpha / (fb + eps) ** (1 - p.alpha)
                    v = p.lam * g + (1 - p.lam) * (fb / f.max())
                s[a, b] = v
        lists = {}
        for a, seed in enumerate(items):
            cands = [(s[a, b], items[b]) for b in range(len(items)) if b != a]
            if not cands or max(v for v, _ in cands) <= p.threshold:
                continue
            cands.sort(key=lambda t: (-t[0], -t[1]))
            lists[seed] = [(j, v) for v, j in cands[: p.k]]
        out[model] = lists
    return out


baskets_strategy = st.lists(st.sets(st.integers(1, 12), min_size=1, max_size=6), min_size=1, max_size=14)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=baskets_strategy)
def test_sparse_equals_dense(spark, orders):
    expected = dense_lists(orders, P)
    got_all = R.all_model_lists(cooccurrence(basket_df(spark, orders)), P).collect()
    for model in MODELS:
        got = lists_by_seed([r for r in got_all if r["model"] == model])
        exp = expected[model]
        assert sorted(got) == sorted(exp), model
        for seed in exp:
            assert [j for j, _ in got[seed]] == [j for j, _ in exp[seed]], (model, seed)
            assert np.allclose([v for _, v in got[seed]], [v for _, v in exp[seed]], rtol=1e-9, atol=1e-12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=baskets_strategy, copies=st.integers(1, 3), parts=st.integers(1, 5))
def test_repeats_and_partitioning_change_nothing(spark, orders, copies, parts):
    once = basket_df(spark, orders)
    rows = once.collect() * copies
    again = spark.createDataFrame(rows, once.schema).repartition(parts).distinct()
    a = R.all_model_lists(cooccurrence(once), P)
    b = R.all_model_lists(cooccurrence(again), P)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=baskets_strategy)
def test_lists_are_well_formed(spark, orders):
    co = cooccurrence(basket_df(spark, orders))
    edges = {(r["item_id"], r["recommended_id"]): r["co_count"] for r in co.edges.collect()}
    for (i, j), c in edges.items():
        assert i != j and edges[(j, i)] == c
    lists = R.all_model_lists(co, P).collect()
    per = {}
    for r in lists:
        per.setdefault((r["model"], r["item_id"]), []).append(r)
    for (model, seed), entries in per.items():
        ranks = sorted(e["rank_item"] for e in entries)
        assert ranks == list(range(1, len(ranks) + 1))
        recs = [e["recommended_id"] for e in entries]
        assert seed not in recs and len(set(recs)) == len(recs)
