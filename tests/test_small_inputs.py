"""Hand-built inputs with dirty rows, edge thresholds and tiny catalogues."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.config import MODELS, Params
from cartwise.operators import evaluation as E
from cartwise.operators import lines as L
from cartwise.operators import ranking as R
from cartwise.operators import scores as S
from cartwise.operators import serving as V
from cartwise.operators.baskets import baskets, cooccurrence, item_frequency

from helpers import basket_df, headers, lists_by_seed, raw_lines, rows

K2 = Params(k=2)


@pytest.fixture(scope="module")
def dirty(spark):
    """Orders with a repeated line, one product at two quantities, a zero and a negative
    quantity, a null product, a null order, a missing header and another status."""
    lines = raw_lines(spark, [
        (1, 10, 1, 7), (1, 10, 1, 7), (1, 20, 1, 7), (1, 20, 3, 7), (1, 30, 1, 7),
        (2, 10, 2, 8), (2, 20, 1, 8), (2, 40, 0, 8),
        (3, 10, 1, 9), (3, 30, 1, 9), (3, None, 1, 9),
        (4, 20, 1, 7), (4, 40, 5, 7), (4, 10, -1, 7),
        (5, 50, 1, 8),
        (6, 10, 1, 9), (6, 40, 1, 9),
        (7, 30, 1, 9),
        (None, 10, 1, 9),
    ])
    heads = headers(spark, [
        (1, 7, "wc-processing"), (2, 80, "wc-processing"), (3, None, "wc-processing"),
        (4, 7, "wc-processing"), (5, 8, "wc-processing"), (6, 9, "wc-completed"),
    ])
    return lines, heads


def test_order_lines_of_dirty_input(spark, dirty):
    lines, heads = dirty
    ol = L.order_lines(lines, heads)
    assert ol.count() == 11
    bk = baskets(ol)
    assert bk.count() == 10
    assert rows(item_frequency(bk), "product_id", "freq") == [(10, 3), (20, 3), (30, 2), (40, 1), (50, 1)]
    customers = dict(rows(ol.select("order_id", "customer_id").distinct(), "order_id", "customer_id"))
    assert customers == {1: 7, 2: 80, 3: 9, 4: 7, 5: 8}


def test_line_rejections_count_every_raw_row(spark, dirty):
    lines, heads = dirty
    got = dict(rows(L.line_rejections(lines, heads), "reason", "n_rows"))
    assert got == {"accepted": 12, "bad_qty": 2, "null_product": 1, "null_order": 1, "status": 2, "no_header": 1}
    assert sum(got.values()) == lines.count()


def test_status_must_match_exactly(spark):
    lines = raw_lines(spark, [(1, 10, 1, 1), (2, 10, 1, 1), (3, 10, 1, 1)])
    heads = headers(spark, [(1, 1, "WC-PROCESSING"), (2, 1, "wc-processing "), (3, 1, "wc-processing")])
    assert rows(L.order_lines(lines, heads), "order_id") == [(3,)]


EXPECTED_A = {
    "co": {10: [(30, 2), (20, 2)], 20: [(10, 2), (40, 1)], 30: [(10, 2), (20, 1)], 40: [(20, 1), (50, 0)]},
    "cos": {10: [(30, 0.816497), (20, 0.666667)], 20: [(10, 0.666667), (40, 0.577350)],
            30: [(10, 0.816497), (20, 0.408248)], 40: [(20, 0.577350), (50, 0)]},
    "gc": {10: [(30, 0.680320), (20, 0.666667)], 20: [(10, 0.666667), (40, 0.352156)],
           30: [(10, 0.979931), (20, 0.489965)], 40: [(20, 0.946551), (50, 0)]},
    "lift": {10: [(30, 1.666667), (20, 1.111111)], 20: [(40, 1.666667), (10, 1.111111)],
             30: [(10, 1.666667), (20, 0.833333)], 40: [(20, 1.666667), (50, 0)]},
    "pmi": {10: [(30, 0.510826), (20, 0.105361)], 20: [(40, 0.510826), (10, 0.105361)],
            30: [(10, 0.510826), (50, 0)], 40: [(20, 0.510826), (50, 0)]},
    "hybrid": {10: [(20, 0.733333), (30, 0.677589)], 20: [(10, 0.733333), (30, 0.405461)],
               30: [(10, 0.983945), (20, 0.591972)], 40: [(20, 0.957241), (10, 0.2)],
               50: [(20, 0.2), (10, 0.2)]},
}


@pytest.fixture(scope="module")
def co_a(spark, dirty):
    lines, heads = dirty
    return cooccurrence(baskets(L.order_lines(lines, heads)))


@pytest.mark.parametrize("model", MODELS)
def test_lists_of_dirty_input(spark, co_a, model):
    got = lists_by_seed(R.model_lists(co_a, model, K2))
    exp = EXPECTED_A[model]
    assert sorted(got) == sorted(exp)
    for seed, entries in exp.items():
        assert [r for r, _ in got[seed]] == [r for r, _ in entries], (model, seed)
        for (_, s_got), (_, s_exp) in zip(got[seed], entries):
            assert s_got == pytest.approx(s_exp, abs=1e-6)


def test_stored_gc_differs_from_ranking(spark, co_a):
    stored = {(r["item_id"], r["recommended_id"]): r["score"] for r in S.stored_pair_scores(co_a, "gc", K2).collect()}
    assert stored[(20, 10)] == pytest.approx(0.248027, abs=1e-6)
    assert stored[(20, 40)] == pytest.approx(0.352156, abs=1e-6)


def _popularity(co, model, p):
    return {r["product_id"]: r["popularity"] for r in
            S.popularity_sums(S.stored_pair_scores(co, model, p), S.stored_base_scores(co, model, p)).collect()}


def test_export_popularity_is_a_column_sum(spark, co_a):
    assert _popularity(co_a, "co", K2) == {20: 4, 10: 4, 30: 3, 40: 1, 50: 0}
    hyb = _popularity(co_a, "hybrid", K2)
    for pid, value in {20: 1.425976, 10: 1.290082, 30: 0.970823, 40: 0.548391, 50: 0.266667}.items():
        assert hyb[pid] == pytest.approx(value, abs=1e-6)


def _serving(co, model, p):
    lists = R.all_model_lists(co, p, (model,))
    pairs = S.stored_pair_scores(co, model, p)
    base = S.stored_base_scores(co, model, p)
    pop = S.popularity_sums(pairs, base)
    return V.serving_table(lists, pairs, base, pop, p).drop("model")


def test_serving_table_of_dirty_input(spark, co_a):
    got = rows(_serving(co_a, "co", K2), "item_id", "recommended_id", "rank_item", "score")
    assert got == sorted([
        (10, 30, 1, 2.0), (10, 20, 2, 2.0), (20, 10, 1, 2.0), (20, 40, 2, 1.0),
        (30, 10, 1, 2.0), (30, 20, 2, 1.0), (40, 20, 1, 1.0), (40, 10, 2, 4.0),
        (-1, 20, 1, 4.0), (-1, 10, 2, 4.0),
    ])


def test_coverage_on_training_data(spark, co_a):
    lists = R.model_lists(co_a, "co", K2).withColumn("model", F.lit("co"))
    cov = E.coverage(lists, co_a.baskets, ("co",)).first()
    assert (cov["n_products"], cov["n_without"]) == (5, 1)
    assert cov["pct_without"] == pytest.approx(20.0)
    assert rows(E.uncovered_items(lists, co_a.baskets), "product_id") == [(50,)]


CUTOFF = dt.datetime(2026, 2, 6, 11, 22, 8)


def test_holdout_metrics(spark, co_a):
    lists = R.all_model_lists(co_a, K2)
    before, after = CUTOFF - dt.timedelta(days=1), CUTOFF + dt.timedelta(days=1)
    lines = raw_lines(spark, [
        (101, 10, 1, 1, before), (101, 20, 1, 1, before), (101, 60, 1, 1, before),
        (102, 40, 1, 1, CUTOFF), (102, 50, 1, 1, CUTOFF),
        (103, 30, 1, 1, after), (104, 10, 1, 1, after), (104, 30, 1, 1, after),
    ])
    heads = headers(spark, [(o, 1, "wc-processing") for o in (101, 102, 103, 104)])
    ol = L.order_lines(lines, heads)
    whole = {r["model"]: r for r in E.compare_models(lists, baskets(ol), 2).collect()}
    since = {r["model"]: r for r in E.compare_models(lists, baskets(L.lines_since(ol, "2026-02-06 11:22:08")), 2).collect()}
    exp_all = {"co": (5, .8, 1, .5, .65), "cos": (5, .8, 1, .5, .65), "gc": (5, .8, 1, .5, .65),
               "lift": (5, .8, 1, .5, .6), "pmi": (5, .8, 1, .5, .6), "hybrid": (6, .5, 2 / 3, 1 / 3, 5 / 12)}
    for m, (n, rec, hr, prec, mp) in exp_all.items():
        r = whole[m]
        assert r["n_cases"] == n, m
        assert (r["recall_at_k"], r["hit_rate_at_k"], r["precision_at_k"], r["map_at_k"]) == pytest.approx((rec, hr, prec, mp))
    for m in MODELS:
        r = since[m]
        exp = (4, .5, .5, .25, .375) if m == "hybrid" else (3, 1, 1, .5, 5 / 6)
        assert r["n_cases"] == exp[0], m
        assert (r["recall_at_k"], r["hit_rate_at_k"], r["precision_at_k"], r["map_at_k"]) == pytest.approx(exp[1:])


def test_negative_pmi_ranks_below_unobserved(spark):
    bk = basket_df(spark, [{1, 2}, {1, 4, 5, 6}, {4, 5, 6}, {4, 5, 6}, {4, 5, 6}, {3}])
    got = lists_by_seed(R.model_lists(cooccurrence(bk), "pmi", K2))
    assert [r for r, _ in got[1]] == [2, 3]
    assert got[1][0][1] == pytest.approx(1.098612, abs=1e-6)
    assert got[1][1][1] == 0


def test_threshold_edge_in_double_and_float(spark):
    bk = basket_df(spark, [{1, 2}, {1, 3}] + [{1}] * 8 + [{2}] * 9)
    co = cooccurrence(bk)
    lists = lists_by_seed(R.model_lists(co, "cos", K2))
    assert 2 not in lists
    got = rows(_serving(co, "cos", K2), "item_id", "recommended_id", "rank_item", "score")
    exp = [(1, 3, 1, 0.316228), (1, 2, 2, 0.1), (3, 1, 1, 0.316228), (3, 2, 2, 0.1),
           (-1, 1, 1, 0.416228), (-1, 3, 2, 0.316228)]
    assert [g[:3] for g in got] == sorted(e[:3] for e in exp)
    for g, e in zip(got, sorted(exp)):
        assert g[3] == pytest.approx(e[3], abs=1e-6)


def test_catalogue_smaller_than_k(spark):
    bk = basket_df(spark, [{1, 2}, {1, 2}, {1, 3}])
    co = cooccurrence(bk)
    p = Params(k=5)
    got = lists_by_seed(R.model_lists(co, "co", p))
    assert {s: [r for r, _ in v] for s, v in got.items()} == {1: [2, 3], 2: [1, 3], 3: [1, 2]}
    serving = _serving(co, "co", p)
    assert serving.count() == 9
    assert serving.filter("item_id = -1").count() == 3
    m = E.compare_models(R.model_lists(co, "co", p).withColumn("model", F.lit("co")), bk, 5, ("co",)).first()
    assert m["n_cases"] == 6
    assert (m["recall_at_k"], m["hit_rate_at_k"], m["precision_at_k"], m["map_at_k"]) == pytest.approx((1, 1, .2, 11 / 12))


def test_average_precision_divides_by_truth_size(spark):
    lists = spark.createDataFrame(
        [("co", 1, 2, 1, 1.0), ("co", 1, 3, 2, 1.0)],
        "model string, item_id long, recommended_id long, rank_item int, rank_score double",
    )
    bk = basket_df(spark, [{1, 2, 3, 4, 5}])
    m = E.compare_models(lists, bk, 2, ("co",)).first()
    assert m["n_cases"] == 1
    assert (m["recall_at_k"], m["hit_rate_at_k"], m["precision_at_k"], m["map_at_k"]) == pytest.approx((.5, 1, 1, .5))


def test_empty_input_keeps_schemas(spark):
    lines = raw_lines(spark, [(1, 10, 0, 1)])
    heads = headers(spark, [(1, 1, "wc-processing")])
    co = cooccurrence(baskets(L.order_lines(lines, heads)))
    lists = R.all_model_lists(co, K2)
    assert lists.count() == 0
    assert lists.columns == ["model", "item_id", "recommended_id", "rank_item", "rank_score"]
    serving = _serving(co, "co", K2)
    assert serving.count() == 0
    assert serving.columns == ["item_id", "recommended_id", "rank_item", "score"]
    single = basket_df(spark, [{1}, {2}])
    m = E.compare_models(lists, single, 2)
    assert all(r["n_cases"] == 0 and r["recall_at_k"] is None for r in m.collect())
    assert m.count() == 6
