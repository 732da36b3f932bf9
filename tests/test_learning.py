"""Learned weights and lists against plain computations over all pairs of products."""

import math
import os
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cartwise.config import EVAL_CUTOFF, MODELS, Params
from cartwise.operators import learning as learning_steps
from cartwise.operators.baskets import cooccurrence
from cartwise.operators.learning import UNTAUGHT, Weights, learn_weights, learned_lists
from cartwise.plans import learning
from cartwise.plans.inputs import cooccurrence_before, dated_lines
from cartwise.sources.tables import HEADERS_SCHEMA, RAW_LINES_SCHEMA, OrderTables, read_order_tables

from helpers import basket_df, data_root, rows

P = Params()


def _orders(seed, n, products):
    rng = random.Random(seed)
    return [{min(int(rng.expovariate(0.2)) + 1, products) for _ in range(rng.randrange(1, 6))} for _ in range(n)]


def _counts(orders):
    return Counter(i for o in orders for i in o), Counter(pair for o in orders for pair in permutations(o, 2))


def _chance(orders, weights, i, j):
    """The learned value of j for i, and whether the pair was seen, straight from the formulas."""
    freq, pairs = _counts(orders)
    n, f_max, c = len(orders), max(freq.values()), pairs[i, j]
    logistic = lambda w, xs: 1 / (1 + math.exp(-w[0] - sum(a * x for a, x in zip(w[1:], xs, strict=True))))
    popular = (1 - P.lam) * freq[j] / f_max
    new = logistic(weights.new, [math.log(popular)])
    if not c:
        return new, False
    gc = c / freq[i] ** P.alpha / freq[j] ** (1 - P.alpha)
    lift = c * n / freq[i] / freq[j]
    scores = [c, c / math.sqrt(freq[i] * freq[j]), gc, lift, lift, P.lam * gc + popular]
    return logistic(weights.seen, [math.log(s) for s in scores]), True


def test_lists_match_all_pairs(spark):
    orders = _orders(1, 60, 25) + [{90}, {91, 92}]
    weights = Weights(seen=(-2.0, 0.3, 0.1, 0.9, -0.2, 0.1, 0.4), new=(0.5, 0.7))
    freq, pairs = _counts(orders)
    expected = {}
    for i in {i for i, _ in pairs}:
        as_new = lambda j: 1 / (1 + math.exp(-0.5 - 0.7 * math.log((1 - P.lam) * freq[j] / max(freq.values()))))
        values = [(round(max(_chance(orders, weights, i, j)[0], as_new(j)), 6), j) for j in freq if j != i]
        expected[i] = [s for s, _ in sorted(values, reverse=True)[:5]]
    found = {}
    for i, rank, j, score in rows(learned_lists(cooccurrence(basket_df(spark, orders)), weights), "item_id", "rank_item", "recommended_id", "score"):
        assert i != j and rank == len(found.setdefault(i, [])) + 1
        found[i].append(round(score, 6))
    assert found == expected


def test_weights_expect_as_many_orders_as_there_are(spark):
    """A fitted logistic model with an intercept expects exactly the hits that its trials had."""
    before, later = _orders(2, 150, 20), _orders(3, 120, 24)
    weights = learn_weights(cooccurrence(basket_df(spark, before)), cooccurrence(basket_df(spark, later)))
    known, trials, hits = _counts(before)[0], *_counts(later)
    expected, actual = Counter(), Counter()
    for i, j in permutations(known, 2):
        value, seen = _chance(before, weights, i, j)
        expected[seen] += trials[i] * value
        actual[seen] += hits[i, j]
    assert actual[True] and actual[False]
    for seen in (True, False):
        assert expected[seen] == pytest.approx(actual[seen], rel=1e-3)


def test_learning_without_lessons(spark):
    few = cooccurrence(basket_df(spark, [{1, 2}, {1, 3}]))
    assert learn_weights(few, cooccurrence(basket_df(spark, []))) == UNTAUGHT
    empty = OrderTables(lines=spark.createDataFrame([], RAW_LINES_SCHEMA), headers=spark.createDataFrame([], HEADERS_SCHEMA))
    assert learning.learned_recs(spark, empty).count() == 0


def test_job_learns_from_the_past_and_beats_plain_counts(spark, workdir):
    lines, headers = read_order_tables(spark, os.path.join(data_root(), "sf0.01"))
    lists = learning.learned_recs(spark, OrderTables(lines, headers), workdir)
    measured = {r["model"]: r for r in learning.read_metrics(spark, workdir).collect()}
    assert set(measured) == {*MODELS, learning.LEARNED}
    assert measured["learned"]["n_cases"] == measured["co"]["n_cases"] >= 1000
    assert measured["learned"]["map_at_k"] >= measured["co"]["map_at_k"]

    # The stored weights make the same lists again, from nothing but the lines before the cutoff.
    past = OrderTables(lines.filter(F.col("date_created") < F.lit(EVAL_CUTOFF).cast("timestamp_ntz")), headers)
    known = cooccurrence_before(dated_lines(spark, past), [EVAL_CUTOFF])[0]
    again = learned_lists(known, learning.read_weights(spark, workdir))
    columns = ("item_id", "rank_item", "recommended_id")
    assert rows(again, *columns) == rows(lists, *columns)


def test_fits_read_pairs_joined_beforehand(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(learning_steps, "_fitted", lambda counts, inputs: fitted.append(counts.inputFiles()))
    learn_weights(cooccurrence(basket_df(spark, _orders(5, 20, 9))), cooccurrence(basket_df(spark, _orders(6, 20, 9))))
    assert len(fitted) == 2
    for files, name in zip(fitted, ("seen-pairs", "new-pairs"), strict=True):
        assert files and all(name in file for file in files)
