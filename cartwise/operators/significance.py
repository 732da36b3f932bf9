"""What is more than chance: significant product pairs, and intervals for differences between models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.config import MODELS
from cartwise.operators.evaluation import METRIC_COLUMNS, case_hits
from cartwise.operators.numbering import number_rows
from cartwise.session import materialize

MEANS = METRIC_COLUMNS[1:]
# log(n!) minus Stirling's first terms, exact for small n; the series below serves the others.
_SMALL = np.array([0.0] + [math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi) for n in range(1, 16)])


def _stirling_rest(n: np.ndarray) -> np.ndarray:
    large = np.maximum(n, 15)
    series = (1 / 12 - (1 / 360 - 1 / 1260 / large**2) / large**2) / large
    return np.where(n < 16, _SMALL[np.minimum(n, 15).astype(int)], series)


def _deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """x log(x / mean) + mean - x, also accurate where both are close."""
    close = np.abs(x - mean) < 0.1 * (x + mean)
    v = np.where(close, (x - mean) / (x + mean), 0)
    total, power = (x - mean) * v, 2 * x * v
    for odd in range(3, 25, 2):
        power = power * v * v
        total = total + power / odd
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(close, total, np.where(x > 0, x * np.log(x / mean), 0) + mean - x)


def _log_binomial(x: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log of the binomial probability by saddle-point expansion, which keeps its digits for any n; 0 < p < 1."""
    inside = (x > 0) & (x < n)
    a, b = np.where(inside, x, 1), np.where(inside, n - x, 1)
    m = np.where(inside, n, 2)
    body = _stirling_rest(m) - _stirling_rest(a) - _stirling_rest(b) - _deviance(a, m * p) - _deviance(b, m * (1 - p))
    return np.where(inside, body + 0.5 * np.log(m / (2 * np.pi * a * b)), np.where(x > 0, n * np.log(p), n * np.log1p(-p)))


def log_tail(both: np.ndarray, f_a: np.ndarray, f_b: np.ndarray, n: float) -> np.ndarray:
    """Log of the chance that f_b of n orders, drawn at random, include at least `both` of the f_a."""
    both, f_a, f_b = (np.asarray(x, np.float64) for x in (both, f_a, f_b))
    p = np.minimum(f_b / n, 1 - 1e-16)
    first = _log_binomial(both, f_a, p) + _log_binomial(f_b - both, n - f_a, p) - _log_binomial(f_b, np.full_like(f_b, n), p)
    # Further terms follow from the first by their ratios, until they no longer count.
    total, term, x = np.ones_like(both), np.ones_like(both), both.copy()
    going = np.arange(len(both))
    while len(going):
        k, a, b = x[going], f_a[going], f_b[going]
        term[going] *= (a - k) * (b - k) / ((k + 1) * np.maximum(n - a - b + k + 1, 1))
        total[going] += term[going]
        x[going] += 1
        going = going[term[going] > 1e-17 * total[going]]
    return np.where(f_b >= n, 0.0, np.minimum(first + np.log(total), 0.0))


def significant_pairs(edges: DataFrame, n_orders: int, n_products: int, rate: float = 0.05) -> DataFrame:
    """(product_a, product_b, co_count, expected, log10_p): pairs bought together more often than chance explains, with
    at most a share of `rate` false finds expected among them (Benjamini and Hochberg).

    All pairs of products count as tested, also those never bought together, whose chance is 1. Pairs at or below their
    expected count cannot pass and are left out before the chances are ranked, in parallel.
    """

    @F.pandas_udf("double")
    def log_p(both: pd.Series, f_a: pd.Series, f_b: pd.Series) -> pd.Series:
        return pd.Series(log_tail(both.to_numpy(), f_a.to_numpy(), f_b.to_numpy(), float(n_orders)))

    expected = F.col("f_i").cast("double") * F.col("f_j") / F.lit(float(max(n_orders, 1)))
    tested = edges.filter((F.col("item_id") < F.col("recommended_id")) & (F.col("co_count") > expected)).select(
        F.col("item_id").alias("product_a"), F.col("recommended_id").alias("product_b"), "co_count", expected.alias("expected"),
        log_p("co_count", "f_i", "f_j").alias("log_p"),
    )
    ranked = number_rows(tested, [F.asc("log_p"), F.asc("product_a"), F.asc("product_b")], "place")
    n_tests = max(n_products * (n_products - 1) / 2, 1)
    # The margin covers the last digits of equal chances.
    passes = F.col("log_p") <= F.log(F.col("place") * F.lit(rate / n_tests)) + 1e-12
    last = ranked.filter(passes).agg(F.max("log_p")).first()[0]
    found = ranked.filter(F.lit(False) if last is None else F.col("log_p") <= last + 1e-12)
    return found.select("product_a", "product_b", "co_count", "expected", (F.col("log_p") / math.log(10)).alias("log10_p"))


def _draw_sums(replicates: int):
    """Each replicate's sums over the orders of a task, where a hash of the order decides how often it is drawn.

    Replicate 0 takes every order once."""
    steps = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    salts = np.random.default_rng(7).integers(1, 2**63, replicates, np.uint64)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = 0.0
        for batch in batches:
            values = np.stack(batch["sums"])
            keys = batch["key"].to_numpy(np.int64).view(np.uint64)
            for start in range(0, len(batch), 512):
                mixed = (keys[start : start + 512, None] ^ salts) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                times = np.searchsorted(steps, (mixed >> np.uint64(11)) / 2.0**53)
                sums = sums + np.vstack([np.ones(len(times)), times.T]) @ values[start : start + 512]
        if np.ndim(sums):
            yield pd.DataFrame({"replicate": np.arange(replicates + 1), "sums": list(sums)})

    return run


def model_differences(
    lists: DataFrame, baskets_df: DataFrame, k: int = 5, replicates: int = 2_000, models: tuple[str, ...] = MODELS
) -> DataFrame:
    """(model_a, model_b, metric, difference, low, high) for each pair of models: their metrics' difference and its 95% interval.

    The orders are redrawn with replacement (Poisson bootstrap): an order brings all its cases each time, and
    both models face the same draw. One pass over the orders serves all replicates. How often an
    order is drawn depends on its id alone, so a rerun gives the same intervals.
    """
    n_true = F.col("n_true").cast("double")
    amounts = [F.lit(1.0), F.col("hits") / n_true, (F.col("hits") > 0).cast("double"), F.col("hits") / F.lit(float(k)), F.col("psum") / n_true]
    of_model = lambda model, amount: F.sum(F.when(F.col("model") == model, amount).otherwise(0.0))
    orders = case_hits(lists, baskets_df, k).groupBy("order_id").agg(F.array(*[of_model(m, a) for m in models for a in amounts]).alias("sums"))
    drawn = orders.select(F.xxhash64("order_id").alias("key"), "sums").mapInPandas(_draw_sums(replicates), "replicate int, sums array<double>")
    total = lambda at: F.sum(F.col("sums")[at])
    width = len(amounts)
    mean = lambda m, a: F.try_divide(total(m * width + a), total(m * width))
    metrics = materialize(drawn.groupBy("replicate").agg(*[
        mean(m, a).alias(f"{model}_{name}") for m, model in enumerate(models) for a, name in enumerate(MEANS, 1)
    ]), "replicates")

    def row(a: str, b: str, name: str) -> Column:
        return F.struct(
            F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.lit(name).alias("metric"), (F.col(f"{a}_{name}") - F.col(f"{b}_{name}")).alias("d")
        )

    pairs = [(a, b, name) for a, b in combinations(sorted(models), 2) for name in MEANS]
    rows = metrics.select("replicate", F.explode(F.array(*[row(*pair) for pair in pairs])).alias("r")).select("replicate", "r.*")
    redrawn = F.when(F.col("replicate") > 0, F.col("d"))
    found = rows.groupBy("model_a", "model_b", "metric").agg(
        F.bround(F.max(F.when(F.col("replicate") == 0, F.col("d"))), 6).alias("difference"),
        F.round(F.percentile(redrawn, F.lit(0.025)), 9).alias("low"), F.round(F.percentile(redrawn, F.lit(0.975)), 9).alias("high"),
    )
    every = lists.sparkSession.createDataFrame(pairs, "model_a string, model_b string, metric string")
    return every.join(found, ["model_a", "model_b", "metric"], "left")
