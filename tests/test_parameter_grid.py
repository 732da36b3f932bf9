"""The tuning grid reuses the time-split holdout: its default-parameter rows must equal the
backtest's rows for the same models."""

import math
import os

from cartwise.config import Params
from cartwise.plans import evaluation

from helpers import data_root

METRICS = ("n_cases", "recall_at_k", "hit_rate_at_k", "precision_at_k", "map_at_k")


def same(a, b) -> bool:
    """Equal counts; means equal up to the order in which partitions were summed."""
    return a == b if isinstance(a, int) else math.isclose(a, b, rel_tol=1e-12)


def test_grid_rows_at_default_parameters_match_the_backtest(spark):
    folder = os.path.join(data_root(), "sf0.001")
    p = Params()
    grid = evaluation.parameter_grid_eval(spark, folder, alphas=(0.5, p.alpha), lams=(p.lam, 1.0)).collect()
    backtest = {r["model"]: r for r in evaluation.time_split_backtest(spark, folder).collect()}
    assert len(grid) == 2 + 2 * 2
    gc = [r for r in grid if r["model"] == "gc" and r["alpha"] == p.alpha]
    hybrid = [r for r in grid if r["model"] == "hybrid" and r["alpha"] == p.alpha and r["lam"] == p.lam]
    assert len(gc) == 1 and len(hybrid) == 1
    for row, model in ((gc[0], "gc"), (hybrid[0], "hybrid")):
        assert backtest[model]["n_cases"] > 0
        for m in METRICS:
            assert same(row[m], backtest[model][m]), (model, m)
    # With lam = 1 the hybrid model is the asymmetric cosine alone.
    pure = [r for r in grid if r["model"] == "hybrid" and r["alpha"] == p.alpha and r["lam"] == 1.0][0]
    for m in METRICS:
        assert same(pure[m], gc[0][m]), m
