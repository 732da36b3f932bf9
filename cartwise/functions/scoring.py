"""Score expressions of the six models, as built-in Spark column arithmetic.

Inputs are columns `co_count` (c), `f_i`, `f_j` and scalar columns N and f_max. The
arithmetic keeps the order in which the formulas are written, because eps and rounding
make the results order dependent (for example c / sqrt(f_i + eps) / sqrt(f_j + eps)).

Two families exist. Ranking scores order the candidates of a seed. Stored scores feed the
export; for gc and hybrid they use the seed exponent alpha on both products, and stored PMI
is clipped at 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.config import Params, check_model


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def _pmi(c: Column, f_i: Column, f_j: Column, n: Column, eps: float) -> Column:
    n = n.cast("double")
    p_ij = c / n
    p_i = f_i / n
    p_j = f_j / n
    return F.log((p_ij + F.lit(eps)) / ((p_i * p_j) + F.lit(eps)))


def rank_score(model: str, n: Column, f_max: Column, p: Params) -> Column:
    """Ranking score of an observed pair (c > 0) under `model`, in double."""
    check_model(model)
    c, f_i, f_j = _d("co_count"), _d("f_i"), _d("f_j")
    eps = F.lit(p.eps)
    if model == "co":
        return c
    if model == "cos":
        return c / F.sqrt(f_i + eps) / F.sqrt(f_j + eps)
    if model == "lift":
        return (c * n.cast("double")) / ((f_i * f_j) + eps)
    if model == "pmi":
        return F.when(c == 0, F.lit(0.0)).otherwise(_pmi(c, f_i, f_j, n, p.eps))
    gc = c / F.pow(f_i + eps, F.lit(p.alpha)) / F.pow(f_j + eps, F.lit(1 - p.alpha))
    if model == "gc":
        return gc
    return F.lit(p.lam) * gc + F.lit(1 - p.lam) * (f_j / f_max.cast("double"))


def rank_base(model: str, f_max: Column, p: Params) -> Column:
    """Ranking score of an unobserved pair ending in candidate j (column `f_j`)."""
    check_model(model)
    if model == "hybrid":
        return F.lit(1 - p.lam) * (_d("f_j") / f_max.cast("double"))
    return F.lit(0.0)


def stored_score(model: str, n: Column, f_max: Column, p: Params) -> Column:
    """Stored (export) score of an observed pair, in double before the float32 rounding."""
    check_model(model)
    c, f_i, f_j = _d("co_count"), _d("f_i"), _d("f_j")
    eps = F.lit(p.eps)
    if model in ("co", "cos", "lift"):
        raw = rank_score(model, n, f_max, p)
    elif model == "pmi":
        raw = F.greatest(_pmi(c, f_i, f_j, n, p.eps), F.lit(0.0))
    else:
        alpha = F.lit(p.alpha)
        sgc = c / F.pow(f_i + eps, alpha) / F.pow(f_j + eps, alpha)
        if model == "gc":
            raw = sgc
        else:
            raw = F.lit(p.lam) * sgc + F.lit(1 - p.lam) * (f_j / (f_max.cast("double") + eps))
    return F.nanvl(raw, F.lit(0.0))


def stored_base(model: str, f_max: Column, p: Params) -> Column:
    """Stored score of every unobserved pair ending in candidate j, in double."""
    check_model(model)
    if model == "hybrid":
        return F.lit(1 - p.lam) * (_d("f_j") / (f_max.cast("double") + F.lit(p.eps)))
    return F.lit(0.0)


def to_float32(col: Column) -> Column:
    """Round a double to the nearest single-precision value."""
    return col.cast("float")


def export_round(col: Column) -> Column:
    """Half-even rounding to 6 decimal places, stored as FLOAT like the serving table."""
    return F.bround(col.cast("double"), 6).cast("float")
