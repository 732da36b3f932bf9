"""Building small inputs and comparing results in tests."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from cartwise.sources.tables import HEADERS_SCHEMA, RAW_LINES_SCHEMA

DAY = dt.datetime(2026, 1, 15, 10, 0, 0)


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def raw_lines(spark, rows):
    """rows: (order_id, product_id, qty, customer_id[, date]) tuples."""
    out = []
    for n, r in enumerate(rows):
        order_id, product_id, qty, customer = r[:4]
        when = r[4] if len(r) > 4 else DAY
        out.append((n + 1, order_id, product_id, customer, when, None if qty is None else float(qty)))
    return spark.createDataFrame(out, RAW_LINES_SCHEMA)


def headers(spark, rows):
    """rows: (order_id, customer_id, status) tuples."""
    return spark.createDataFrame(rows, HEADERS_SCHEMA)


def basket_df(spark, orders):
    """orders: list of product-id collections; order ids are 1.. in list order."""
    rows = [(i + 1, int(p)) for i, items in enumerate(orders) for p in sorted(set(items))]
    return spark.createDataFrame(rows, "order_id long, product_id long")


def rows(df, *cols, sort=True):
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out) if sort else out


def lists_by_seed(df):
    """{seed: [(recommended_id, rank_score), ...]} in rank order; `df` is a DataFrame or rows."""
    return _by_seed(df.collect() if hasattr(df, "collect") else df)


def _by_seed(rows_):
    out: dict[int, list] = {}
    for r in sorted(rows_, key=lambda r: (r["item_id"], r["rank_item"])):
        out.setdefault(r["item_id"], []).append((r["recommended_id"], r["rank_score"]))
    return out


def frame_equal(expected: pd.DataFrame, actual: pd.DataFrame, keys: list[str], rtol=1e-9, atol=1e-12) -> list[str]:
    """Differences between two result tables, compared after sorting on `keys`."""
    problems = []
    if list(expected.columns) != list(actual.columns):
        problems.append(f"columns {list(expected.columns)} != {list(actual.columns)}")
        return problems
    if len(expected) != len(actual):
        problems.append(f"rows {len(expected)} != {len(actual)}")
        return problems
    e = expected.sort_values(keys, kind="mergesort").reset_index(drop=True)
    a = actual.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in e.columns:
        x, y = e[c], a[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xs = x.astype("float64").to_numpy()
            ys = y.astype("float64").to_numpy()
            both_nan = pd.isna(xs) & pd.isna(ys)
            close = (abs(xs - ys) <= atol + rtol * abs(ys)) | both_nan
            if not close.all():
                problems.append(f"column {c}: {int((~close).sum())} values differ")
        else:
            xs = x.astype("string").fillna("<NA>").to_numpy()
            ys = y.astype("string").fillna("<NA>").to_numpy()
            if not (xs == ys).all():
                problems.append(f"column {c}: {int((xs != ys).sum())} values differ")
    return problems
