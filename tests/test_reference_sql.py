"""Each job against DuckDB SQL that scores every catalogue pair densely.

The SQL is written independently of the sparse Spark plans (no pools, no pruning), so
agreement checks the padding pools, the thresholds and the float32 export arithmetic.
"""

import os

import duckdb
import pandas as pd
import pytest

from cartwise.plans import basket_reports, evaluation, export, incremental, purchases, sql, training

from helpers import data_root, frame_equal

JOBS = {
    "order_lines": basket_reports.order_lines,
    "line_rejections": basket_reports.line_rejections,
    "lines_since": basket_reports.lines_since,
    "baskets": basket_reports.baskets,
    "basket_stats": basket_reports.basket_stats,
    "basket_size_histogram": basket_reports.basket_size_histogram,
    "item_frequency": basket_reports.item_frequency,
    "pair_counts": basket_reports.pair_counts,
    "item_popularity": basket_reports.item_popularity,
    "catalogue_orphan_lines": basket_reports.catalogue_orphan_lines,
    "top_pairs": basket_reports.top_pairs,
    "pair_rule_metrics": basket_reports.pair_rule_metrics,
    "recs_co": training.recs_co,
    "recs_cos": training.recs_cos,
    "recs_gc": training.recs_gc,
    "recs_lift": training.recs_lift,
    "recs_pmi": training.recs_pmi,
    "recs_hybrid": training.recs_hybrid,
    "eligible_seeds": training.eligible_seeds,
    "top_k_all_seeds": training.top_k_all_seeds,
    "train_summary": training.train_summary,
    "train_recommenders": training.train_recommenders,
    "saved_scores": training.saved_scores,
    "saved_scores_gc": training.saved_scores_gc,
    "saved_scores_pmi": training.saved_scores_pmi,
    "saved_scores_hybrid": training.saved_scores_hybrid,
    "save_model_scores": training.save_model_scores,
    "score_popularity": export.score_popularity,
    "confident_recs": export.confident_recs,
    "backfill": export.backfill,
    "global_fallback": export.global_fallback,
    "export_recommendations": export.export_recommendations,
    "serving_table_all_models": export.serving_table_all_models,
    "serve_lookup": export.serve_lookup,
    "eval_cases": evaluation.eval_cases,
    "case_hits": evaluation.case_hits,
    "compare_models": evaluation.compare_models,
    "compare_models_since": evaluation.compare_models_since,
    "evaluate_recommenders": evaluation.evaluate_recommenders,
    "coverage": evaluation.coverage,
    "uncovered_items": evaluation.uncovered_items,
    "coverage_all_models": evaluation.coverage_all_models,
    "per_seed_metrics": evaluation.per_seed_metrics,
    "model_list_overlap": evaluation.model_list_overlap,
    "time_split_backtest": evaluation.time_split_backtest,
    "metrics_by_k": evaluation.metrics_by_k,
    "monthly_backtest": evaluation.monthly_backtest,
    "serving_table_eval": evaluation.serving_table_eval,
    "merge_pair_counts_daily": incremental.merge_pair_counts_daily,
    "upsert_serving_table": incremental.upsert_serving_table,
    "bundle_recs": purchases.bundle_recs,
    "customer_recommendations": purchases.customer_recommendations,
    "trending_recs": incremental.trending_recs,
    "similar_products": purchases.similar_products,
}

# Inputs with nulls, repeated rows and repeated keys; checked on the jobs most exposed to them.
ODD_JOBS = [
    "order_lines", "line_rejections", "baskets", "basket_stats", "pair_counts", "catalogue_orphan_lines",
    "train_recommenders", "save_model_scores", "export_recommendations", "serve_lookup", "evaluate_recommenders",
    "serving_table_eval", "monthly_backtest", "bundle_recs", "customer_recommendations",
    "trending_recs", "similar_products",
]


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]").astype("string")
    return df


def _duck(folder: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ("order_product_lookup", "order_stats", "product_meta_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql.statement(name)).df()


def _check(spark, folder, name):
    expected = _normalise(_duck(folder, name))
    actual = _normalise(JOBS[name](spark, folder).toPandas())
    problems = frame_equal(expected, actual, list(expected.columns))
    assert not problems, f"{name}: {problems}"


@pytest.mark.parametrize("name", ODD_JOBS)
def test_odd_tables(spark, name):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    _check(spark, folder, name)
