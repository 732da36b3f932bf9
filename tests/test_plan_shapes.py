"""Physical plans: no Python in the hot path, no all-pairs joins, pushed-down scans."""

import os

import pytest

from cartwise.operators import evaluation as E
from cartwise.operators import ranking as R
from cartwise.operators.baskets import cooccurrence
from cartwise.plans import basket_reports, training
from cartwise.plans.inputs import accepted_baskets, accepted_lines

from helpers import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_lists_and_evaluation_plans(spark, root):
    bk = accepted_baskets(spark, root)
    lists = R.all_model_lists(cooccurrence(bk))
    metrics = E.compare_models(lists, bk)
    for df in (lists, metrics):
        text = plan_text(df)
        for word in FORBIDDEN:
            assert word not in text, word


def test_top_k_is_limited_before_the_shuffle(spark, root):
    lists = training.recs_co(spark, root)
    assert "WindowGroupLimit" in plan_text(lists)
    assert "Partial" in lists._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, root):
    text = plan_text(accepted_lines(spark, root))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,wc-processing)" in text
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,status:string>" in text
    assert "IsNotNull(order_id), IsNotNull(product_id), GreaterThan(product_qty,0.0)" in text
    for unused in ("order_item_id", "variation_id", "product_net_revenue", "tax_amount", "total_sales", "date_paid"):
        assert unused not in text


def test_pair_jobs_leave_the_raw_tables_after_writing_the_baskets(spark, root):
    for job in (basket_reports.pair_counts, basket_reports.top_pairs, training.recs_pmi, training.saved_scores):
        read = job(spark, root).inputFiles()
        assert read and not [f for f in read if "order_product_lookup" in f or "order_stats" in f], job.__name__


def test_hot_orders_are_sliced_only_when_present(spark, root):
    bk = accepted_baskets(spark, root)
    plain = plan_text(cooccurrence(bk).edges)
    assert "_slice" not in plain
    # A threshold of one product makes every multi-product order hot.
    sliced = plan_text(cooccurrence(bk, hot_size=1).edges)
    assert "_slice" in sliced and "BroadcastHashJoin" in sliced
    for word in FORBIDDEN:
        assert word not in sliced, word
