"""How pairs and baskets are dealt out to tasks, so that work and shuffles keep to the size of the input."""

import re

import pytest
from pyspark.sql import functions as F

from cartwise.config import Params
from cartwise.operators import baskets as B
from cartwise.operators import evaluation as E
from cartwise.operators import lines as L
from cartwise.operators import ranking as R
from cartwise.operators import scores as S
from cartwise.plans.inputs import accepted_lines, cooccurrence_before, shared_cooccurrence
from cartwise.sources.tables import OrderTables

from helpers import headers, lists_by_seed, raw_lines, rows
from test_plan_shapes import plan_text


@pytest.fixture(scope="module")
def bk(spark):
    # Invented orders: 60 orders of up to seven of 40 products.
    orders = {(o, 1 + (o * o + 7 * i) % 40) for o in range(60) for i in range(1 + o % 7)}
    return spark.createDataFrame(sorted(orders), "order_id long, product_id long")


def files_per_seed(edges) -> int:
    named = edges.select("item_id", F.input_file_name().alias("file"))
    return named.groupBy("item_id").agg(F.countDistinct("file").alias("n")).agg(F.max("n")).first()[0]


@pytest.fixture()
def many_files(spark):
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)


def test_pairs_of_a_seed_lie_together(bk, many_files):
    edges = shared_cooccurrence(bk).edges
    assert len(edges.inputFiles()) > 1 and files_per_seed(edges) == 1


def test_running_pairs_of_a_seed_lie_together(bk, many_files):
    dated = bk.withColumn("dt", F.lit("2026-01-01").cast("timestamp_ntz"))
    edges = cooccurrence_before(dated, ["2025-12-01 00:00:00", "2026-02-01 00:00:00"])[1].edges
    assert len(edges.inputFiles()) > 1 and files_per_seed(edges) == 1


def test_a_seed_in_many_orders_is_dealt_to_several_tasks(bk, many_files):
    edges = B.cooccurrence(bk).edges
    dealt = B.laid_out_by_seed(edges, F.lit(50 * B.SEED_SLICE_ORDERS))
    parts = dealt.withColumn("part", F.spark_partition_id()).groupBy("item_id").agg(F.countDistinct("part").alias("n"))
    assert parts.agg(F.max("n")).first()[0] > 1
    assert sorted(dealt.collect()) == sorted(edges.collect())


def test_number_of_tasks_follows_the_pairs(spark, bk):
    n_pairs = B.cooccurrence(bk).edges.agg(F.sum("co_count")).first()[0] // 2
    assert B.pair_tasks(bk) is None
    assert B.pair_tasks(bk, 1) == n_pairs
    counted = [B.unordered_pair_counts(bk.withColumn("freq", F.lit(0)), splits, n_tasks).collect()
               for splits in (None, B.hot_order_splits(bk, 3)) for n_tasks in (None, 50)]
    assert all(sorted(rows) == sorted(counted[0]) for rows in counted)


def test_cases_are_built_without_shuffling_pairs(spark, bk, monkeypatch):
    lists = spark.createDataFrame(
        [(m, i, 1 + (i - 1 + r * step) % 40, r) for m, step in (("co", 7), ("gc", 14)) for i in range(1, 41, 2) for r in (1, 2, 3)],
        "model string, item_id long, recommended_id long, rank_item int",
    )
    whole = E.case_hits(lists, bk, 3)
    assert "recommended_id" not in "".join(
        line for line in plan_text(E.case_hit_ranks(lists, bk, 3)).splitlines() if "hashpartitioning" in line
    )
    metrics = E.compare_models(lists, bk, 3, ("co", "gc")).collect()
    assert whole.filter("hits > 0").count() and whole.filter("hits = 0").count()
    # The same cases, with all orders above two products taken as too large for one array.
    monkeypatch.setattr(E, "hot_order_splits", lambda rows, size=2: B.hot_order_splits(rows, 2))
    assert sorted(E.case_hits(lists, bk, 3).collect()) == sorted(whole.collect())
    for one, other in zip(sorted(metrics), sorted(E.compare_models(lists, bk, 3, ("co", "gc")).collect())):
        assert one[:2] == other[:2] and one[2:] == pytest.approx(other[2:])


def test_scores_of_one_model_are_had_alone(bk):
    scores = S.all_stored_pair_scores(shared_cooccurrence(bk), Params())
    text = plan_text(scores.filter("model = 'gc'"))
    assert text.count("FileScan") == 1 and "Generate" not in text


def test_changed_pairs_are_built_once(bk):
    held, changed = bk.filter("product_id < 20"), bk.filter("product_id >= 20").withColumn("change", F.lit(1))
    changes = B.pair_count_changes(held, changed)
    assert re.search(r"item_a#\d+L < item_b#\d+L", plan_text(changes))
    both = changes.alias("x").join(
        changes.alias("y"), F.expr("x.item_id = y.recommended_id AND x.recommended_id = y.item_id AND x.co_count = y.co_count")
    )
    assert both.count() == changes.count() > 0


def test_hits_are_looked_up_by_compiled_code(spark, bk):
    lists = spark.createDataFrame([("co", 1, 2, 1), ("co", 1, 3, 2)], "model string, item_id long, recommended_id long, rank_item int")
    assert "lambda" not in plan_text(E.case_hits(lists, bk, 3)) + plan_text(E.compare_models(lists, bk, 3))


@pytest.mark.parametrize("thresholded", [True, False])
def test_short_lists_are_filled_without_reading_the_pairs_again(bk, thresholded):
    lists = R.model_lists(shared_cooccurrence(bk), "co", Params(k=30), thresholded)
    assert plan_text(lists).count("ReadSchema: struct<item_id") == 1
    products = {r[0] for r in bk.select("product_id").distinct().collect()}
    found = lists_by_seed(lists)
    assert set(found) == products
    for seed, entries in found.items():
        n = sum(score > 0 for _, score in entries)
        bought = {item for item, _ in entries[:n]}
        rest = sorted(products - bought - {seed}, reverse=True)
        assert entries[n:] == [(item, 0.0) for item in rest[:30 - n]]


def test_lines_are_checked_in_tasks_of_bounded_size(spark, monkeypatch):
    # Invented lines: every order holds one product twice and another once.
    lines = raw_lines(spark, [(o, p, 1, 7) for o in range(50) for p in (1, 1, 2)])
    tables = OrderTables(lines, headers(spark, [(o, 7, "wc-processing") for o in range(50)]))
    assert L.line_tasks(lines) is None
    n_tasks = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(L, "LINES_PER_TASK", 150 / n_tasks)
    accepted = accepted_lines(spark, tables)
    assert f", {n_tasks}), REPARTITION_BY_NUM" in plan_text(accepted)
    assert rows(accepted, "order_id", "product_id") == [(o, p) for o in range(50) for p in (1, 2)]
