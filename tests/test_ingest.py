"""Stream ingest: whatever the batches, the tables equal the batch results over the final headers."""

import pytest

from cartwise.operators import lines as L
from cartwise.operators.baskets import baskets, cooccurrence, item_frequency, pair_counts
from cartwise.operators.ranking import model_lists
from cartwise.sources import changes
from cartwise.sources.tables import RAW_LINES_SCHEMA
from cartwise.streaming import ingest as streamed
from cartwise.streaming.ingest import LineIngest, raw_line_stream

from helpers import headers, raw_lines, rows
from test_plan_shapes import plan_text

OPEN, DONE = "wc-pending", "wc-processing"
LINES = [
    (1, 10, 1, 5), (1, 20, 1, 5), (2, 10, 1, 6), (2, 30, 2, 6), (None, 10, 1, 6), (3, 10, None, 7),
    (3, 20, 1, 7), (3, 30, 1, 7), (1, 30, 1, 5), (1, 10, 1, 5), (2, 20, 0, 6), (4, 50, 1, 8), (4, 10, 1, 8),
]


def assert_equals_batch(spark, ingest, raw, heads):
    ol = L.order_lines(raw, heads)
    assert ingest.accepted_lines().columns == list(L.ORDER_LINE_COLUMNS)
    assert rows(ingest.accepted_lines(), *L.ORDER_LINE_COLUMNS) == rows(ol, *L.ORDER_LINE_COLUMNS)
    assert rows(ingest.line_rejections(), "reason", "n_rows") == rows(L.line_rejections(raw, heads), "reason", "n_rows")
    co = cooccurrence(baskets(ol))
    assert rows(ingest.item_frequency(), "product_id", "freq") == rows(item_frequency(baskets(ol)), "product_id", "freq")
    pair = ("item_id", "recommended_id", "co_count")
    assert rows(ingest.pair_counts(), *pair) == rows(pair_counts(co), *pair)
    entry = ("item_id", "recommended_id", "rank_item", "rank_score")
    assert rows(ingest.recs_co(), *entry) == rows(model_lists(co, "co"), *entry)


class Headers:
    """A header table whose newest written state is the one that counts."""

    def __init__(self, spark, folder):
        self.spark, self.path = spark, f"{folder}/headers"

    def set(self, *data):
        self.now = headers(self.spark, list(data))
        self.now.write.mode("overwrite").parquet(self.path)


def test_headers_that_appear_or_change_are_followed(spark, workdir):
    heads = Headers(spark, workdir)
    heads.set((1, 5, DONE), (2, 6, OPEN))
    ingest = LineIngest(spark, heads.path, f"{workdir}/out")
    raw = raw_lines(spark, LINES)
    ingest.process_batch(raw.filter("order_item_id <= 7"), 0)
    assert_equals_batch(spark, ingest, raw.filter("order_item_id <= 7"), heads.now)
    # Order 1 is taken back, 2 is accepted under another customer, 3 and 4 appear.
    heads.set((1, 5, OPEN), (2, 9, DONE), (3, None, DONE), (4, 8, DONE))
    ingest.process_batch(raw.filter("order_item_id > 7"), 1)
    assert_equals_batch(spark, ingest, raw, heads.now)
    # No line arrives any more.
    heads.set((1, 5, DONE), (2, 9, DONE), (3, 7, OPEN))
    ingest.refresh()
    assert_equals_batch(spark, ingest, raw, heads.now)


def test_stopped_and_replayed_batches_count_once(spark, workdir, monkeypatch):
    heads = Headers(spark, workdir)
    heads.set((1, 5, DONE))
    ingest = LineIngest(spark, heads.path, f"{workdir}/out")
    raw = raw_lines(spark, LINES)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(changes.Update, "commit", stop)
        with pytest.raises(InterruptedError):
            ingest.process_batch(raw, 0)
    assert ingest.last_committed() is None
    heads.set((1, 5, DONE), (2, 6, DONE), (3, 7, DONE))
    ingest.process_batch(raw, 0)
    ingest.process_batch(raw, 0)
    assert_equals_batch(spark, ingest, raw, heads.now)


def test_stream_of_files_with_folded_history(spark, workdir, monkeypatch):
    monkeypatch.setattr(changes, "FOLD_AFTER", 1)
    heads = Headers(spark, workdir)
    heads.set((1, 5, DONE), (2, 6, DONE), (3, 7, OPEN))
    raw = raw_lines(spark, LINES)
    ingest = LineIngest(spark, heads.path, f"{workdir}/out")
    for n, condition in enumerate(("order_item_id <= 5", "order_item_id > 5")):
        raw.filter(condition).coalesce(1).write.parquet(f"{workdir}/landing/{n}")
        ingest.start(raw_line_stream(spark, f"{workdir}/landing/*"), f"{workdir}/checkpoint").awaitTermination()
    assert_equals_batch(spark, ingest, raw, heads.now)


def test_no_lines(spark, workdir):
    heads = Headers(spark, workdir)
    heads.set()
    ingest = LineIngest(spark, heads.path, f"{workdir}/out")
    ingest.process_batch(spark.createDataFrame([], RAW_LINES_SCHEMA), 0)
    assert ingest.accepted_lines().count() == ingest.recs_co().count() == 0


def test_pairs_of_changed_products_are_added_up_once(spark, workdir, monkeypatch):
    heads = Headers(spark, workdir)
    heads.set((1, 5, DONE), (2, 6, DONE))
    plans, rank = [], streamed.all_model_lists
    monkeypatch.setattr(streamed, "all_model_lists", lambda co, *rest: plans.append(plan_text(co.edges)) or rank(co, *rest))
    LineIngest(spark, heads.path, f"{workdir}/out").process_batch(raw_lines(spark, LINES), 0)
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
