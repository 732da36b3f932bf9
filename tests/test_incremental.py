"""Daily merges of pair counts and in-place refreshes of the published table."""

import datetime as dt


from cartwise.operators import lines as L
from cartwise.operators.baskets import baskets, cooccurrence, pair_counts
from cartwise.plans import incremental as I
from cartwise.sources import published

from helpers import headers, raw_lines, rows

D1, D2, D3 = dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2, 9), dt.datetime(2026, 1, 3, 9)


def _lines(spark):
    raw = raw_lines(spark, [
        (1, 10, 1, 1, D1), (1, 20, 1, 1, D1), (1, 30, 1, 1, D2),   # spans two days
        (2, 10, 1, 1, D2), (2, 20, 1, 1, D2), (2, 20, 1, 1, D2),   # repeated line
        (3, 20, 1, 1, D3), (3, 30, 1, 1, D3), (3, 40, 1, 1, D3),
        (4, 40, 1, 1, D3),
    ])
    heads = headers(spark, [(o, 1, "wc-processing") for o in (1, 2, 3, 4)])
    return L.order_lines(raw, heads)


PAIR = ("item_id", "recommended_id", "co_count")


def test_day_by_day_equals_recount(spark, workdir):
    ol = _lines(spark)
    for day in (D1, D2, D3):
        I.merge_day(ol, workdir, day.date())
    expected = rows(pair_counts(cooccurrence(baskets(ol))), *PAIR)
    assert rows(I.stored_pair_counts(spark, workdir), *PAIR) == expected
    I.merge_day(ol, workdir, D2.date())
    assert rows(I.stored_pair_counts(spark, workdir), *PAIR) == expected
    freq = rows(I.stored_item_frequency(spark, workdir), "product_id", "freq")
    assert freq == [(10, 2), (20, 3), (30, 2), (40, 2)]


def test_order_moved_to_an_earlier_day_counts_once(spark, workdir):
    heads = headers(spark, [(1, 1, "wc-processing")])
    known = [(1, 10, 1, 1, D2), (1, 20, 1, 1, D2)]
    I.merge_day(L.order_lines(raw_lines(spark, known), heads), workdir, D2.date())
    late = L.order_lines(raw_lines(spark, [*known, (1, 10, 2, 1, D1), (1, 30, 1, 1, D1)]), heads)
    for day in (D1, D2):
        I.merge_day(late, workdir, day.date())
    assert rows(I.stored_pair_counts(spark, workdir), *PAIR) == [
        (a, b, 1) for a in (10, 20, 30) for b in (10, 20, 30) if a != b
    ]


def _serving(spark, data):
    return spark.createDataFrame(data, published.SERVING_SCHEMA)


def test_upsert_writes_changed_products_only(spark, workdir):
    path = f"{workdir}/published"
    old = [(1, 2, 1, 1.0), (1, 3, 2, 0.5), (2, 1, 1, 1.0), (5, 1, 1, 2.0), (-1, 1, 1, 3.0)]
    new = [(1, 2, 1, 1.0), (1, 3, 2, 0.5), (2, 3, 1, 0.75), (7, 1, 1, 1.0), (-1, 1, 1, 3.0)]
    columns = ("item_id", "recommended_id", "rank_item", "score")
    v1 = published.publish(_serving(spark, old), path)
    v2 = published.upsert(_serving(spark, new), path)
    assert rows(published.read_published(spark, path), *columns) == sorted(new)
    written = spark.read.parquet(f"{path}/data/v={v2:08d}/{published.PRODUCTS}")
    assert rows(written, "item_id") == [(2,), (5,), (7,)]
    assert rows(published.read_published(spark, path, v1), *columns) == sorted(old)
    published.publish(_serving(spark, old), path)
    assert rows(published.read_published(spark, path), *columns) == sorted(old)
