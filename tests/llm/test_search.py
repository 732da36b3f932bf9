"""Lexical search, repeated passages and hard negatives, against brute force."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import hard_negatives as H
from cartwise.llm import lexical_search as L
from cartwise.llm import repeated_passages as R

WORDS = ["river", "Stone", "house", "the", "of", "of", "ñandú", "漢字", "x1", "a-b", "don't", "　", "\x1c", "Ω"]


def _brute_search(texts, queries, top):
    found = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    docs = [found(t) for t in texts]
    n_docs, n_terms = sum(map(bool, docs)), sum(map(len, docs))
    out = []
    for item, text in queries:
        scores = []
        for k, doc in enumerate(docs):
            score = 0
            for term in set(found(text)) & set(doc):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for d in docs) + 1)))
                tf, m = doc.count(term), 100 - 90 + (90 * len(doc) * n_docs) // n_terms
                score += w * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, k))
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_docs", [7, 1000])
def test_search_finds_what_brute_force_finds(spark, documents, block_docs):
    rng = random.Random(block_docs)
    texts = [None, "", "...", "the " * 5000] + [" ".join(rng.choices(WORDS, k=rng.randrange(30))) for _ in range(200)]
    texts += texts[50:60] * 3
    queries = [(k, " ".join(rng.choices(WORDS, k=rng.randrange(1, 9)))) for k in range(30)] + [(30, None), (31, "unknown")]
    df = spark.createDataFrame([*queries, (None, "river")], "item_id long, text string")
    got = L.best_documents(documents(*texts), df, L.Search(top=5, queries_at_once=12, block_docs=block_docs)).collect()
    assert sorted(map(tuple, got)) == _brute_search(texts, queries, 5)


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    impacts = np.sort(rng.integers(1, 1000, (3, 5000)) ** 3, axis=None).reshape(3, 5000)
    docs = np.tile(np.arange(5000), 3)
    lists = L.ImpactLists(np.arange(5000), docs, np.repeat(np.arange(3), 5000), impacts.ravel(), 3)
    best = L.Best(10)
    assert lists.search(np.arange(3), best) < 1000
    assert best.scores.tolist() == sorted(impacts.sum(axis=0).tolist(), reverse=True)[:10]
    # Later blocks must beat what was found before.
    assert lists.search(np.arange(2), best) == 0


def test_search_over_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert L.best_documents(documents("x").limit(0), queries).count() == 0
    assert L.best_documents(documents("river"), queries.limit(0)).count() == 0


def _brute_passages(texts, width):
    docs = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = {}
    for k, doc in enumerate(docs):
        for i in range(len(doc) - width + 1):
            starts.setdefault(tuple(doc[i : i + width]), []).append((k, i))
    covered = {(k, i + n) for places in starts.values() if len(places) > 1 for k, i in places for n in range(width)}
    kept = [[w for i, w in enumerate(doc) if (k, i) not in covered] for k, doc in enumerate(docs)]
    return [(k, len(doc), len(doc) - len(left), hashlib.sha256(" ".join(left).encode()).hexdigest()) for k, (doc, left) in enumerate(zip(docs, kept))]


@pytest.mark.parametrize(("width", "phrase"), [(7, 3), (5, 5), (12, 4)])
def test_passages_match_brute_force(documents, width, phrase):
    rng = random.Random(width)
    prose = lambda n: " ".join(rng.choice(["a", "b", "é", "漢", "　", "c\n", "\td", "e", "ff", "g"]) + str(rng.randrange(9)) for _ in range(n))
    shared = [prose(n) for n in (width - 1, width, width + 1, 3 * width)]
    texts = [None, "", prose(width - 1), "a " * 100, "b " * width, "b " * (width + 1)]
    for _ in range(120):
        texts.append(" ".join(part for _ in range(4) for part in (prose(rng.randrange(15)), rng.choice([*shared, ""]))))
    texts += [texts[20]] * 5 + [texts[21]] + [texts[22] + " end"]
    df = documents(*texts)
    got = R.repeated_passages(df, R.Passages(width, phrase, block_chars=3000))
    rows = got.select("doc_id", "n_words", R.n_removed(), "kept_sha256").collect()
    assert sorted(map(tuple, rows)) == _brute_passages(texts, width)
    clean = R.without_repeated_passages(df, R.Passages(width, phrase, block_chars=3000))
    assert clean.columns == df.columns
    for (doc_id, text), (_, _, n_removed, digest) in zip(clean.orderBy("doc_id").select("doc_id", "text").collect(), sorted(map(tuple, rows))):
        assert hashlib.sha256(b" ".join(R.words_of(text))).hexdigest() == digest
        assert n_removed or text == texts[doc_id]


def test_passages_of_an_empty_table(documents):
    assert R.repeated_passages(documents("x").limit(0)).count() == 0


def _brute_negatives(rows, every, mining):
    usable = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * x) for x in vector], label)
    out = []
    for a, (va, la) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label == la) for i, (v, label) in usable.items() if i != a)
        for s, p, _ in [row for row in scored if row[2]][: mining.positives]:
            close = [(n, i) for n, i, same in scored if not same and 80 * -s <= 100 * -n <= 100 * -s]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(close[: mining.negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("mining", "size"), [(H.Mining(block_rows=16, curve_dims=3, anchors_at_once=20), 1.0), (H.Mining(), 1e6)])
def test_hard_negatives_match_brute_force(spark, mining, size):
    rng = random.Random(3)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(500):
        near = rng.choice(centres)
        rows.append((i, [float(np.float32(x + rng.gauss(0, size / 5))) for x in near], rng.choice([centres.index(near), rng.randrange(6)])))
    rows[7:12] = [(7, None, 1), (8, [1.0, None] * 3, 1), (9, [math.nan] * 6, 1), (10, [math.inf] * 6, 1), (11, [1.0] * 6, None)]
    rows[20:60] = [(i, rows[20][1], rows[i][2]) for i in range(20, 60)]
    rows[300] = (300, [-x for x in rows[20][1]], 9)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("clash"))
    got = H.hard_negatives(df.unionByName(df.filter("vec_id < 30")), F.col("vec_id") % 10 == 0, mining)
    assert sorted(map(tuple, got.collect())) == _brute_negatives(rows, 10, mining)


def test_hard_negatives_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert H.hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    places = H.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_all_vectors_of_a_block():
    rng = np.random.default_rng(2)
    anchors, rows = rng.integers(-99, 99, (20, 5)), rng.integers(-99, 99, (30, 5))
    low, high = H.product_bounds(anchors, rows.min(axis=0), rows.max(axis=0))
    scores = anchors @ rows.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
