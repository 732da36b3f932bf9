"""Ranked lexical search: the documents that match each query best, by weighted terms.

A term is a run of ASCII letters, ASCII digits and other characters beyond ASCII; A to Z count as
small letters. A document's impact for a term grows with the term's occurrences, shrinks with the
document's length and is weighted by the term's rarity. Its score is the sum over the query's terms,
in whole numbers, so that every plan gives the same result.

Each task holds the impact lists of some thousand documents at a time and searches them by the Best
Position Algorithm. It reads every list on from its first unseen position and looks up each document
that it meets in all other lists, which marks positions there as seen, too. The impacts at the
first unseen positions bound the score of every document not met yet. Once they add up to strictly
less than the lowest score of the query's best documents so far, which include those of earlier
blocks, nothing can change. Only a task's best documents leave it.

Missing and empty texts have no terms and are never found. Of equal scores the smaller document id comes
first. Queries without an id take no part; several rows with one id make one query with the
terms of all. A query with fewer matches than asked for returns them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.text import read_table

# Bytes that are in no term become blanks.
_IN_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

# Rows of the corpus counts that stand for all documents and all terms.
DOCUMENTS, TERMS = -1, -2


@dataclass(frozen=True)
class Search:
    top: int = 10
    queries_at_once: int = 5_000       # queries whose terms are sent to the tasks together
    block_docs: int = 16_384           # documents whose impact lists are held together
    block_terms: int = 8_000_000       # and the most occurrences of query terms in them


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all terms with repeats, and each query term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def length_factor(self, n_terms: int) -> int:
        return 10 + 90 * n_terms * self.documents // self.terms


def terms(text: str | None) -> list[bytes]:
    # Latin-1 letters above 127 are bytes of longer characters here and stay as they are.
    return (text or "").encode("utf-8", "replace").translate(_IN_TERMS).split()


def corpus_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> Corpus:
    """Count the documents that hold each term of the vocabulary, over the whole table."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, n_docs, n_terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                n_docs += bool(found)
                n_terms += len(found)
                holding[[vocabulary[t] for t in vocabulary.keys() & set(found)]] += 1
        yield pd.DataFrame({"term": [DOCUMENTS, TERMS, *range(len(holding))], "n": [n_docs, n_terms, *holding]})

    rows = documents.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    n = {r["term"]: r["n"] for r in rows}
    total = n.get(DOCUMENTS, 0)
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * n.get(t, 0) + 1))) for t in range(len(vocabulary))]
    return Corpus(total, n.get(TERMS, 0), np.array(weights, np.int64))


class Best:
    """A query's best documents so far."""

    def __init__(self, top: int) -> None:
        self.top = top
        self.ids = self.scores = np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """No document with a lower score can enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.floor
        ids, scores = np.concatenate([self.ids, ids[able]]), np.concatenate([self.scores, scores[able]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]


class ImpactLists:
    """One list for each term: the documents that hold it, by falling impact."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        """`docs` are places in `doc_ids`; the postings are in order of term and document."""
        self.doc_ids = doc_ids
        self.keys = np.append(terms * len(doc_ids) + docs, -1)
        self.impacts_by_key = np.append(impacts, 0)
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], np.append(impacts[order], 0)
        self.places = np.zeros(len(order) + 1, np.int64)
        self.places[order] = np.arange(len(order))
        self.starts = np.searchsorted(terms, np.arange(n_terms + 1))

    def search(self, query: np.ndarray, best: Best) -> int:
        """Add the block's best documents for the terms; returns how many were scored."""
        query = query[self.starts[query + 1] > self.starts[query]]
        begin, end = self.starts[query], self.starts[query + 1]
        seen = [np.zeros(size + 1, bool) for size in end - begin]
        unseen, scored, step = begin.copy(), np.zeros(len(self.doc_ids), bool), 8
        while (unseen < end).any() and np.where(unseen < end, self.impacts[unseen], 0).sum() >= best.floor:
            ahead = unseen[:, None] + np.arange(step)
            docs = np.unique(self.docs[ahead[ahead < end[:, None]]])
            docs = docs[~scored[docs]]
            scored[docs] = True
            keys = query[:, None] * len(self.doc_ids) + docs
            at = np.searchsorted(self.keys[:-1], keys)
            held = self.keys[at] == keys
            best.add(self.doc_ids[docs], np.where(held, self.impacts_by_key[at], 0).sum(axis=0))
            for k, marks in enumerate(seen):
                marks[self.places[at[k][held[k]]] - begin[k]] = True
                unseen[k] += np.argmin(marks[unseen[k] - begin[k] :])
            step *= 2
        return int(scored.sum())


def _search(queries: dict[int, np.ndarray], vocabulary: dict[bytes, int], corpus: Corpus, search: Search):
    def lists(doc_ids: list, lengths: list[int], found: list[np.ndarray]) -> ImpactLists:
        docs = np.repeat(np.arange(len(found)), [len(f) for f in found])
        keys, tf = np.unique(np.concatenate(found) * len(found) + docs, return_counts=True)
        held, docs = np.divmod(keys, len(found))
        factors = np.array([corpus.length_factor(n) for n in lengths], np.int64)
        impacts = corpus.weights[held] * (1_000_000_000 * tf // (1000 * tf + 8 * factors[docs]))
        return ImpactLists(np.array(doc_ids, np.int64), docs, held, impacts, len(vocabulary))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: Best(search.top) for item in queries}
        doc_ids, lengths, found, held = [], [], [], 0

        def finish_block() -> None:
            if doc_ids:
                block = lists(doc_ids, lengths, found)
                for item, query in queries.items():
                    block.search(query, best[item])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = terms(text)
                places = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                places = places[places >= 0]
                if len(places):
                    doc_ids.append(doc_id)
                    lengths.append(len(words))
                    found.append(places)
                    held += len(places)
                if len(doc_ids) >= search.block_docs or held >= search.block_terms:
                    finish_block()
                    doc_ids, lengths, found, held = [], [], [], 0
        finish_block()
        yield pd.DataFrame(
            [(item, int(i), int(s)) for item, b in best.items() for i, s in zip(b.ids, b.scores, strict=True)],
            columns=["item_id", "doc_id", "score"],
        )

    return run


def best_documents(documents: DataFrame, queries: DataFrame, search: Search = Search()) -> DataFrame:
    """`item_id, rank, doc_id, score`: the best documents of each query, from rank 1.

    Queries (`item_id, text`) are searched in blocks of bounded size.
    """
    queries = queries.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, math.ceil(queries.count() / search.queries_at_once))
    found = None
    for block in range(blocks):
        wanted: dict[int, set[bytes]] = {}
        for item, text in queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            wanted.setdefault(item, set()).update(terms(text))
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*wanted.values())))}
        places = {item: np.array(sorted(vocabulary[t] for t in held), np.int64) for item, held in wanted.items()}
        run = _search(places, vocabulary, corpus_counts(documents, vocabulary), search)
        part = documents.select("doc_id", "text").mapInPandas(run, "item_id long, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= search.top).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to judge whether the corpus gives it away."""
    return best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
