"""Substring deduplication: passages that the corpus holds more than once are cut out.

A window is a fixed number of consecutive words of one document. Every word that lies in a window
whose words also start somewhere else, in another document or in the same one, is removed. All
windows are judged on the documents as they came in. White space separates words and is not compared.

1. Each text is reduced to its anchor phrases: of the short phrases inside a window, the one with the
   smallest hash. Equal windows have equal anchors, so only phrases that are an anchor more than once
   can lie in a repeated passage. About one phrase in fifteen is an anchor.
2. Documents are dealt into blocks, and each block gets the repeated phrases among its own anchors. They
   are compiled into an Aho-Corasick automaton, one for each block, and all documents of the block are
   streamed through it. So the automata stay small however many phrases the corpus repeats, and every
   document is searched once.
3. Windows around the occurrences are counted over the whole corpus by 64-bit hashes. Those found
   twice or more are looked up in the documents that are still open, whose words are then cut.

Documents with equal texts are settled at the second step: everything in them repeats, and only one of
them hands on its windows. A common phrase or passage travels once for each block that holds it.

Missing and empty texts have no words and lose none, and so do texts shorter than a window. Rows that repeat an
id are documents of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartwise.llm.text import read_table, whole_text
from cartwise.session import materialize

RESULT = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_sha256 string"
# A document that is still open carries its text. One more row holds the block's windows.
SEARCHED = f"block long, {RESULT}, text string, once array<long>, often array<long>"


@dataclass(frozen=True)
class Passages:
    words: int = 35
    phrase: int = 8
    block_chars: int = 8_000_000       # text searched with one automaton

    def __post_init__(self) -> None:
        if not 1 <= self.phrase <= self.words:
            raise ValueError("a phrase must fit into a window")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def run_hashes(words: list[bytes] | np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` words, or of shorter hashed runs."""
    runs = words if isinstance(words, np.ndarray) else np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        if len(runs) <= step:
            return runs[:0]
        # Two overlapping runs stand for the longer one.
        runs = runs[:-step] * np.uint64(0x9E3779B97F4A7C15) + (runs[step:] ^ (runs[step:] >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        runs ^= runs >> np.uint64(32)
        covered += step
    return runs


def anchors(words: list[bytes], passages: Passages) -> np.ndarray:
    """Where the anchor phrases of a text's windows start."""
    if len(words) < passages.words:
        return np.zeros(0, np.int64)
    phrases = run_hashes(words, passages.phrase)
    lowest, covered, width = phrases, 1, passages.words - passages.phrase + 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    # Equal phrases are anchors alike wherever they start. Neighbouring windows mostly share theirs.
    return np.flatnonzero(np.isin(phrases, lowest[np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))]))


def _anchor_phrases(passages: Passages):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for block, text in zip(batch["block"], batch["text"], strict=True):
                words = words_of(text)
                found.update((block, b" ".join(words[k : k + passages.phrase])) for k in anchors(words, passages).tolist())
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["block", "phrase", "n"])

    return run


class PhraseFinder:
    """Finds where any of the given phrases start, whole words only."""

    def __init__(self, phrases: Iterable[bytes]) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase in phrases:
            # One character for each byte, so that places in both are the same.
            self._automaton.add_word(f" {phrase.decode('latin-1')} ", len(phrase))
        self._automaton.make_automaton()

    def starts(self, words: list[bytes]) -> np.ndarray:
        if not len(self._automaton):
            return np.zeros(0, np.int64)
        line = f" {b' '.join(words).decode('latin-1')} "
        places = [end - length for end, length in self._automaton.iter(line)]
        begins = np.cumsum([1, *(len(w) + 1 for w in words[:-1])])
        return np.unique(np.searchsorted(begins, places))


def windows_around(starts: np.ndarray, n_words: int, passages: Passages) -> np.ndarray:
    """Where the windows start that hold a phrase starting at one of `starts`."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, np.maximum(starts - passages.words + passages.phrase, 0), 1)
    np.add.at(edges, starts + 1, -1)
    return np.flatnonzero(np.cumsum(edges)[: max(0, n_words - passages.words + 1)] > 0)


def cut(words: list[bytes], windows: np.ndarray, width: int) -> tuple[int, list[tuple[int, int]], str]:
    """Remove the words in the windows: their number before, the ranges removed, and the digest of the rest."""
    edges = np.zeros(len(words) + 1, np.int64)
    edges[windows] += 1
    edges[windows + width] -= 1
    covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    turns = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
    removed = list(zip(turns[::2], turns[1::2], strict=True))
    kept = [w for begin, end in zip([0, *turns[1::2]], [*turns[::2], len(words)], strict=True) for w in words[begin:end]]
    return len(words), removed, hashlib.sha256(b" ".join(kept)).hexdigest()


def _search(passages: Passages):
    """Settle the documents of a block that hold no repeated phrase or are copies; for the others,
    hand on the windows that may repeat."""
    columns = ["block", "doc_id", "n_words", "removed", "kept_sha256", "text", "once", "often"]

    def run(documents: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if documents.empty:
            return pd.DataFrame(columns=columns)
        block, finder = documents["block"].iloc[0], PhraseFinder(known["phrase"].dropna())
        copies = known[known["digest"].notna()]
        hands_on = dict(zip(zip(copies["doc_id"], copies["digest"], strict=True), copies["first"], strict=True))
        copied = {doc_id for doc_id, _ in hands_on}
        rows, once, twice = [], [], []
        for doc_id, text in zip(documents["doc_id"], documents["text"], strict=True):
            words = words_of(text)
            first = hands_on.get((doc_id, hashlib.sha256(text.encode()).hexdigest())) if doc_id in copied else None
            if first is not None:
                every = np.arange(max(0, len(words) - passages.words + 1))
                rows.append((block, doc_id, *cut(words, every, passages.words), None, None, None))
                if first:
                    twice.append(run_hashes(words, passages.words))
                continue
            around = windows_around(finder.starts(words), len(words), passages)
            if len(around):
                once.append(run_hashes(words, passages.words)[around])
                rows.append((block, doc_id, None, None, None, text, None, None))
            else:
                rows.append((block, doc_id, *cut(words, around, passages.words), None, None, None))
        windows, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *once, *twice, *twice]), return_counts=True)
        windows = windows.view(np.int64)
        rows.append((block, None, None, None, None, None, windows[n == 1], windows[n > 1]))
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "n_words": "Int64"})

    return run


def _settle(passages: Passages):
    def run(documents: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        # Sorted once for all documents of the block, with an end for hashes beyond the others.
        windows, rows = np.sort(np.append(repeated["window"].to_numpy(np.int64), np.iinfo(np.int64).max)), []
        for doc_id, text in zip(documents["doc_id"], documents["text"], strict=True):
            words = words_of(text)
            hashes = run_hashes(words, passages.words).view(np.int64)
            found = np.flatnonzero(windows[np.searchsorted(windows, hashes)] == hashes)
            rows.append((doc_id, *cut(words, found, passages.words)))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "removed", "kept_sha256"])

    return run


def _copies(texts: DataFrame) -> DataFrame:
    """The documents whose text others have as well; one id of each group is the `first`."""
    keyed = texts.select("block", "doc_id", F.sha2("text", 256).alias("digest"))
    groups = keyed.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("lowest")).filter("n > 1")
    return keyed.join(groups, "digest").select("block", "doc_id", "digest", (F.col("doc_id") == F.col("lowest")).alias("first"))


def _repeated(held: DataFrame, key: str) -> DataFrame:
    """The rows whose key was found twice or more in all blocks together."""
    return held.withColumn("everywhere", F.sum("n").over(Window.partitionBy(key))).filter("everywhere > 1").select("block", key)


def repeated_passages(documents: DataFrame, passages: Passages = Passages()) -> DataFrame:
    """One row per document: `doc_id, n_words`, the ranges of words `removed` (from 0, ends exclusive) and
    `kept_sha256`, the digest of the words that stay, joined by blanks."""
    texts = documents.select("doc_id", whole_text().alias("text"))
    chars = texts.agg(F.sum(F.length("text").cast("double"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / passages.block_chars))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    phrases = texts.select("block", "text").mapInPandas(_anchor_phrases(passages), "block long, phrase binary, n long")
    # A phrase sends one row for each batch and block that hold it, and is summed up where they meet.
    held = phrases.repartition("phrase").groupBy("phrase", "block").agg(F.sum("n").alias("n"))
    known = _repeated(held, "phrase").select("block", "phrase").unionByName(_copies(texts), allowMissingColumns=True)
    searched = materialize(
        texts.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(_search(passages), SEARCHED), "passages"
    )
    counts = [searched.select("block", F.explode(name).alias("window"), F.lit(n).alias("n")) for name, n in (("once", 1), ("often", 2))]
    windows = _repeated(counts[0].unionByName(counts[1]), "window")
    still_open = searched.filter("text IS NOT NULL").select("block", "doc_id", "text")
    settled = still_open.groupBy("block").cogroup(windows.groupBy("block")).applyInPandas(_settle(passages), RESULT)
    return searched.filter("n_words IS NOT NULL").select(settled.columns).unionByName(settled)


def n_removed(removed: str = "removed") -> Column:
    return F.aggregate(removed, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def without_repeated_passages(documents: DataFrame, passages: Passages = Passages()) -> DataFrame:
    """The documents, with all their columns. Where words were removed, blanks join the rest."""

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def kept(text: str | None, spans: list | None) -> str | None:
            if spans is None:
                return text
            words, begin, parts = words_of(text), 0, []
            for span in spans:
                parts += words[begin : span["start"]]
                begin = span["end"]
            return b" ".join(parts + words[begin:]).decode()

        return pd.Series([kept(*row) for row in zip(texts, removed, strict=True)], dtype=object)

    cut_out = repeated_passages(documents, passages).filter(F.size("removed") > 0).select("doc_id", F.col("removed").alias("_removed"))
    return documents.join(cut_out, "doc_id", "left").withColumn("text", rest("text", "_removed")).select(documents.columns)


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats passages of 35 words or more, and what is left."""
    found = repeated_passages(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", n_removed().alias("n_removed"), "kept_sha256", "removed")
