"""Near duplicates: documents whose sets of word shingles overlap by a given share.

Each document's shingles are reduced to SetSketch registers: exponentially spaced, truncated minima
of random values. Registers of a union are the larger ones of its parts, and registers of similar
sets tend to be equal. Documents that agree in a band of registers become candidates, through the
smallest document of each band value rather than in pairs. Within a group of candidates the
registers' joint likelihood rules out the unlikely pairs, and the rest is confirmed on the full sets.

A pair at the threshold shares no band with a probability below 1 in 10,000, and each further copy
is another way to be linked. White space separates words, A to Z count as small letters, and a text
with fewer words than a shingle is one shingle. Texts without words are linked with nothing. Rows
that share an id count as one document.

Documents with equal sets are merged first, so that exact copies cost nothing further. A group of
candidates that is too large for one task is dealt out in blocks, and each pair of blocks is one
task; only links that join two classes leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartwise.llm.components import components
from cartwise.llm.text import read_table
from cartwise.session import materialize

SKETCH = "doc_id long, n_shingles long, set_id binary, registers binary"


@dataclass(frozen=True)
class Similarity:
    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6            # registers in a band
    base: float = 1.1        # ratio between neighbouring register values
    doubt: float = 0.12      # four standard errors of the estimated similarity
    block_docs: int = 2_000
    block_shingles: int = 4_000_000

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text, as sorted 64-bit hashes."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashed = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = max(1, min(words, len(found)))
    mixed = np.zeros(len(found) - width + 1 if len(found) else 0, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashed[k : k + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93))


def sketch(sets: list[np.ndarray], like: Similarity) -> np.ndarray:
    """One row of registers for each non-empty set.

    The smallest of n uniform values is turned into an exponential one, and a register counts how
    many times it is smaller than 1, in steps of the base, truncated to one byte.
    """
    factors = np.random.default_rng(20).integers(1, 2**63, like.registers, np.uint64) * np.uint64(2) + np.uint64(1)
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    lowest = np.stack([np.minimum.reduceat(every * factor, starts) for factor in factors], axis=1)
    exponential = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(like.base)), 0, 255).astype(np.uint8)


def _sketches(like: Similarity):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Few documents at a time: their values stay in the processor's cache.
            for start in range(0, len(batch), 32):
                part = batch.iloc[start : start + 32]
                sets = [shingles(t, like.words) for t in part["text"]]
                full = [s for s in sets if len(s)]
                registers = iter(sketch(full, like) if full else ())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "registers": [next(registers).tobytes() if len(s) else b"" for s in sets],
                })

    return run


def likely(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float, base: float) -> np.ndarray:
    """Whether the most likely similarity of a sketch to each of the others is `least` or more.

    The registers of two sets are larger in one, larger in the other or equal, with probabilities
    that follow from the sets' sizes and their similarity. The likelihood has one peak, which lies at
    or above `least` when it does not fall there.
    """
    more, fewer = (one > others).sum(axis=1), (one < others).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u
    step = (base - 1) / base
    # The probabilities and their slopes; a size ratio below `least` rules a pair out.
    x, y = np.maximum(u - v * least, 1e-9), np.maximum(v - u * least, 1e-9)
    p, q = -np.log1p(-x * step) / np.log(base), -np.log1p(-y * step) / np.log(base)
    dp, dq = -v * step / (1 - x * step) / np.log(base), -u * step / (1 - y * step) / np.log(base)
    slope = more * dp / p + fewer * dq / q - (one.size - more - fewer) * (dp + dq) / np.maximum(1 - p - q, 1e-9)
    return (slope >= 0) & (np.minimum(size, sizes) >= least * np.maximum(size, sizes))


def confirmed_links(docs: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, like: Similarity, left: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all documents whose sets are similar enough, directly or through others.

    Pairs within a class that is already joined are not compared again. `left` marks the first of
    two blocks; pairs within the second block belong to another task.
    """
    sizes = np.array([len(s) for s in sets])
    terms = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(terms, kind="stable")
    terms, owners = terms[order], owners[order]
    classes, links = np.arange(len(sets)), []
    least = like.percent / 100 - like.doubt
    for i in np.flatnonzero(left):
        others = np.flatnonzero((classes != classes[i]) & (~left | (np.arange(len(sets)) > i)))
        others = others[likely(registers[i], sizes[i], registers[others], sizes[others], least, like.base)]
        if not len(others):
            continue
        begin, end = np.searchsorted(terms, sets[i], "left"), np.searchsorted(terms, sets[i], "right")
        lengths = end - begin
        places = np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[places], minlength=len(sets))[others]
        for j in others[100 * common >= like.percent * (sizes[i] + sizes[others] - common)]:
            if classes[j] != classes[i]:
                links.append((docs[i], docs[j]))
                classes[classes == classes[j]] = classes[i]
    return links


def _confirm(like: Similarity):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(t, like.words) for t in group["text"]]
        registers = np.frombuffer(b"".join(group["registers"]), np.uint8).reshape(len(group), -1)
        links = confirmed_links(group["doc_id"].to_numpy(), sets, registers, like, group["first"].to_numpy(bool))
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def _candidate_groups(sets: DataFrame, like: Similarity) -> DataFrame:
    """`node, component`: documents joined through equal bands, one document for each set."""
    band = lambda k: F.xxhash64(k, F.substr("registers", k * like.rows + 1, F.lit(like.rows)))
    bands = sets.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(like.bands - 1)), band)).alias("band"))
    smallest = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return components(bands.join(smallest, "band").select(F.col("doc_id").alias("a"), "b").filter("a > b").distinct())


def _in_blocks(members: DataFrame, like: Similarity) -> DataFrame:
    """Each member once for every pair of blocks that its own block is in, with `first` set in the
    first block of a pair."""
    sizes = members.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("docs") / like.block_docs), F.ceil(F.col("shingles") / like.block_shingles)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    return (
        members.join(sizes.select("component", blocks.alias("blocks")), "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component", "doc_id", "text", "registers",
            F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
            (F.col("own") <= F.col("other")).alias("first"),
        )
    )


def near_groups(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per document: `doc_id, n_shingles, component_id, kept`.

    `component_id` is the smallest document that links lead to; that document is kept.
    """
    rows = materialize(documents.select("doc_id", "text").mapInPandas(_sketches(like), SKETCH), "sketches")
    sets = rows.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
        F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"),
    )
    sets = materialize(sets, "sets")
    groups = _candidate_groups(sets, like)
    members = groups.select(F.col("node").alias("doc_id"), "component").join(sets, "doc_id")
    links = _in_blocks(members.join(documents.select("doc_id", "text"), "doc_id"), like).groupBy("component", "i", "j").applyInPandas(
        _confirm(like), "a long, b long"
    )
    classes = components(links).withColumnRenamed("node", "doc_id")
    # Only sets that have copies or links are joined back to the documents.
    found = sets.join(classes, "doc_id", "left").filter("copies > 1 OR component IS NOT NULL").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_copies(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The documents, with all their columns, that `near_groups` keeps."""
    dropped = near_groups(documents, like).filter(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The near-copy class of every document, by shingles of four words."""
    return near_groups(read_table(spark, tables, "documents"), Similarity(words=4))
