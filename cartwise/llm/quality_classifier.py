"""Text quality by the vote of the most similar labelled texts.

A text is a histogram of its neighbouring byte pairs, weighted by how rare each pair is, with the
shares of its most frequent pairs, whichever they are: those tell a text that repeats itself. It is
projected to a few latent dimensions, which are learnt from labelled texts. The labelled vectors are broadcast;
their number is bounded by `Voting.examples`. Every document is compared with all of them, a batch
at a time, and its nearest neighbours vote with their similarity as weight.

Missing and empty texts resemble nothing; they and any text whose neighbours have no weight get the
share of good texts among the examples. Without any labelled text every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import read_table

BATCH = 256
# Shares of the so many most frequent pairs, and their weight beside the pairs themselves.
LEADING = (1, 2, 4, 8, 16, 32, 64, 128)
LEADING_WEIGHT = 3.0


@dataclass(frozen=True)
class Voting:
    examples: int = 4_000    # labelled texts, chosen by a hash of their id
    neighbours: int = 15
    latent: int = 48
    terms: int = 1_024       # byte pairs are hashed to so many terms
    sharpness: int = 8       # weights are similarities to this power


@dataclass(frozen=True)
class LabelledSpace:
    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def locate(self, histograms: np.ndarray) -> np.ndarray:
        """Latent vectors of length 1, or 0 for an empty text."""
        latent = (np.log1p(histograms) * self.rarity) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, histograms: np.ndarray, voting: Voting) -> np.ndarray:
        """The share of good labels among the nearest examples, weighted by similarity."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(histograms), prior)
        cosines = self.locate(histograms) @ self.vectors.T
        k = min(voting.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1) ** voting.sharpness
        total = weights.sum(axis=1)
        votes = (weights * self.labels[nearest]).sum(axis=1)
        return np.where(total > 1e-9, votes / np.maximum(total, 1e-9), prior).clip(0, 1)


def histogram(text: str | None, terms: int) -> np.ndarray:
    """Counts per thousand of neighbouring byte pairs, then of the most frequent pairs together."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(raw) < 2:
        return np.zeros(terms + len(LEADING), np.float32)
    pairs = (raw[:-1] << 8 | raw[1:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    shares = np.bincount(pairs % terms, minlength=terms) * (1000 / (len(raw) - 1))
    leading = np.cumsum(-np.sort(-shares))[np.minimum(LEADING, terms) - 1]
    return np.concatenate([shares, leading]).astype(np.float32)


def learn(documents: DataFrame, labels: DataFrame, voting: Voting = Voting()) -> LabelledSpace:
    """Build the space from rows of `doc_id, label` and their documents."""
    chosen = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(voting.examples)

    def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [histogram(t, voting.terms).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "histogram": rows})

    # At most `examples` rows are broadcast, and as many histograms return.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted(map(tuple, texts.mapInPandas(describe, "doc_id long, label double, histogram binary").collect()))
    counts = np.frombuffer(b"".join(bytes(r[2]) for r in rows), np.float32).reshape(-1, voting.terms + len(LEADING))
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1
    rarity[voting.terms :] = LEADING_WEIGHT
    weighted = np.log1p(counts) * rarity
    # The leading eigenvectors of the terms' products are the right singular vectors.
    projection = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, : voting.latent]
    empty = LabelledSpace(rarity, projection, np.zeros((0, voting.latent)), np.zeros(0))
    return LabelledSpace(rarity, projection, empty.locate(counts), np.array([r[1] for r in rows]))


def quality_score(text: Column, space: LabelledSpace, spark: SparkSession, voting: Voting = Voting()) -> Column:
    """From 0 to 1; higher means that a good label is likelier."""
    shared = spark.sparkContext.broadcast(space)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = (texts.iloc[k : k + BATCH] for k in range(0, len(texts), BATCH))
        scores = [shared.value.score(np.stack([histogram(t, voting.terms) for t in b]), voting) for b in blocks]
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A score for every document. A third of the ids, by a checksum, is held out from learning."""
    documents = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality_score(F.col("text"), learn(documents, labels), spark)
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
