"""Hard negatives: for each anchor and each of its positives, the closest rows with another label.

Vectors are compared by their integer inner product, after each component has been scaled and rounded
down. An anchor's positives are its best rows of the same label. A negative of a pair scores at most
as high as the positive, and not below a given share of it.

Rows are laid out by label and along a Hilbert curve through the dimensions that vary most, so that
neighbours share a block. A block is one row of a Parquet table. Its zone map holds the smallest and
the largest value of every dimension, from which interval arithmetic gives the lowest and the
highest product with any vector. An anchor first reads the block it lies in. That sets the score that further
positives must reach, and only blocks that can reach it are read. The positives' scores then set the windows
of the negatives, and only blocks whose bounds meet a window are read.

Rows without a label, an id or a vector, and those with a missing or non-finite component, take no part.
Vectors that are shorter than others count as filled up with zeros. Of equal scores the smaller id comes first. Rows that
repeat an id count once, with their smallest label and vector. Scores must fit into 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import materialize, scratch_path

NEGATIVES = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
# Anchors whose products with a block are held at once.
TOGETHER = 1_000


@dataclass(frozen=True)
class Mining:
    positives: int = 5
    negatives: int = 5
    least_percent: int = 80            # a negative's lowest score, of the positive's
    scale: int = 256
    block_rows: int = 1_024
    curve_dims: int = 12
    curve_bits: int = 5
    anchors_at_once: int = 20_000      # anchors whose vectors are sent to the tasks together

    def lowest(self, positive_scores: np.ndarray) -> np.ndarray:
        """The least whole score that is `least_percent` of a positive's, without products that overflow."""
        hundreds, rest = np.divmod(positive_scores, 100)
        return self.least_percent * hundreds - (-self.least_percent * rest) // 100


@dataclass(frozen=True)
class Layout:
    """What all blocks share: the vectors' length and type, and the curve's dimensions with their range."""

    length: int
    kind: np.dtype
    dims: list[int]
    middle: np.ndarray
    spread: np.ndarray

    def unpack(self, vectors: bytes) -> np.ndarray:
        return np.frombuffer(vectors, self.kind).reshape(-1, self.length).astype(np.int64)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products, exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def product_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest product of each vector with any vector between `low` and `high`."""
    above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
    ends = np.stack([low, high])
    up, down = products(above, ends), products(below, ends)
    return up[:, 0] + down[:, 1], up[:, 1] + down[:, 0]


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells, one row each, by Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        inside = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ axis) & inside)
            x[0] ^= np.where(turned, inside, swapped)
            axis ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    places = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            places = places << 1 | axis >> bit & 1
    return places


def _whole_vectors(vectors: DataFrame, mining: Mining) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    known = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * mining.scale))
    row = F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))
    return known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("r")).select("vec_id", "r.*")


def _layout(rows: DataFrame, mining: Mining) -> Layout:
    stats = (
        rows.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim")
        .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread"), F.max(F.abs("x")).alias("largest"))
        .orderBy(F.desc("spread"), "dim").collect()
    )
    first = stats[: mining.curve_dims]
    return Layout(
        length=max((r["dim"] + 1 for r in stats), default=1),
        kind=np.min_scalar_type(-max((r["largest"] for r in stats), default=1) - 1),
        dims=[r["dim"] for r in first],
        middle=np.array([r["mean"] for r in first]),
        spread=np.array([max(r["spread"], 1e-9) for r in first]),
    )


def _packed(layout: Layout, mining: Mining):
    """Each vector as bytes, with its place along the curve."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = 1 << mining.curve_bits
        for batch in batches:
            full = np.zeros((len(batch), layout.length), np.int64)
            for row, vector in zip(full, batch["vector"], strict=True):
                row[: len(vector)] = vector
            # Two standard deviations to either side cover the grid; cells at its edges take the rest.
            places = (full[:, layout.dims] - layout.middle) / layout.spread / 4 + 0.5
            grid = np.clip(np.floor(places * cells), 0, cells - 1)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "label": batch["label"], "curve": hilbert_places(grid, mining.curve_bits) if layout.dims else 0,
                "vector": [row.tobytes() for row in full.astype(layout.kind)],
            })

    return run


def _in_blocks(layout: Layout, mining: Mining):
    """Cut rows that lie in order into blocks of one label."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for label, rows in batch.groupby("label"):
                for start in range(0, len(rows), mining.block_rows):
                    part = rows.iloc[start : start + mining.block_rows].sort_values("vec_id")
                    vectors = b"".join(part["vector"])
                    values = layout.unpack(vectors)
                    out.append((label, part["vec_id"].to_numpy(np.int64).tobytes(), vectors, values.min(axis=0), values.max(axis=0)))
            yield pd.DataFrame(out, columns=["label", "ids", "vectors", "low", "high"])

    return run


@dataclass
class Anchors:
    """A slice of the anchors, in order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray                      # the lowest score a further positive can have
    positive_ids: np.ndarray | None = None  # one row for each anchor; -1 where there are fewer
    positive_scores: np.ndarray | None = None


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns by falling score for each row, the first of equal ones first."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def _home_floors(anchors: Anchors, layout: Layout, mining: Mining):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors in zip(batch["ids"], batch["vectors"], strict=True):
                ids, vectors = np.frombuffer(ids, np.int64), layout.unpack(vectors)
                at = np.flatnonzero(np.isin(ids, anchors.ids))
                if len(at) and len(ids) > mining.positives:
                    scores = products(vectors[at], vectors)
                    scores[np.arange(len(at)), at] = np.iinfo(np.int64).min + 1
                    floors = -np.sort(-scores, axis=1)[:, mining.positives - 1]
                    yield pd.DataFrame({"vec_id": ids[at], "floor": floors})

    return run


def _choose(anchors: Anchors, mining: Mining, negatives: bool):
    """The anchors that must read each block, by its zone map alone."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = []
            for block, label, low, high in zip(batch["block"], batch["label"], batch["low"], batch["high"], strict=True):
                lowest, highest = product_bounds(anchors.vectors, np.asarray(low), np.asarray(high))
                if negatives:
                    known = anchors.positive_ids >= 0
                    meets = (mining.lowest(anchors.positive_scores) <= highest[:, None]) & (lowest[:, None] <= anchors.positive_scores)
                    wanted = (anchors.labels != label) & (known & meets).any(axis=1)
                else:
                    wanted = (anchors.labels == label) & (highest >= anchors.floors)
                if wanted.any():
                    chosen.append((block, np.flatnonzero(wanted).tobytes()))
            yield pd.DataFrame(chosen, columns=["block", "readers"])

    return run


def _read_positives(anchors: Anchors, layout: Layout, mining: Mining):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for readers, ids, scores in _products_by_block(batches, anchors, layout):
            best = _best(scores, mining.positives + 1)
            found = pd.DataFrame({
                "anchor_id": np.repeat(anchors.ids[readers], best.shape[1]),
                "positive_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel(),
            })
            yield found[found["anchor_id"] != found["positive_id"]]

    return run


def _read_negatives(anchors: Anchors, layout: Layout, mining: Mining):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for readers, ids, scores in _products_by_block(batches, anchors, layout):
            order = _best(scores, scores.shape[1])
            falling = np.take_along_axis(scores, order, 1)
            for positive_ids, limits in zip(anchors.positive_ids[readers].T, anchors.positive_scores[readers].T, strict=True):
                # The window starts at the first score that is not above the positive's.
                at = (falling > limits[:, None]).sum(axis=1)[:, None] + np.arange(mining.negatives)
                inside = np.minimum(at, len(ids) - 1)
                found = np.take_along_axis(falling, inside, 1)
                ok = (at < len(ids)) & (found >= mining.lowest(limits)[:, None]) & (positive_ids[:, None] >= 0)
                row, _ = np.nonzero(ok)
                yield pd.DataFrame({
                    "anchor_id": anchors.ids[readers][row], "positive_id": positive_ids[row],
                    "negative_id": ids[np.take_along_axis(order, inside, 1)[ok]], "positive_score": limits[row], "negative_score": found[ok],
                })

    return run


def _products_by_block(batches: Iterable[pd.DataFrame], anchors: Anchors, layout: Layout) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for readers, ids, vectors in zip(batch["readers"], batch["ids"], batch["vectors"], strict=True):
            readers, ids, vectors = np.frombuffer(readers, np.int64), np.frombuffer(ids, np.int64), layout.unpack(vectors)
            for start in range(0, len(readers), TOGETHER):
                part = readers[start : start + TOGETHER]
                yield part, ids, products(anchors.vectors[part], vectors)


def _find_positives(blocks: DataFrame, anchors: Anchors, layout: Layout, mining: Mining) -> None:
    """Fill in the anchors' positives. What reaches the driver is a few numbers for each anchor of the slice."""
    for vec_id, floor in blocks.select("ids", "vectors").mapInPandas(_home_floors(anchors, layout, mining), "vec_id long, floor long").collect():
        anchors.floors[np.searchsorted(anchors.ids, vec_id)] = floor
    chosen = blocks.select("block", "label", "low", "high").mapInPandas(_choose(anchors, mining, False), "block long, readers binary")
    found = blocks.select("block", "ids", "vectors").join(chosen, "block").select("readers", "ids", "vectors").mapInPandas(
        _read_positives(anchors, layout, mining), "anchor_id long, positive_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    anchors.positive_ids = np.full((len(anchors.ids), mining.positives), -1, np.int64)
    anchors.positive_scores = np.zeros_like(anchors.positive_ids)
    for anchor_id, positive_id, score, place in found.withColumn("rank", rank).filter(F.col("rank") <= mining.positives).collect():
        at = np.searchsorted(anchors.ids, anchor_id), place - 1
        anchors.positive_ids[at], anchors.positive_scores[at] = positive_id, score


def hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score`, from rank 1.

    `vectors` has `vec_id, label, embedding`; `is_anchor` is a condition on `vec_id`. Anchors are taken
    in slices of bounded size, and each slice's result is written before the next one starts.
    """
    spark = vectors.sparkSession
    whole = materialize(_whole_vectors(vectors, mining), "vectors")
    layout = _layout(whole, mining)
    packed = materialize(
        whole.mapInPandas(_packed(layout, mining), "vec_id long, label long, curve long, vector binary"), "curve"
    )
    blocks = packed.repartitionByRange("label", "curve", "vec_id").sortWithinPartitions("label", "curve", "vec_id").mapInPandas(
        _in_blocks(layout, mining), "label long, ids binary, vectors binary, low array<long>, high array<long>"
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")

    chosen = packed.filter(is_anchor)
    slices = max(1, math.ceil(chosen.count() / mining.anchors_at_once))
    path = scratch_path(spark, "negatives")
    for part in range(slices):
        rows = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == part).orderBy("vec_id").collect()
        anchors = Anchors(
            np.array([r["vec_id"] for r in rows], np.int64), np.array([r["label"] for r in rows], np.int64),
            layout.unpack(b"".join(r["vector"] for r in rows)), np.full(len(rows), np.iinfo(np.int64).min),
        )
        _find_positives(blocks, anchors, layout, mining)
        readers = blocks.select("block", "label", "low", "high").mapInPandas(_choose(anchors, mining, True), "block long, readers binary")
        found = blocks.select("block", "ids", "vectors").join(readers, "block").select("readers", "ids", "vectors").mapInPandas(
            _read_negatives(anchors, layout, mining), NEGATIVES
        )
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
        found.withColumn("rank", rank).filter(F.col("rank") <= mining.negatives).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
