"""Top-K lists per seed over the whole catalogue, computed from sparse pairs.

A seed's list ranks every other catalogue product by score descending, then product id
descending, and keeps the first K. Only observed pairs are scored one by one; unobserved
pairs all score the same per candidate (0, or a popularity term for hybrid), so the best
of them are the first few products of one global order. Each seed therefore ranks its
observed pairs plus a small "pool" of unobserved candidates:

* co, cos, gc, lift: observed pairs score above 0, so only lists with fewer than K
  entries need padding, from the K+1 highest product ids. Such a list holds all neighbours of
  its seed, so it is filled up after the ranking without another look at the pairs.
* hybrid: every seed ranks its observed pairs plus the first K+1 products by
  (frequency, id) descending; any other unobserved candidate scores lower than all of them.
  With lam = 1 the popularity term vanishes and hybrid pads like gc.
* pmi: observed pairs can score below 0 and then rank after unobserved ones. A seed with
  fewer than K positive pairs takes the K+1+d highest ids, d being its negative pairs.

Pools of K+1 rows are broadcast (their size is bounded by K). A deep pmi pool is
broadcast only while its measured depth stays under a fixed limit; beyond it the
catalogue is numbered in parallel and joined on the slot. The top-K window is planned with a
partial limit before the shuffle, so a seed paired with every product sends at most K
rows per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.config import MODELS, Params, check_model
from cartwise.functions.scoring import rank_base, rank_score, stored_base, stored_score, to_float32
from cartwise.operators.baskets import Cooccurrence
from cartwise.operators.numbering import first_rows, number_rows

LIST_COLUMNS = ("item_id", "recommended_id", "rank_item", "rank_score")

# Largest padding pool taken with one ordered limit and broadcast (ids of 8 bytes each).
POOL_BROADCAST_LIMIT = 100_000


def rank_candidates(cands: DataFrame, k: int) -> DataFrame:
    """Keep the k best (model, item_id, recommended_id, score) rows per model and seed, with their
    `stored_score` if they carry one."""
    w = Window.partitionBy("item_id", "model").orderBy(F.desc("score"), F.desc("recommended_id"))
    ranked = cands.withColumn("rank_item", F.row_number().over(w)).filter(F.col("rank_item") <= k)
    return ranked.select(
        "model", "item_id", "recommended_id", F.col("rank_item").cast("int").alias("rank_item"),
        F.col("score").alias("rank_score"), *[c for c in cands.columns if c == "stored_score"],
    )


def keep_eligible(lists: DataFrame, threshold: float) -> DataFrame:
    """Keep the lists whose best entry scores strictly above `threshold`.

    Applied after the top-K cut, so the window sees at most K rows per seed and needs no
    further shuffle.
    """
    best = F.max("rank_score").over(Window.partitionBy("item_id", "model"))
    return lists.withColumn("_best", best).filter(F.col("_best") > F.lit(float(threshold))).drop("_best")


def pad_from_pool(seeds: DataFrame, pool: DataFrame, observed: DataFrame) -> DataFrame:
    """Unobserved pool candidates per seed.

    seeds (item_id, n_slots), pool (slot, recommended_id, score) with at most a bounded
    number of rows; observed (item_id, recommended_id) pairs that already have a score.
    """
    slots = seeds.select("item_id", F.explode(F.sequence(F.lit(1), F.col("n_slots"))).alias("slot"))
    rows = slots.join(F.broadcast(pool), "slot").filter(F.col("item_id") != F.col("recommended_id"))
    # Only observed pairs that end in a pool member can collide with a pool row.
    seen = observed.join(F.broadcast(pool.select("recommended_id")), "recommended_id", "left_semi")
    return rows.join(seen, ["item_id", "recommended_id"], "left_anti").select("item_id", "recommended_id", "score")


def _scored_by(df: DataFrame, scores: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per candidate and list set, with that set's ranking and stored scores.

    Each set reads the candidates anew, so that a task sorts the rows of one set only and need not spill.
    """
    return reduce(DataFrame.unionAll, [
        df.select(F.lit(name).alias("model"), "item_id", "recommended_id", score.alias("score"), stored.alias("stored_score"))
        for name, (score, stored) in scores.items()
    ])


def _scored_together(df: DataFrame, scores: dict[str, tuple[Column, Column]]) -> DataFrame:
    """The rows of `_scored_by` from one pass, for the few candidates that a join has built."""
    by_set = [
        F.struct(F.lit(name).alias("model"), score.alias("score"), stored.alias("stored_score"))
        for name, (score, stored) in scores.items()
    ]
    return df.select("item_id", "recommended_id", F.explode(F.array(*by_set)).alias("s")).select(
        "s.model", "item_id", "recommended_id", "s.score", "s.stored_score"
    )


def _for_models(df: DataFrame, models: list[str]) -> DataFrame:
    """The same unobserved candidates for several list sets that store 0 for them."""
    return df.select(
        F.explode(F.array(*[F.lit(m) for m in models])).alias("model"), "item_id", "recommended_id", "score",
        F.lit(0.0).cast("float").alias("stored_score"),
    )


def _id_pool(catalogue: DataFrame, n: int) -> DataFrame:
    pool = first_rows(catalogue.select("recommended_id"), [F.desc("recommended_id")], n, "slot")
    return pool.select("slot", "recommended_id", F.lit(0.0).alias("score"))


def fill_up(lists: DataFrame, co: Cooccurrence, k: int, models: list[str], every_product: bool = False) -> DataFrame:
    """Appends the highest product ids, scored 0, to the lists of `models` with fewer than k entries.

    A short list holds every observed pair of its seed, so whatever it lacks is unobserved. With
    `every_product`, products without a list get one, too.
    """
    values = [c for c in lists.columns if c not in ("model", "item_id")]
    filled = lists.groupBy("item_id", "model").agg(F.collect_list(F.struct(*values)).alias("entries"))
    if every_product:
        wanted = co.freq.select(F.col("product_id").alias("item_id"), F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
        filled = filled.join(wanted, ["item_id", "model"], "full_outer")
        filled = filled.withColumn("entries", F.coalesce("entries", F.array().cast(filled.schema["entries"].dataType)))
    highest = co.freq.select("product_id").orderBy(F.desc("product_id")).limit(k + 1)
    pool = highest.agg(F.sort_array(F.collect_list("product_id"), asc=False)).scalar()
    free = F.filter("pool", lambda i: (i != F.col("item_id")) & ~F.array_contains("entries.recommended_id", i))
    n = F.size("entries")
    score = {"rank_score": F.lit(0.0), "stored_score": F.lit(0.0).cast("float")}

    def entry(product: Column, place: Column) -> Column:
        known = {"recommended_id": product, "rank_item": n + place + 1} | score
        return F.struct(*[known[c].alias(c) for c in values])

    short = F.col("model").isin(models) & (n < k)
    more = F.transform(F.slice(free, F.lit(1), F.greatest(F.lit(k) - n, F.lit(0))), entry)
    whole = F.when(short, F.concat("entries", more)).otherwise(F.col("entries"))
    return filled.withColumn("pool", pool).select("model", "item_id", F.inline(whole))


def _pmi_padding(catalogue: DataFrame, scored: DataFrame, observed: DataFrame, k: int) -> DataFrame:
    """pmi: a seed with fewer than k positive pairs needs the k+1+d highest ids, d being
    its negative pairs. The deepest pool decides the plan: up to POOL_BROADCAST_LIMIT ids
    are taken in one ordered limit and broadcast; beyond that the catalogue is numbered in
    parallel and joined on the slot."""
    stats = scored.groupBy("item_id").agg(
        F.sum(F.when(F.col("score") > 0, 1).otherwise(0)).alias("n_pos"),
        F.sum(F.when(F.col("score") < 0, 1).otherwise(0)).alias("n_neg"),
    )
    needy = stats.filter(F.col("n_pos") < k).select(
        "item_id", (F.lit(k + 1) + F.col("n_neg")).cast("int").alias("n_slots")
    )
    deepest = needy.agg(F.max("n_slots")).first()[0] or 0
    if deepest <= POOL_BROADCAST_LIMIT:
        return pad_from_pool(needy, _id_pool(catalogue, max(deepest, 1)), observed)
    shallow = pad_from_pool(
        needy.select("item_id", F.least(F.col("n_slots"), F.lit(k + 1)).alias("n_slots")),
        _id_pool(catalogue, k + 1), observed,
    )
    deep_seeds = needy.filter(F.col("n_slots") > k + 1)
    numbered = number_rows(catalogue.select("recommended_id"), [F.desc("recommended_id")], "slot")
    deep_slots = deep_seeds.select("item_id", F.explode(F.sequence(F.lit(k + 2), F.col("n_slots"))).alias("slot"))
    deep_rows = deep_slots.join(numbered.filter(F.col("slot") > k + 1), "slot").filter(
        F.col("item_id") != F.col("recommended_id")
    )
    deep_observed = observed.join(deep_seeds.select("item_id"), "item_id", "left_semi")
    deep = deep_rows.join(deep_observed, ["item_id", "recommended_id"], "left_anti").select(
        "item_id", "recommended_id", F.lit(0.0).alias("score")
    )
    return shallow.unionByName(deep)


def all_model_lists(
    co: Cooccurrence, p: Params = Params(), models: tuple[str, ...] = MODELS, thresholded: bool = True,
    with_stored: bool = False,
) -> DataFrame:
    """(model, item_id, recommended_id, rank_item, rank_score): top-K lists of several models.

    All models are ranked in one window keyed by (seed, model): every observed pair is
    scored once per model, padding rows shared by several models are built once, and the top-K cut runs as one partial limit before one shuffle.
    With `thresholded`, a seed keeps its list only if its best candidate scores above
    p.threshold; otherwise every catalogue product gets a list. `with_stored` adds each entry's
    `stored_score`, so that an export need not look it up among all pairs.
    """
    return variant_lists(co, {m: (m, p) for m in models}, thresholded, with_stored)


def variant_lists(
    co: Cooccurrence, variants: dict[str, tuple[str, Params]], thresholded: bool = True, with_stored: bool = False
) -> DataFrame:
    """The lists of `all_model_lists` for named variants, each a model with its parameters.

    The column `model` holds the variant's name. All variants are ranked together and share
    the list length and the threshold.
    """
    for model, _ in variants.values():
        check_model(model)
    shared = {(p.k, p.threshold) for _, p in variants.values()}
    if len(shared) != 1:
        raise ValueError("the variants must share one list length and one threshold")
    k, threshold = shared.pop()
    catalogue = co.freq.select(F.col("product_id").alias("recommended_id"), F.col("freq").alias("f_j"))
    observed = co.edges.select("item_id", "recommended_id")

    def stored(score: Column) -> Column:
        return to_float32(score if with_stored else F.lit(None))

    scored = _scored_by(co.edges, {
        name: (rank_score(m, co.n, co.f_max, p), stored(stored_score(m, co.n, co.f_max, p)))
        for name, (m, p) in variants.items()
    })
    parts = [scored]

    popular = {name: p for name, (m, p) in variants.items() if m == "hybrid" and p.lam != 1}
    popularity_free = [name for name, (m, _) in variants.items() if m != "pmi" and name not in popular]
    if popular:
        # Popularity orders the pool alike for every weight; only the scores differ.
        pool = first_rows(catalogue, [F.desc("f_j"), F.desc("recommended_id")], k + 1, "slot")
        seeds = co.freq.select(F.col("product_id").alias("item_id"), F.lit(k + 1).alias("n_slots"))
        pad = pad_from_pool(seeds, pool.withColumnRenamed("f_j", "score"), observed).withColumnRenamed("score", "f_j")
        # One join serves all weights.
        parts.append(_scored_together(pad, {
            name: (rank_base("hybrid", co.f_max, p), stored(stored_base("hybrid", co.f_max, p)))
            for name, p in popular.items()
        }))

    for name in (name for name, (m, _) in variants.items() if m == "pmi"):
        pmi_scored = scored.filter(F.col("model") == name).select("item_id", "recommended_id", "score")
        parts.append(_for_models(_pmi_padding(catalogue, pmi_scored, observed, k), [name]))

    cands = parts[0]
    for part in parts[1:]:
        cands = cands.unionByName(part)
    lists = rank_candidates(cands, k)
    lists = keep_eligible(lists, threshold) if thresholded else lists
    if popularity_free:
        # Observed pairs score above 0 here, so unobserved ones come last.
        lists = fill_up(lists, co, k, popularity_free, every_product=not thresholded)
    return lists.select("model", *LIST_COLUMNS, *(["stored_score"] if with_stored else []))


def model_lists(co: Cooccurrence, model: str, p: Params = Params(), thresholded: bool = True) -> DataFrame:
    """(item_id, recommended_id, rank_item, rank_score): the top-K list of each seed."""
    return all_model_lists(co, p, (check_model(model),), thresholded).select(*LIST_COLUMNS)


def eligible_seeds(lists: DataFrame) -> DataFrame:
    """(model, item_id, best_score) for every seed that has a list."""
    return lists.filter(F.col("rank_item") == 1).select("model", "item_id", F.col("rank_score").alias("best_score"))


def train_summary(lists: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """(model, n_seeds, n_rows) per model, with a row for every model even when empty."""
    spark = lists.sparkSession
    names = spark.createDataFrame([(m,) for m in models], "model string")
    counts = lists.groupBy("model").agg(
        F.countDistinct("item_id").alias("n_seeds"), F.count(F.lit(1)).alias("n_rows")
    )
    return names.join(counts, "model", "left").select(
        "model",
        F.coalesce("n_seeds", F.lit(0)).cast("long").alias("n_seeds"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )
