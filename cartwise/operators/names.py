"""Products with similar names, so that a product has companions before its first sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import materialize

# A letter or decimal digit, then letters, digits and combining marks.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
# Names that share their words with at most this many others are compared with each of them.
COMMON = 100


def similar_names(catalogue: DataFrame, k: int = 5, common: int = COMMON) -> DataFrame:
    """(item_id, recommended_id, rank_item, similarity): the k products whose names share the largest part of their words.

    Similarity is the number of words two names share over the distinct words of both, upper and lower case
    alike; ties go to the higher id. Names without words, null ones too, neither get nor enter a list.
    Equal sets of words are compared once, however many products carry them.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(WORD), F.lit(0))))
    products = materialize(
        catalogue.select("product_id", words.alias("words")).filter(F.size("words") > 0).dropDuplicates(["product_id"]), "names"
    )
    newest = Window.partitionBy("words").orderBy(F.desc("product_id"))
    names = products.withColumn("place", F.row_number().over(newest)).filter(F.col("place") <= k + 1).groupBy("words").agg(
        F.sort_array(F.collect_list("product_id"), asc=False).alias("ids")
    )
    # The highest product id tells the names apart.
    names = materialize(names.select(F.col("ids")[0].alias("name_id"), "ids", "words"), "distinct-names")

    closest = Window.partitionBy("name_id").orderBy(F.desc("similarity"), F.desc("other_id"))
    nearest = _compared(names.select("name_id", "words"), k, common).withColumn("place", F.row_number().over(closest))
    others = nearest.filter(F.col("place") <= k).join(
        names.select(F.col("name_id").alias("other_id"), F.col("ids").alias("other_ids")), "other_id"
    ).groupBy("name_id").agg(F.flatten(F.collect_list(_entries("other_ids", F.col("similarity")))).alias("others"))
    same = _entries("ids", F.lit(1.0))
    found = names.join(others, "name_id", "left").select(
        "words", F.sort_array(F.coalesce(F.concat(same, "others"), same), asc=False).alias("found")
    )
    entries = F.slice(F.filter("found", lambda entry: entry["id"] != F.col("product_id")), 1, k)
    return products.join(found, "words").select(F.col("product_id").alias("item_id"), F.posexplode(entries).alias("place", "entry")).select(
        "item_id", F.col("entry.id").alias("recommended_id"), (F.col("place") + 1).alias("rank_item"), "entry.similarity"
    )


def _entries(ids: str, similarity: Column) -> Column:
    return F.transform(ids, lambda i: F.struct(similarity.alias("similarity"), i.alias("id")))


def _compared(names: DataFrame, k: int, common: int) -> DataFrame:
    """(name_id, other_id, similarity) of different names, with at least the k best others of each name.

    Names that share a rare word are compared with each other. For a common word only k + 1 names are compared with
    all that hold it, the shortest: if two names share that word and no more, the shorter one is the more
    similar. Names that share more are found by growing the common words into sets, one word at a
    time, with the same rule for each set. A set takes in at once all words that its names always share, and
    is left to another parent if one of them sorts before the added word. So each is built
    once, and the many variants of one long name do not bring up all subsets of its words.
    """
    rows = names.select(
        "name_id", "words", F.array().cast("array<string>").alias("held"), F.lit("").alias("added"), F.col("words").alias("open")
    )
    found = []
    group = ["held", "word"]
    while True:
        grown = rows.select("*", F.explode("open").alias("word")).filter(F.col("word") > F.col("added"))
        sizes = grown.groupBy(*group).agg(F.count("*").alias("n")).filter("n > 1")
        grown = materialize(grown.join(sizes, group), "shared-words")
        rare = grown.filter(F.col("n") <= common)
        found.append(_similarities(rare, rare, group))

        # Of the words that may still join, the rare ones have done their work.
        able = grown.filter(F.col("n") > common).groupBy("held", "name_id").agg(
            F.first("words").alias("words"), F.first("added").alias("before"), F.first("open").alias("open"),
            F.collect_list(F.struct("word", "n")).alias("able"),
        )
        earlier = F.filter("open", lambda word: word <= F.col("before"))
        able = able.withColumn("open", F.concat(earlier, F.col("able.word"))).select("*", F.inline("able")).select(
            "name_id", "words", *group, "n", F.array_remove("open", F.col("word")).alias("open")
        )
        able = materialize(able, "common-words")
        if able.isEmpty():
            break
        joining = able.select(*group, "n", F.explode("open").alias("other")).groupBy(*group, "n", "other").agg(
            F.count("*").alias("both")
        ).filter("both = n").groupBy(*group).agg(F.collect_list("other").alias("joining"))
        joining = able.join(joining, group, "left").withColumn("joining", F.coalesce("joining", F.array().cast("array<string>")))
        rows = materialize(joining.filter(~F.exists("joining", lambda other: other < F.col("word"))).select(
            "name_id", "words", F.array_sort(F.concat("held", F.array("word"), "joining")).alias("held"),
            F.col("word").alias("added"), F.array_except("open", "joining").alias("open"),
        ), "word-sets")
        shortest = Window.partitionBy("held").orderBy(F.size("words"), F.desc("name_id"))
        first = rows.withColumn("place", F.row_number().over(shortest)).filter(F.col("place") <= k + 1)
        found.append(_similarities(rows, first, ["held"]))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct()


def _similarities(left: DataFrame, right: DataFrame, group: list[str]) -> DataFrame:
    """(name_id, other_id, similarity) of the different names that meet in a group."""
    other = right.select(*group, F.col("name_id").alias("other_id"), F.col("words").alias("other_words"))
    shared = F.size(F.array_intersect("words", "other_words"))
    return left.select(*group, "name_id", "words").join(other, group).filter("name_id != other_id").select(
        "name_id", "other_id", (shared / (F.size("words") + F.size("other_words") - shared)).alias("similarity")
    )
