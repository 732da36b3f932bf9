"""Products with similar names against a comparison of every two names."""

import random
import unicodedata

import pytest

from cartwise.operators.names import similar_names

from helpers import rows

COLUMNS = ("item_id", "rank_item", "recommended_id", "similarity")


def _words(name):
    found, word = set(), ""
    for char in (name or "").lower() + " ":
        kind = unicodedata.category(char)
        if kind[0] == "L" or kind == "Nd" or (word and kind[0] == "M"):
            word += char
        elif word:
            found.add(word)
            word = ""
    return found


def _expected(products, k):
    words = {i: _words(name) for i, name in products}
    out = []
    for i, mine in words.items():
        near = [(len(mine & w) / len(mine | w), j) for j, w in words.items() if j != i and mine & w]
        out += [(i, rank, j, s) for rank, (s, j) in enumerate(sorted(near, reverse=True)[:k], 1)]
    return sorted(out)


def _found(spark, products, k=5, common=100):
    return rows(similar_names(spark.createDataFrame(products, "product_id long, name string"), k, common), *COLUMNS)


@pytest.mark.parametrize("common", [2, 5, 100])
def test_lists_match_a_comparison_of_all_names(spark, common):
    rng = random.Random(common)
    few = "red blue mug cup tea gift large small set of".split()
    products = [(i, " ".join(rng.choices(few, k=rng.randrange(1, 6)))) for i in range(1, 90)]
    # Variants of one long name, and words that few products share.
    long_name = " ".join(f"part{n}" for n in range(14))
    products += [(i, f"{long_name} {rng.choice(few)} v{i % 9}") for i in range(90, 115)]
    products += [(i, f"rare{i % 4} {rng.choice(few)}") for i in range(115, 130)]
    assert _found(spark, products, 5, common) == _expected(products, 5)


def test_words_and_odd_names(spark):
    products = [
        (1, "Café–Mug (250 g)"), (2, "CAFÉ mug"), (3, "café mug"), (4, "́mug!!mug"), (5, None), (6, ""), (7, "✨ – ½"),
        (8, "٣ mug_g"), (9, "g " * 5_000), (10, "alone"), (11, "G"),
    ]
    assert _found(spark, products, 3, 2) == _expected(products, 3)
    assert _found(spark, products[4:7]) == []
    assert _found(spark, []) == []


def test_many_products_of_one_name(spark):
    products = [(i, "plain mug" if i % 3 else f"mug {i % 5}") for i in range(1, 60)]
    assert _found(spark, products, 5, 3) == _expected(products, 5)
