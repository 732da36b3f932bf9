"""Exact and near copies against brute force."""

import hashlib
import random

from cartwise.llm import exact_dedup as E
from cartwise.llm import near_dedup as N


def test_exact_groups(documents):
    df = documents("a b", "ab", " a  b ", None, "", " \t", "c", "ab", "a b")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in E.copy_groups(df).collect()}
    assert got == {
        0: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 7: (2, 4, False),
        3: (5, 3, False), 4: (5, 3, False), 5: (5, 3, True), 6: (6, 1, True), 8: (8, 1, True),
    }
    kept = E.without_copies(df)
    assert kept.columns == df.columns and kept.count() == 4
    assert E.copy_groups(df.limit(0)).count() == 0


def test_index_grows_deletes_and_never_confuses_digests():
    index, live = E.CuckooIndex(buckets=2), {}
    rng = random.Random(5)
    for _ in range(6000):
        digest = hashlib.sha256(str(rng.randrange(3000)).encode()).digest()
        assert (index.find(digest) is not None) == (digest in live)
        if digest in live:
            assert index.find(digest) == live.pop(digest) and index.remove(digest)
        else:
            live[digest] = index.add(digest)
    assert len(index) == len(live)


def test_live_digests_follow_the_corpus(spark, documents):
    none = spark.createDataFrame([], "digest binary, n_rows long")
    first = E.update_live_digests(none, documents("a", "a", "b", "c"), documents("x").limit(0))
    after = E.update_live_digests(first, documents("d"), documents("a", "b"))
    digest = lambda t: hashlib.sha256(t.encode()).digest()
    assert {(bytes(r["digest"]), r["n_rows"]) for r in after.collect()} == {(digest("a"), 1), (digest("c"), 1), (digest("d"), 1)}


def _brute_components(texts, words, percent=80):
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        width = min(words, len(found))
        sets.append({tuple(found[k : k + width]) for k in range(len(found) - width + 1)} if found else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return least


def _families(rng):
    """Texts, and copies of them with ever more words changed."""
    texts = [None, "", " \n", "one", "ONE", "one two", "one two"]
    for _ in range(4):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(500)}"
    return texts


def test_near_groups_match_brute_force(documents):
    texts = _families(random.Random(3))
    for like in (N.Similarity(words=4), N.Similarity(block_docs=5)):
        got = {r["doc_id"]: r["component_id"] for r in N.near_groups(documents(*texts), like).collect()}
        assert [got[k] for k in range(len(texts))] == _brute_components(texts, like.words)


def test_registers_of_a_union_are_the_larger_ones():
    a, b = N.shingles("a b c d e f g h", 2), N.shingles("e f g h i j", 2)
    like = N.Similarity()
    one, other, both = N.sketch([a, b, N.np.union1d(a, b)], like)
    assert (both == N.np.maximum(one, other)).all()
