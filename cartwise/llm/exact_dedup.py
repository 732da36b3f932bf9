"""Exact duplicates, found with a cuckoo-filter index over content digests.

Texts are equal when they are identical without their white space. Of equal texts, the row
with the longest original text stays, then the one with the smallest id. A missing text
counts as empty, and empty texts are equal to each other. Columns other than `doc_id` and
`text` are ignored, whatever their names. An empty table gives an empty result. An id that
repeats within a group is kept each time; a row without an id stays only if all its copies
lack one.

Rows are reduced to digests where they are read and copies are merged there, so that a text
that fills a third of the corpus reaches the index as a few rows. The index is spread over
the shuffle partitions by digest; each task holds the index of its own digests only.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import WHITE_SPACE, read_table, whole_text
from cartwise.session import materialize

SLOTS = 4
MAX_MOVES = 200
# Stands for a missing id while rows are compared, so that rows with an id come first.
LAST_ID = 2**63 - 1
ROWS_OUT = 50_000


class CuckooIndex:
    """A set of live digests with insertion, deletion and exact lookup.

    A digest's 16-bit fingerprint lies in one of two buckets of four slots. Equal
    fingerprints are only a hit: the slot names the stored digest, which is compared in
    full. When an insertion finds no slot, the table doubles and is filled again from the
    stored digests. `add` and `find` return the digest's number, which stays the same.
    """

    def __init__(self, buckets: int = 256) -> None:
        self._stored: list[bytes | None] = []
        self._clear(buckets)

    def __len__(self) -> int:
        return sum(digest is not None for digest in self._stored)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = array("H", bytes(2 * SLOTS * buckets))
        self._numbers = array("q", bytes(8 * SLOTS * buckets))

    def _home(self, digest: bytes) -> tuple[int, int]:
        value = int.from_bytes(digest[:8], "little")
        return (value >> 48) or 1, value & self._mask

    def _other(self, bucket: int, print_: int) -> int:
        return bucket ^ (print_ * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int | None:
        print_, bucket = self._home(digest)
        for home in (bucket, self._other(bucket, print_)):
            for slot in range(home * SLOTS, (home + 1) * SLOTS):
                if self._prints[slot] == print_ and self._stored[self._numbers[slot]] == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> int | None:
        slot = self._slot(digest)
        return None if slot is None else self._numbers[slot]

    def add(self, digest: bytes) -> int:
        """Insert a digest that the index does not hold."""
        self._stored.append(digest)
        if not self._place(len(self._stored) - 1):
            self._grow()
        return len(self._stored) - 1

    def remove(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot is None:
            return False
        self._stored[self._numbers[slot]] = None
        self._prints[slot] = 0
        return True

    def _place(self, number: int) -> bool:
        print_, bucket = self._home(self._stored[number])
        for move in range(MAX_MOVES):
            for home in (bucket, self._other(bucket, print_)):
                for slot in range(home * SLOTS, (home + 1) * SLOTS):
                    if not self._prints[slot]:
                        self._prints[slot], self._numbers[slot] = print_, number
                        return True
            # Both buckets are full: take a slot, and carry its holder to its other bucket.
            slot = bucket * SLOTS + move % SLOTS
            print_, self._prints[slot] = self._prints[slot], print_
            number, self._numbers[slot] = self._numbers[slot], number
            bucket = self._other(bucket, print_)
        return False

    def _grow(self) -> None:
        buckets = 2 * (self._mask + 1)
        while True:
            self._clear(buckets)
            if all(self._place(n) for n, digest in enumerate(self._stored) if digest is not None):
                return
            buckets *= 2


def digests(documents: DataFrame) -> DataFrame:
    """`doc_id`, the digest of the text without white space, and the original length."""
    text = whole_text()
    return documents.select(
        "doc_id",
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
        F.length(text).cast("long").alias("chars"),
    )


def _merge_copies(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each digest of a batch: its best row and how many rows it has."""
    for batch in batches:
        best = batch.sort_values(["chars", "doc_id"], ascending=[False, True])
        groups = best.groupby("digest", sort=False)
        yield groups.first().assign(group_size=groups.size()).reset_index()


def _index_copies(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the rows of each digest, found through the index of this partition's digests."""
    index, sizes, chars, keepers = CuckooIndex(), array("q"), array("q"), array("q")
    for batch in batches:
        for digest, n_chars, doc_id, size in zip(
            batch["digest"], batch["chars"], batch["doc_id"], batch["group_size"], strict=True
        ):
            number = index.find(digest)
            if number is None:
                index.add(digest)
                sizes.append(size), chars.append(n_chars), keepers.append(doc_id)
                continue
            sizes[number] += size
            if (-n_chars, doc_id) < (-chars[number], keepers[number]):
                chars[number], keepers[number] = n_chars, doc_id
    for start in range(0, len(sizes), ROWS_OUT):
        part = slice(start, start + ROWS_OUT)
        yield pd.DataFrame({"digest": index._stored[part], "keep_id": keepers[part], "group_size": sizes[part]})


def copy_groups(documents: DataFrame) -> DataFrame:
    """One row per document: `doc_id, keep_id, group_size, kept, text_sha256`."""
    rows = materialize(digests(documents), "digests")
    merged = rows.select(
        F.unhex("text_sha256").alias("digest"), "chars", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id")
    ).mapInPandas(
        _merge_copies, "digest binary, chars long, doc_id long, group_size long"
    )
    groups = merged.repartition("digest").mapInPandas(
        _index_copies, "digest binary, keep_id long, group_size long"
    )
    # Only texts with copies are joined back; adaptive execution splits a text with very many.
    repeated = groups.filter("group_size > 1").select(
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.nullif("keep_id", F.lit(LAST_ID)).alias("keep_id"),
        "group_size",
    )
    return rows.join(repeated, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _live_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index, rows = CuckooIndex(), {}
    for batch in batches:
        for digest, change in zip(batch["digest"], batch["n_rows"], strict=True):
            number = index.find(digest)
            if number is None:
                number = index.add(digest)
            rows[number] = rows.get(number, 0) + change
            if not rows[number]:
                index.remove(digest)
                del rows[number]
    live = [(index._stored[number], n) for number, n in rows.items() if n > 0]
    yield pd.DataFrame(live, columns=["digest", "n_rows"])


def update_live_digests(live: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The corpus's live digests (`digest, n_rows`) after documents came and went.

    `live` is an earlier result, or an empty table of its columns; `added` and `removed` are
    documents. A digest goes when its last row is removed.
    """
    changes = [
        digests(rows).groupBy(F.unhex("text_sha256").alias("digest")).agg((sign * F.count("*")).alias("n_rows"))
        for rows, sign in ((added, 1), (removed, -1))
    ]
    every = live.select("digest", "n_rows").unionByName(changes[0]).unionByName(changes[1])
    return every.repartition("digest").mapInPandas(_live_rows, "digest binary, n_rows long")


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, that `copy_groups` keeps."""
    dropped = copy_groups(documents).filter(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The copy group of every document."""
    return copy_groups(read_table(spark, tables, "documents"))
