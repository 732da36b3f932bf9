"""Packing of tokenised documents into training sequences of bounded length.

Each task packs the documents of its partition with bounded memory: a fixed number of windows
stay open, a piece goes to the window where it leaves the least room, and when it fits nowhere
the fullest window is topped up with the piece's first tokens and written out. Pieces longer
than a window fill whole windows first. At the end of the partition the open windows are merged,
so that one short sequence remains per partition; sequences are padded when they are read.

Every document ends with a separator token, also an empty or missing one, so each document has at
least one piece. Rows that repeat an id are packed like any others. A lost task repeats its work
with the same result, as long as its partition is read in the same order; read the documents from
files, not from a shuffle.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cartwise.llm.text import read_table

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
SUMMARY = [name.split()[0] for name in PIECES.split(", ") if not name.startswith("ids ")]

# How the vocabulary's tokenizer cuts a text before it merges bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


@dataclass(frozen=True)
class Packing:
    length: int = 1024
    open_windows: int = 64
    separator: int = 0


def byte_tokenizer(folder: str) -> Callable[[str], np.ndarray]:
    """Encodes texts with the 50k byte-level BPE of `folder`; its special token counts as one where it occurs.

    Two libraries read the same vocabulary. The fast one refuses very long runs of white space,
    and the other takes over for such texts.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=CUTS, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)

    @cache
    def thorough() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(thorough().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


@dataclass
class Window:
    """An open sequence: its pieces as (document row, start, length)."""

    room: int
    pieces: list[tuple[int, int, int]] = field(default_factory=list)

    def put(self, piece: tuple[int, int, int]) -> None:
        self.pieces.append(piece)
        self.room -= piece[2]


def cut(piece: tuple[int, int, int], length: int) -> tuple[tuple[int, int, int], tuple[int, int, int]]:
    row, start, whole = piece
    return (row, start, length), (row, start + length, whole - length)


class Packer:
    """Best-fit packing with a fixed number of open windows. `add` and `finish` yield full ones."""

    def __init__(self, packing: Packing) -> None:
        self._length = packing.length
        self._most = packing.open_windows
        self._open: list[Window] = []

    def add(self, piece: tuple[int, int, int]) -> Iterator[Window]:
        while piece[2] >= self._length:
            head, piece = cut(piece, self._length)
            window = Window(self._length)
            window.put(head)
            yield window
        if not piece[2]:
            return
        best = min((w for w in self._open if w.room >= piece[2]), key=lambda w: w.room, default=None)
        if best is None and len(self._open) >= self._most:
            fullest = min(self._open, key=lambda w: w.room)
            head, piece = cut(piece, fullest.room)
            fullest.put(head)
            self._open.remove(fullest)
            yield fullest
        if best is None:
            best = Window(self._length)
            self._open.append(best)
        best.put(piece)
        if not best.room:
            self._open.remove(best)
            yield best

    def finish(self) -> Iterator[Window]:
        """Merge the open windows, fullest first, cutting pieces where a sequence is full."""
        last = Window(self._length)
        for window in sorted(self._open, key=lambda w: w.room):
            for piece in window.pieces:
                while piece[2] >= last.room:
                    head, piece = cut(piece, last.room)
                    last.put(head)
                    yield last
                    last = Window(self._length)
                if piece[2]:
                    last.put(piece)
        self._open = []
        if last.pieces:
            yield last


def pack(documents: DataFrame, tokenizers: str, packing: Packing = Packing()) -> DataFrame:
    """One row per piece of a document, with its token ids as little-endian 32-bit integers.

    `start` and `offset` are the piece's places in its document and in its sequence. `tokenizers`
    is the folder with the vocabulary, the same on every machine.
    """

    def pack_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_tokenizer(tokenizers)
        end = np.array([packing.separator], "<u4").tobytes()
        packer, n_rows, n_sequences = Packer(packing), 0, 0
        first = TaskContext.get().partitionId() << 33
        # Token ids of the documents that still have pieces in open windows.
        held: dict[int, tuple[object, bytes, int]] = {}

        def rows(windows: Iterable[Window]) -> Iterator[tuple]:
            nonlocal n_sequences
            for window in windows:
                offset = 0
                for row, start, length in window.pieces:
                    doc_id, ids, left = held.pop(row)
                    if left > length:
                        held[row] = doc_id, ids, left - length
                    piece = ids[4 * start : 4 * (start + length)]
                    yield doc_id, start, length, zlib.crc32(piece), len(ids) // 4, first + n_sequences, offset, piece
                    offset += length
                n_sequences += 1

        columns = [name.split()[0] for name in PIECES.split(", ")]
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "").astype("<u4").tobytes() + end
                held[n_rows] = doc_id, ids, len(ids) // 4
                out.extend(rows(packer.add((n_rows, 0, len(ids) // 4))))
                n_rows += 1
            yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame(rows(packer.finish()), columns=columns)

    return documents.select("doc_id", "text").mapInPandas(pack_partition, PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024."""
    return pack(read_table(spark, tables, "documents"), os.environ["TOKENIZER_DIR"]).select(SUMMARY)
