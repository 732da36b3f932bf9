"""SentencePiece encoding and decoding through a table of distinct chunks.

The model marks each blank and none of its pieces holds a marker after another character, so no
piece reaches across the start of a marked word. A text is therefore cut into chunks that start at
a run of markers; each distinct chunk is segmented once and its ids are joined back by position.
The table is kept per Python worker, so that frequent words are segmented once per worker. It is
started anew when it holds too many chunks or characters. Long chunks rarely come again and are not kept.

Missing and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import read_table

MARKER = "▁"
CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*")
TABLE_SIZE = 500_000
TABLE_CHARS = 10_000_000
LONG_CHUNK = 100
ENCODED = "n_tokens long, ids string, decoded string"


class PieceCodec:
    """Encodes and decodes texts with one model; equals encoding each text as a whole."""

    def __init__(self, model_file: str, table_size: int = TABLE_SIZE) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that reach across a marker")
        self._letter = [self._model.piece_to_id("a")]
        self._size = table_size
        # Chunk to its ids, as joined decimals, and its decoded text.
        self._table: dict[str, tuple[str, str]] = {}
        self._chars = 0

    def _learn(self, chunks: set[str]) -> dict[str, tuple[str, str]]:
        """Put new chunks into the table; returns the long ones, which only this text needs."""
        new = [chunk for chunk in chunks if chunk not in self._table]
        # The model puts a marker before each text it encodes.
        encoded = self._model.encode([chunk[1:] for chunk in new], num_threads=1)
        for k, chunk in enumerate(new):
            if chunk == MARKER:
                encoded[k] = [self._model.piece_to_id(MARKER)]
        # Decoding drops the first blank of a text, which only the first chunk may lose.
        decoded = self._model.decode([self._letter + ids for ids in encoded], num_threads=1)
        long = {}
        for chunk, ids, text in zip(new, encoded, decoded, strict=True):
            kept = self._table if len(chunk) < LONG_CHUNK else long
            kept[chunk] = ",".join(map(str, ids)), text[1:]
            self._chars += len(chunk) if kept is self._table else 0
        return long

    def encode(self, text: str | None) -> tuple[int, str, str]:
        """The number of ids, the ids joined by commas, and the text they decode to."""
        if not text:
            return 0, "", ""
        chunks = CHUNK.findall(MARKER + text.replace(" ", MARKER))
        if len(self._table) > self._size or self._chars > TABLE_CHARS:
            self._table.clear()
            self._chars = 0
        long = self._learn(set(chunks))
        look_up = (lambda chunk: long.get(chunk) or self._table[chunk]) if long else self._table.__getitem__
        ids, texts = zip(*map(look_up, chunks), strict=True)
        joined = ",".join(ids)
        return joined.count(",") + 1, joined, "".join(texts)[1:]


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(text: Column, model_file: str) -> Column:
    """A struct of `n_tokens`, `ids` (decimals joined by commas) and `decoded`."""

    @F.pandas_udf(ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model_file)
        for texts in batches:
            yield pd.DataFrame(map(codec.encode, texts), columns=["n_tokens", "ids", "decoded"])

    return encode(text)


def encoded_digests(text: Column, model_file: str) -> Column:
    """Like `encoded`, with digests in place of the ids and the decoded text."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model_file)
        for texts in batches:
            rows = [(n, _sha256(ids), _sha256(back)) for n, ids, back in map(codec.encode, texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(text)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The encoding of every document, as digests of its ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, tables, "documents")
    return documents.select("doc_id", encoded_digests(F.col("text"), model).alias("e")).select("doc_id", "e.*")
