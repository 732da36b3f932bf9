"""The corpus pipeline: from raw documents to packed training sequences.

Poor texts go first, then exact copies and near copies; personal data is masked in what is left,
and the result is packed. Each stage takes what its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm.exact_dedup import without_copies
from cartwise.llm.near_dedup import without_near_copies
from cartwise.llm.packing import pack
from cartwise.llm.personal_data import without_personal_data
from cartwise.llm.quality_rules import without_poor_text
from cartwise.llm.text import read_table
from cartwise.session import materialize


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_poor_text(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", drop_poor_text),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
