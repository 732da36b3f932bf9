"""What the text operators share: the tables' location and the meaning of white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space is ASCII white space throughout: the blank and the five controls 0x09 to 0x0D.
# bytes.split() without arguments cuts at exactly these.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, where a missing one counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))
