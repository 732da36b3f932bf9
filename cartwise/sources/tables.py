"""Declared schemas and readers for the store's raw order tables.

Readers never infer types. Each declares only the columns the jobs use, so Parquet scans
read just those columns and filters on them are pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per raw order line (the order_product_lookup table).
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date_created", T.TimestampNTZType()),
        T.StructField("product_qty", T.DoubleType()),
    ]
)

# One row per order header (the order_stats table).
HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# The product catalogue (the product_meta_lookup table).
CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("stock_status", T.StringType()),
    ]
)

# Accepted order lines, as every later step receives them.
ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("prod_qty", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("dt", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

LINES_TABLE = "order_product_lookup"
HEADERS_TABLE = "order_stats"
CATALOGUE_TABLE = "product_meta_lookup"


def table_path(root: str, name: str) -> str:
    """Path of a table stored as `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(path)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HEADERS_SCHEMA).parquet(path)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(path)


@dataclass(frozen=True)
class OrderTables:
    """Order tables that are DataFrames already, for example from `read_jdbc_table`.

    Every job takes them in place of the folder with the Parquet tables. Only reports on the
    catalogue need it.
    """

    lines: DataFrame
    headers: DataFrame
    catalogue: DataFrame | None = None


def read_order_tables(spark: SparkSession, root: str | OrderTables) -> tuple[DataFrame, DataFrame]:
    """Raw lines and headers of the order tables."""
    if isinstance(root, OrderTables):
        return root.lines, root.headers
    return (
        read_raw_lines(spark, table_path(root, LINES_TABLE)),
        read_headers(spark, table_path(root, HEADERS_TABLE)),
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = "order_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table of an order database over JDBC, split into parallel range scans.

    Only the declared columns are selected, so the database sends nothing else. With a
    partition column and bounds the read is split into `num_partitions` range queries;
    without them it is one query, which only suits small tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and lower_bound is not None and upper_bound is not None and num_partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
