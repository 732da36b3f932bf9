"""cartwise: market-basket analytics and "frequently bought together" recommendations on Spark.

The library turns raw order lines into baskets, counts product co-occurrence, ranks the
top K related products per product under six scoring models, evaluates the lists offline,
and publishes a serving table with popularity fallbacks. Every step is a lazy function from
DataFrames to DataFrames, so Catalyst plans the whole job and nothing large passes through
the Spark driver.
"""

from cartwise.config import MODELS, Params

__all__ = ["MODELS", "Params"]
