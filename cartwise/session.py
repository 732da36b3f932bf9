"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state write under the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach. Only a local-mode session without
that setting gets a new folder on its own machine; a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registering it with the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # Local mode runs every task on this machine, so a new folder here is shared by all.
        configured = tempfile.mkdtemp(prefix="cartwise-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one run of a job."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/cartwise-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` as a Parquet table in the shared work folder and return a DataFrame
    reading it back.

    Used where one result feeds several consumers that must see identical rows, and to
    cut long lineages: a lost executor then recomputes nothing before this point. Parquet
    keeps the read columnar and gives the planner the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
