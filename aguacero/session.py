"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# rows up to which a dimension is broadcast to every task; above it the join shuffles
DEFAULT_BROADCAST_ROWS = 1_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a folder of its own, which is
    also registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="aguacero-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def row_bound(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a dimension, broadcasting it only when its row count is proven small."""
    if row_bound(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as it is to the work folder, for steps that read all of it."""
    folder = new_work_dir(df.sparkSession, "batch")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded plan."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
