"""Where jobs keep intermediate and written state: the session's checkpoint folder.

On a cluster that folder is the shared one named by ``spark.checkpoint.dir``;
it is read from the session and never replaced. Only a session on a local
master without that setting gets a folder of its own, made fresh for the run.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="papertrail-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and continue from the written copy.

    This cuts the lineage of plans that reuse one result many times (so the
    optimizer and a retry after a lost executor start from the copy, not from
    the landed pages). A later step reads only the columns and nested fields that
    it needs, and joins know how large the copy is.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/copies/{uuid.uuid4().hex}"
    # Parquet has no type for columns that are only ever NULL.
    typed = df.select(*[F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, NullType)])
    typed.write.parquet(path)
    copy = spark.read.schema(typed.schema).parquet(path)
    return copy if len(typed.columns) == len(df.columns) else copy.select(
        *[F.lit(None).alias(f.name) if isinstance(f.dataType, NullType) else F.col(f"`{f.name}`") for f in df.schema]
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the written tables of one job run, under the checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
