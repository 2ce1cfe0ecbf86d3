"""Written intermediate tables in the folder that all executors share.

The folder is the session's ``spark.checkpoint.dir``. A written table survives
the loss of an executor, and a plan that uses it twice computes it once.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.plans.scratch import checkpoint_root


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` as a long and ``text``, whatever other columns there are."""
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def new_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for a broadcast join if it is counted to have at most ``rows`` rows.

    Meant for narrow tables. A larger one is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to a new path and read back."""
    path = new_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
