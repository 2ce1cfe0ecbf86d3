"""Ordered selections: the first N rows by an ordering, with a 1-based rank.

A bounded N uses Spark's top-k (``orderBy().limit()`` plans as
``TakeOrderedAndProject``: a per-partition heap merged once), after which the
N rows are ranked. Without a bound the rows are range-partitioned and sorted,
each partition is numbered on its own, and a partition's offset is the count of
rows in the partitions before it; the offsets table has one row per partition,
so joining it in is a broadcast of known size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.plans.scratch import materialize


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """All rows with a dense 1-based position in ``order`` (which must be unique)."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Written once: a second range shuffle would sample other boundaries, and the
    # offsets would not fit the numbered rows.
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()))
    within = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(within))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_offset")


def top_ranked(df: DataFrame, order: Sequence[Column], limit: int | None, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` with their rank; all rows when ``limit`` is None."""
    if limit is None:
        return global_rank(df, order, name)
    top = df.orderBy(*order).limit(int(limit))
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
