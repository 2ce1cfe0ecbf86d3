"""The two merge shapes every warehouse table uses: ``(current, incoming) -> next``.

* Overwrite merge: incoming rows are reduced per key to the last by ``seq``
  (``max_by``, combined map-side), then full-outer-joined to the current table.
  Where an incoming row exists, its values replace the stored ones, NULLs
  included; that is why columns are not coalesced one by one.
* Insert-only merge: incoming rows are reduced to the first by ``seq``
  (``min_by``) and only keys absent from the current table are added.

Both tag each output row with ``_change`` (``inserted``, ``updated`` or
``unchanged``) so a caller with a transactional catalog can pass only the
changes on to ``DataFrame.mergeInto``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_last(incoming: DataFrame, keys: Sequence[str], values: Sequence[str], seq: str) -> DataFrame:
    """Per key, the values of the row with the greatest ``seq``."""
    picked = F.max_by(F.struct(*values, F.col(seq).alias("_seq")), seq).alias("_v")
    return incoming.groupBy(*keys).agg(picked).select(*keys, "_v.*")


def reduce_first(incoming: DataFrame, keys: Sequence[str], values: Sequence[str], seq: str) -> DataFrame:
    """Per key, the values of the row with the least ``seq``."""
    picked = F.min_by(F.struct(*values, F.col(seq).alias("_seq")), seq).alias("_v")
    return incoming.groupBy(*keys).agg(picked).select(*keys, "_v.*")


def overwrite_merge(
    current: DataFrame | None,
    reduced: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    stamp: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Merge already reduced incoming rows into ``current``.

    ``values`` are overwritten from the incoming row; ``keep`` columns (such as
    metrics that only another job writes) keep their stored value on update and
    are NULL on insert unless the incoming row carries them.
    """
    inc_cols = list(keys) + [c for c in values]
    inc = reduced.select(*inc_cols)
    if current is None:
        out = inc.withColumns({"created_at": stamp, "updated_at": F.lit(None).cast("timestamp_ntz")})
        for c in keep:
            if c not in out.columns:
                out = out.withColumn(c, F.lit(None))
        return out.withColumn("_change", F.lit("inserted"))
    if "updated_at" not in current.columns:
        current = current.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    cur = current.alias("c")
    joined = cur.join(inc.withColumn("_hit", F.lit(True)).alias("i"), list(keys), "full_outer")
    hit = F.col("i._hit").isNotNull()
    was = F.col("c.created_at").isNotNull()
    cols = [F.col(k) for k in keys]
    cols += [F.when(hit, F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in values]
    cols += [F.col(f"c.{c}").alias(c) for c in keep if c not in values]
    cols += [
        F.when(was, F.col("c.created_at")).otherwise(stamp).alias("created_at"),
        F.when(hit & was, stamp).otherwise(F.col("c.updated_at")).alias("updated_at"),
        F.when(~was, F.lit("inserted")).when(hit, F.lit("updated")).otherwise(F.lit("unchanged")).alias("_change"),
    ]
    return joined.select(*cols)


def insert_only_merge(current: DataFrame | None, reduced: DataFrame, keys: Sequence[str], stamp: Column) -> DataFrame:
    """Add reduced incoming rows whose key is not stored yet."""
    new = reduced.withColumn("created_at", stamp).withColumn("_change", F.lit("inserted"))
    if current is None:
        return new
    fresh = new.join(current.select(*keys), list(keys), "left_anti")
    kept = current.withColumn("_change", F.lit("unchanged"))
    return kept.unionByName(fresh, allowMissingColumns=True)


def strip_change(df: DataFrame) -> DataFrame:
    return df.drop("_change", "_seq")
