"""Surrogate keys and audit stamps.

Keys are hashes of the entity kind and its source key, so a retry, a replay or
another run assigns the same key. Stamps are wall-clock time in UTC+7, the time
zone of the warehouse's audit columns, derived from a ``run_ts`` argument so
that operators never read the clock.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WAREHOUSE_ZONE = "+07:00"


def surrogate_key(kind: str | Column, *parts: Column) -> Column:
    """A 32-hex-digit key from the kind and the source key parts."""
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    return F.md5(F.concat_ws("\u0001", kind_col, *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))


def wall_time(run_ts: _dt.datetime) -> Column:
    """The UTC instant ``run_ts`` as UTC+7 wall time (``timestamp_ntz``)."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    local = run_ts + _dt.timedelta(hours=7)
    return F.lit(local).cast("timestamp_ntz")
