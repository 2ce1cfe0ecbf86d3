"""Partial dates of registry records: ``[[year, month?, day?]]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_date_year(parts: Column) -> Column:
    """Year of one date-parts element (``[y, m?, d?]``); NULL when missing or null."""
    return F.get(parts, 0)


def partial_date(parts: Column) -> Column:
    """Date of one date-parts element; missing or null month and day are 1.

    An impossible date (2023-02-30) or a year outside 1-9999 gives NULL.
    """
    y = F.get(parts, 0)
    m = F.coalesce(F.get(parts, 1), F.lit(1))
    d = F.coalesce(F.get(parts, 2), F.lit(1))
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y.between(1, 9999), ts.cast("date"))
